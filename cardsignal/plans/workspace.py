"""Input and output directories for jobs, and the feature table that most jobs read."""

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardsignal import __version__
from cardsignal.features.cards import card_features
from cardsignal.features.profiles import (
    HISTORY_SPEC,
    RECENT_SPEC,
    ProfileSpec,
    build_card_profile,
)
from cardsignal.features.settings import DEFAULT_SETTINGS, FeatureSettings
from cardsignal.features.table import build_feature_table
from cardsignal.session import row_limited_arrow_batches, run_concurrently
from cardsignal.sources import drop_lists, tables
from cardsignal.sources.scratch import new_scratch_path
from cardsignal.sources.stages import Stage, StageStore, fingerprint


@dataclass(frozen=True)
class Workspace:
    """An input directory of source tables and an output directory shared between jobs.

    The card features, each profile and the joined table are materialized as separate stages, so
    a new batch of recent purchases does not trigger a scan of the much larger history table.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    settings: FeatureSettings = DEFAULT_SETTINGS
    history_spec: ProfileSpec = HISTORY_SPEC
    recent_spec: ProfileSpec = RECENT_SPEC
    _fingerprints: dict[str, str] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def fresh(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """Create a workspace that writes to a new directory in the shared scratch space."""
        return cls(spark, data_dir, new_scratch_path(spark, "workspace"))

    @property
    def stages(self) -> StageStore:
        return StageStore(self.spark, f"{self.output_dir}/stages")

    @property
    def runs_dir(self) -> str:
        return f"{self.output_dir}/runs"

    @property
    def fits_dir(self) -> str:
        return f"{self.output_dir}/fits"

    @property
    def history_dir(self) -> str:
        return f"{self.output_dir}/history"

    @property
    def drop_lists_dir(self) -> str:
        return f"{self.output_dir}/drop_lists"

    @property
    def stack_dir(self) -> str:
        return f"{self.output_dir}/stack"

    def drop_list(
        self,
        metric: str = drop_lists.DEFAULT_METRIC,
        threshold: int = drop_lists.DEFAULT_THRESHOLD,
    ) -> list[str]:
        """Load the drop list that feature selection saved for the given metric and threshold."""
        saved_lists = drop_lists.load_drop_lists(self.spark, self.drop_lists_dir)
        return drop_lists.get_drop_list(saved_lists, metric, threshold)

    def card_features(self) -> Stage:
        """Return the materialized features derived from the card tables."""
        return self.stages.table(
            "card_features",
            [self._origin(*tables.CARD_TABLES), self.settings],
            lambda: card_features(
                tables.read_cards(self.spark, self.data_dir), self.settings
            ),
        )

    def profile(self, spec: ProfileSpec) -> Stage:
        """Return the materialized profile of the transaction log identified by ``spec.prefix``."""
        table_name = tables.LOG_TABLES[spec.prefix]

        def build() -> DataFrame:
            raw_df = tables.read_table(self.spark, self.data_dir, table_name)
            return build_card_profile(raw_df, spec, self.settings)

        dependencies = [self._origin(table_name), self.settings.for_purchases(), spec]
        with row_limited_arrow_batches(self.spark):
            return self.stages.table(f"{spec.prefix}_profile", dependencies, build)

    def features(self) -> DataFrame:
        """Return the materialized feature table, computing only missing or stale stages."""
        loaders: list[Callable[[], Stage]] = [
            self.card_features,
            lambda: self.profile(self.history_spec),
            lambda: self.profile(self.recent_spec),
        ]

        def build() -> DataFrame:
            stage_dfs = run_concurrently(self.spark, lambda load: load().rows, loaders)
            max_row_count = max(
                run_concurrently(self.spark, lambda df: df.count(), stage_dfs)
            )
            return build_feature_table(*stage_dfs, self.settings, max_row_count)

        return self.stages.table("feature_table", self.features_origin(), build).rows

    def features_origin(self) -> Any:
        """Return the feature table's dependencies, for use in downstream stages' cache keys."""
        specs = self.history_spec, self.recent_spec
        return [self._origin(*tables.SOURCE_TABLES), self.settings, specs]

    def _origin(self, *names: str) -> Any:
        """Return the library version and the tables' file fingerprints, cached on first access."""
        uncached = [name for name in names if name not in self._fingerprints]
        run_concurrently(self.spark, self._inspect, uncached)
        return [__version__, [self._fingerprints[name] for name in names]]

    def _inspect(self, name: str) -> None:
        tables.validate_table_schema(self.spark, self.data_dir, name)
        self._fingerprints[name] = fingerprint(
            self.spark, tables.table_path(self.data_dir, name)
        )
