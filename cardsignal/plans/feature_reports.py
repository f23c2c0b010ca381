"""Jobs that compute quantile bins and train/test drift for all candidate features.

Both persist their tables as workspace stages and reuse them while the input is unchanged.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsignal.features.table import get_model_input_columns
from cardsignal.functions.names import quoted
from cardsignal.models.binning import bin_indices, values_by_position
from cardsignal.models.validation import assemble_inputs
from cardsignal.operators.distributions import MAX_PIVOTS, exact_quantiles, ks_distances
from cardsignal.plans.workspace import Workspace
from cardsignal.session import create_small_df
from cardsignal.sources.stages import Stage

BINS = 255

# Floating-point error makes equal sums differ slightly, which must not be reported as drift.
TIE_TOLERANCE = 1e-9

_SPLIT_FILTERS = {"train": "target IS NOT NULL", "test": "target IS NULL"}


class StoredBins(NamedTuple):
    """``edges`` has one row per feature and cut; ``cards`` has each card's target and bins."""

    edges: Stage
    cards: Stage


def store_bins(workspace: Workspace, bins: int = BINS) -> StoredBins:
    """Compute bin edges from exact quantiles of the labeled cards, then bin all cards.

    Each edge is an unrounded value of the candidate feature, or null if the feature has no values.
    A card's bin index is the number of distinct edges below its value. Nulls are preserved.
    """
    if not 2 <= bins <= MAX_PIVOTS:
        raise ValueError(f"bins must lie within 2 to {MAX_PIVOTS}")
    cards, names, features = _load_candidate_features(workspace)

    def compute_edges() -> DataFrame:
        quantiles = exact_quantiles(cards.filter(_SPLIT_FILTERS["train"]), bins)
        cuts = features.selectExpr("*", f"explode(sequence(1, {bins - 1})) AS cut")
        return cuts.join(quantiles, ["position", "cut"], "left").selectExpr(
            "feature", "cut", "zeroifnull(filled) AS filled", "value AS edge"
        )

    def bin_cards() -> DataFrame:
        unique_edges = (
            edges.rows.selectExpr("feature", "edge AS value").dropna().distinct()
        )
        bin_ids = bin_indices(
            values_by_position(unique_edges.join(features, "feature"), len(names))
        )
        columns = (
            f"smallint(inputs[{i}]) AS {quoted(name)}" for i, name in enumerate(names)
        )
        return cards.withColumn("inputs", bin_ids).selectExpr(
            "card_id", "target", *columns
        )

    cache_key = [workspace.features_origin(), bins]
    edges = workspace.stages.table("bin_edges", cache_key, compute_edges)
    return StoredBins(
        edges, workspace.stages.table("binned_features", cache_key, bin_cards)
    )


def report_drift(workspace: Workspace) -> Stage:
    """Compare the distribution of each candidate feature between the train and test splits.

    Each row has the null rate and mean per split, and the Kolmogorov-Smirnov ``distance``: 0 for
    identical distributions and 1 for non-overlapping ranges. A statistic is null if a split has no
    cards or no values to compute it from.
    """

    def compute_drift() -> DataFrame:
        cards, _names, features = _load_candidate_features(workspace)
        averages = {
            f"{split}_{name}": expr(f"avg({value}) FILTER (WHERE {condition})")
            for name, value in (("null_share", "int(value IS NULL)"), ("mean", "value"))
            for split, condition in _SPLIT_FILTERS.items()
        }
        summaries = (
            cards.selectExpr("target", "posexplode(inputs) AS (position, value)")
            .groupBy("position")
            .agg(*(average.alias(name) for name, average in averages.items()))
        )
        distances = ks_distances(cards, _SPLIT_FILTERS["train"], TIE_TOLERANCE)
        report = features.join(summaries, "position", "left").join(
            distances, "position", "left"
        )
        return report.select("feature", *averages, "distance")

    return workspace.stages.table(
        "feature_drift", workspace.features_origin(), compute_drift
    )


def _load_candidate_features(
    workspace: Workspace,
) -> tuple[DataFrame, list[str], DataFrame]:
    """Return the cards with an ``inputs`` array, the feature names and a position-to-name table."""
    cards = workspace.features()
    names = get_model_input_columns(cards.columns)
    features = create_small_df(
        workspace.spark, enumerate(names), "position int, feature string"
    )
    return assemble_inputs(cards, names), names, features
