"""Build the feature table, with one row per card, and select its model input columns."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit

from cardsignal.features import periods
from cardsignal.features.cards import (
    activation_date_features,
    outlier_rate_combinations,
    tenure_interactions,
)
from cardsignal.features.profiles import (
    HISTORY_SPEC,
    RECENT_SPEC,
    activation_offset_features,
)
from cardsignal.features.settings import DEFAULT_SETTINGS, FeatureSettings
from cardsignal.functions.dates import epoch_seconds
from cardsignal.functions.names import quoted
from cardsignal.session import SHUFFLE_PARTITIONS_KEY

LABEL_COLUMNS = ("target", "outliers")

# Each sort-merge join task sorts both profiles, which takes about 70 MB for this many cards.
CARDS_PER_TASK = 50_000

# Columns that are never model inputs: the key, labels, absolute timestamps and redundant counts.
NON_FEATURE_COLUMNS = (
    "card_id",
    "first_active_month",
    *LABEL_COLUMNS,
    "hist_purchase_date_min",
    "hist_purchase_date_max",
    "hist_card_id_size",
    "new_purchase_date_min",
    "new_purchase_date_max",
    "new_card_id_size",
)

# The category encodings leak each card's own outlier label, so the classifier excludes them.
CARD_CATEGORY_PREFIX = "feature_"

# Optional feature groups, enabled through ``FeatureSettings.extras``.
OPTIONAL_FEATURES = {
    "activation_calendar": lambda _settings: activation_date_features(),
    "tenure_interactions": tenure_interactions,
    "outlier_rate_combinations": outlier_rate_combinations,
    "lifetime_combinations": lambda _settings: periods.lifetime_value_features(
        with_combinations=True
    ),
}


def join_profiles(*dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames with one row per card on ``card_id``.

    Pass the widest DataFrame last so that it is shuffled only once.
    """
    return reduce(lambda left, right: left.join(right, "card_id", "full"), dfs)


def join_profiles_partitioned(
    cards: DataFrame, profiles: Sequence[DataFrame], num_cards: int
) -> DataFrame:
    """Like ``join_profiles``, but partition about ``num_cards`` cards so each task sorts in memory.

    Chained full outer joins reshuffle every intermediate result. Instead, first extend the narrow
    ``cards`` with the IDs found only in the profiles, so each wide profile is shuffled once.
    Profile IDs must be non-null. They are read twice, so the profiles should be materialized.
    """
    parallelism = cards.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(cards.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    num_partitions = max(
        parallelism * math.ceil(num_cards / CARDS_PER_TASK / parallelism),
        shuffle_partitions,
    )
    profile_ids = reduce(
        DataFrame.union, (profile.select("card_id") for profile in profiles)
    )
    all_cards = join_profiles(
        cards, profile_ids.repartition(num_partitions, "card_id").distinct()
    )
    partitioned_dfs = (
        df.repartition(num_partitions, "card_id") for df in (all_cards, *profiles)
    )
    return reduce(
        lambda left, right: left.join(right.hint("merge"), "card_id", "left"),
        partitioned_dfs,
    )


def build_feature_table(
    cards: DataFrame,
    history: DataFrame,
    recent: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    num_cards: int = 0,
) -> DataFrame:
    """Join the card features with both profiles and add the cross-table features.

    The first and last purchase times are converted to epoch seconds. For materialized inputs, pass
    the largest row count as ``num_cards`` to reduce shuffling and size partitions to fit in memory.
    """
    derived_cols = {}
    for prefix in (HISTORY_SPEC.prefix, RECENT_SPEC.prefix):
        timestamp_cols = [f"{prefix}_purchase_date_min", f"{prefix}_purchase_date_max"]
        offsets = activation_offset_features("first_active_month", *timestamp_cols)
        derived_cols |= {f"{prefix}_{name}": days for name, days in offsets.items()}
        derived_cols |= {column: epoch_seconds(column) for column in timestamp_cols}
    derived_cols |= periods.cross_period_sums() | periods.cross_period_ratios()
    derived_cols |= periods.cross_period_prices() | periods.lifetime_value_features()
    for name in settings.extras:
        derived_cols |= OPTIONAL_FEATURES[name](settings)
    if num_cards > CARDS_PER_TASK:
        return join_profiles_partitioned(
            cards, [recent, history], num_cards
        ).withColumns(derived_cols)
    return join_profiles(cards, recent, history).withColumns(derived_cols)


def get_model_input_columns(
    columns: Iterable[str],
    dropped: Iterable[str] = (),
    dropped_prefixes: Sequence[str] = (),
) -> list[str]:
    """Return the model input columns. ``dropped`` names match exactly; unknown ones are ignored."""
    excluded = {*NON_FEATURE_COLUMNS, *dropped}
    prefixes = tuple(dropped_prefixes)
    return [
        name
        for name in columns
        if name not in excluded and not name.startswith(prefixes)
    ]


def select_features(
    features: DataFrame,
    dropped: Iterable[str] = (),
    dropped_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Select the key, label and model input columns from the feature table."""
    input_cols = get_model_input_columns(features.columns, dropped, dropped_prefixes)
    return features.selectExpr("card_id", *LABEL_COLUMNS, *map(quoted, input_cols))


def split_labeled(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feature table into labeled cards for training and unlabeled cards for scoring."""
    return features.filter("target IS NOT NULL"), features.filter("target IS NULL")


def compute_input_coverage(features: DataFrame) -> DataFrame:
    """Return each model input's non-null count per split and whether the classifier uses it."""
    input_cols = get_model_input_columns(features.columns)
    quoted_cols = [quoted(name) for name in input_cols]
    count_exprs = {
        f"{split}_filled": ", ".join(
            f"count({name}) FILTER (WHERE {predicate})" for name in quoted_cols
        )
        for split, predicate in (
            ("train", "target IS NOT NULL"),
            ("test", "target IS NULL"),
        )
    }
    counts_df = features.selectExpr(
        *(
            f"CAST(array({exprs}) AS array<bigint>) AS {name}"
            for name, exprs in count_exprs.items()
        )
    ).withColumn("feature", lit(input_cols).cast("array<string>"))
    for_classifier = ~col("feature").startswith(CARD_CATEGORY_PREFIX)
    coverage_df = counts_df.select(inline(arrays_zip("feature", *count_exprs)))
    return coverage_df.select(
        "feature", for_classifier.alias("for_classifier"), *count_exprs
    )
