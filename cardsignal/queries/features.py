"""Queries on the feature table, which joins cards with their history and recent profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cardsignal.features import table
from cardsignal.features.cards import card_features
from cardsignal.operators import predictions, scaling
from cardsignal.plans import feature_reports
from cardsignal.plans.workspace import Workspace
from cardsignal.queries import profiles
from cardsignal.queries.cards import ALL_CARDS_SQL, ENTITY_FEATURES_SQL
from cardsignal.session import run_concurrently
from cardsignal.sources.drop_lists import parse_drop_lists, get_drop_list
from cardsignal.sources.scratch import checkpoint
from cardsignal.sources.tables import read_cards, read_table

SCALED_COLUMNS = (
    "elapsed_time",
    "feature_1_target_mean",
    "hist_card_id_count",
    "hist_purchase_amount_sum",
    "hist_authorized_flag_mean",
    "hist_purchase_date_uptonow",
    "new_card_id_count",
    "new_purchase_amount_mean",
    "new_month_lag_max",
    "hist_clv",
)


def load_stored_drop_list(spark: SparkSession, data_dir: str) -> list[str]:
    """Load the features to exclude from models from the ``drop_lists`` table."""
    return get_drop_list(parse_drop_lists(read_table(spark, data_dir, "drop_lists")))


def load_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored outlier classifier probabilities as a predictions table."""
    scores_df = read_table(spark, data_dir, "outlier_scores")
    return scores_df.withColumnRenamed("probability", "prediction")


def _build_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_features(read_cards(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 206 features for every card that appears in a card table or transaction log."""
    builders = (_build_card_features, profiles.history_profile, profiles.recent_profile)
    return table.build_feature_table(
        *run_concurrently(spark, lambda build: build(spark, data_dir), builders)
    )


_EPOCH_SECONDS_SQL = ", ".join(
    f"epoch({log}_purchase_date_{agg}) AS {log}_purchase_date_{agg}"
    for log in ("hist", "new")
    for agg in ("min", "max")
)

_DAY_OFFSETS_SQL = ", ".join(
    f"{profiles.days_sql('first_active_month', f'{log}_purchase_date_{agg}')} AS {log}_{name}"
    for log in ("hist", "new")
    for agg, name in (("min", "first_buy"), ("max", "last_buy"))
)

FEATURE_TABLE_SQL = f"""
    SELECT * REPLACE ({_EPOCH_SECONDS_SQL}), {_DAY_OFFSETS_SQL}, {profiles.SUM_COLUMNS_SQL},
           {profiles.RATIO_COLUMNS_SQL}, {profiles.LIFETIME_COLUMNS_SQL}
    FROM ({ENTITY_FEATURES_SQL})
    FULL JOIN ({profiles.RECENT_PROFILE_SQL}) USING (card_id)
    FULL JOIN ({profiles.HISTORY_PROFILE_SQL}) USING (card_id)
"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored drop list and count the non-null values of each remaining feature."""
    drop_list = load_stored_drop_list(spark, data_dir)
    selected_df = table.select_features(feature_table(spark, data_dir), drop_list)
    return table.compute_input_coverage(selected_df)


SELECT_FEATURES_SQL = f"""
    WITH filled AS (
        SELECT target IS NOT NULL AS is_train,
               COLUMNS(* EXCLUDE ({", ".join(table.NON_FEATURE_COLUMNS)})) IS NOT NULL
        FROM ({FEATURE_TABLE_SQL})
    )
    SELECT feature, NOT starts_with(feature, 'feature_') AS for_classifier,
           count(*) FILTER (is_filled AND is_train) AS train_filled,
           count(*) FILTER (is_filled AND NOT is_train) AS test_filled
    FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE is_train) INTO NAME feature VALUE is_filled)
    WHERE NOT contains(
        (SELECT features FROM drop_lists WHERE metric = 'split' AND threshold = 99),
        chr(39) || feature || chr(39)
    )
    GROUP BY feature
"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale ten features for all cards, using ranges fitted on the training set."""
    split = when(col("target").isNotNull(), "train").otherwise("test").alias("split")
    features_df = checkpoint(
        feature_table(spark, data_dir).select("card_id", split, *SCALED_COLUMNS)
    )
    ranges = scaling.column_ranges(
        features_df.filter("split = 'train'"), SCALED_COLUMNS
    )
    return scaling.minmax_scale(features_df, ranges)


_SCALED_SQL = ", ".join(
    f"""({name} - (SELECT min({name}) FROM train))
        / (SELECT coalesce(nullif(max({name}) - min({name}), 0), 1) FROM train) AS {name}"""
    for name in SCALED_COLUMNS
)

MINMAX_SCALE_SQL = f"""
    WITH cards AS MATERIALIZED ({FEATURE_TABLE_SQL}), train AS (FROM cards WHERE target IS NOT NULL)
    SELECT card_id, if(target IS NULL, 'test', 'train') AS split, {_SCALED_SQL} FROM cards
"""


def attach_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's split, presence in each source and stored outlier probability."""
    listed_df = read_cards(spark, data_dir).select(
        "card_id", "target", lit(True).alias("is_listed")
    )
    counts_df = profiles.both_profiles(spark, data_dir, ["card_id_size"])
    cards_df = table.join_profiles(counts_df, listed_df).fillna({"is_listed": False})
    scores_df = load_outlier_scores(spark, data_dir)
    return predictions.attach_prediction(cards_df, scores_df, "outlier_prob").select(
        *("card_id", "split", "is_listed", "hist_card_id_size", "new_card_id_size"),
        *("target", "outlier_prob"),
    )


ATTACH_PREDICTION_SQL = f"""
    WITH cards AS (
        SELECT card_id, if(target IS NULL, 'submission', 'oof') AS split,
               coalesce(listed, false) AS is_listed, hist_card_id_size, new_card_id_size, target
        FROM (SELECT card_id, target, true AS listed FROM ({ALL_CARDS_SQL}))
        FULL JOIN (SELECT card_id, count(*) AS hist_card_id_size FROM hist_transactions GROUP BY 1)
            USING (card_id)
        FULL JOIN (SELECT card_id, count(*) AS new_card_id_size FROM new_transactions GROUP BY 1)
            USING (card_id)
        WHERE card_id IS NOT NULL
    )
    SELECT cards.*, probability AS outlier_prob
    FROM cards LEFT JOIN outlier_scores USING (card_id, split)
"""


def bin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each candidate feature as 255 quantile bins and return the exact bin edges."""
    return feature_reports.store_bins(Workspace.fresh(spark, data_dir), 255).edges.rows


_FEATURE_VALUES_SQL = f"""
    SELECT is_train, feature, boxed[1] AS value FROM (
        UNPIVOT (
            SELECT target IS NOT NULL AS is_train,
                   [COLUMNS(* EXCLUDE ({", ".join(table.NON_FEATURE_COLUMNS)}))::DOUBLE]
            FROM ({FEATURE_TABLE_SQL})
        ) ON COLUMNS(* EXCLUDE is_train) INTO NAME feature VALUE boxed
    )
"""

BIN_EDGES_SQL = f"""
    SELECT feature, cut::INT AS cut, filled, edges[cut] AS edge
    FROM (
        SELECT feature, filled, [sorted[(k * filled + 254) // 255] FOR k IN range(1, 255)] AS edges
        FROM (
            SELECT feature, count(value) FILTER (is_train) AS filled,
                   list_sort(list(value) FILTER (is_train AND value IS NOT NULL)) AS sorted
            FROM ({_FEATURE_VALUES_SQL}) GROUP BY feature
        )
    ), range(1, 255) AS cuts (cut)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each candidate feature's distribution drift between the training and test sets."""
    return feature_reports.report_drift(Workspace.fresh(spark, data_dir)).rows


FEATURE_DRIFT_SQL = f"""
    WITH pooled AS MATERIALIZED ({_FEATURE_VALUES_SQL}),
    steps AS (
        SELECT feature, value, count(*) FILTER (is_train) train, count(*) FILTER (NOT is_train) test
        FROM pooled WHERE value IS NOT NULL GROUP BY feature, value
    ),
    gaps AS (
        SELECT feature, abs(sum(train) OVER upto / nullif(sum(train) OVER whole, 0)
                            - sum(test) OVER upto / nullif(sum(test) OVER whole, 0)) AS gap
        FROM steps
        WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY value)
        QUALIFY coalesce(lead(value) OVER upto - value >= 1e-9, true)
    )
    SELECT feature,
           avg((value IS NULL)::INT) FILTER (is_train) AS train_null_share,
           avg((value IS NULL)::INT) FILTER (NOT is_train) AS test_null_share,
           avg(value) FILTER (is_train) AS train_mean,
           avg(value) FILTER (NOT is_train) AS test_mean,
           (SELECT max(gap) FROM gaps WHERE gaps.feature = pooled.feature) AS distance
    FROM pooled GROUP BY feature
"""
