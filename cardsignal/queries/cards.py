"""Queries on the card tables: encodings, fold assignment and label permutation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from cardsignal.features import cards
from cardsignal.features.settings import CARD_LEVELS
from cardsignal.functions.names import alias_columns, quoted
from cardsignal.operators import encoding, sampling
from cardsignal.operators.predictions import OOF
from cardsignal.plans.workspace import Workspace
from cardsignal.sources.tables import read_cards, read_table

ALL_CARDS_SQL = """
    SELECT *, (target < -30)::INT AS outliers
    FROM (FROM train_cards UNION ALL BY NAME FROM test_cards)
"""


def entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one row per card: outlier label, tenure, target encodings and indicators."""
    return Workspace.fresh(spark, data_dir).card_features().rows


_ENCODINGS_SQL = ", ".join(
    f"""CASE WHEN {category} IS NOT NULL THEN avg({label}) OVER (PARTITION BY {category}) END
        AS {category}_{suffix}"""
    for category in CARD_LEVELS
    for suffix, label in (("outlier_prob", "outliers"), ("target_mean", "target"))
)

_INDICATORS_SQL = ", ".join(
    f"({category} IS NOT DISTINCT FROM {level})::INT AS {category}_{level}"
    for category, levels in CARD_LEVELS.items()
    for level in levels
)

ENTITY_FEATURES_SQL = rf"""
    SELECT card_id, activation AS first_active_month, target, outliers,
           quarter(activation)::INT AS quarter, DATE '2019-01-20' - activation AS elapsed_time,
           {_ENCODINGS_SQL}, {_INDICATORS_SQL}
    FROM (
        SELECT *, CASE WHEN regexp_full_match(first_active_month, '\d\d\d\d-\d\d')
                       THEN try_strptime(first_active_month, '%Y-%m')::DATE END AS activation
        FROM ({ALL_CARDS_SQL})
    )
"""


def tenure_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's activation date parts and tenure/outlier-rate interaction features."""
    return cards.card_features(read_cards(spark, data_dir)).select(
        "card_id",
        *alias_columns(cards.activation_date_features()),
        "elapsed_time",
        *alias_columns(cards.tenure_interactions()),
    )


TENURE_INTERACTIONS_SQL = f"""
    SELECT card_id, year(first_active_month)::INT AS first_year,
           month(first_active_month)::INT AS first_month,
           week(first_active_month)::INT AS first_weekofyear,
           (isodow(first_active_month) - 1)::INT AS first_weekday,
           coalesce(isodow(first_active_month) > 5, false)::INT AS first_weekend, elapsed_time,
           elapsed_time * feature_1_outlier_prob AS days_feature1,
           elapsed_time * feature_2_outlier_prob AS days_feature2,
           elapsed_time * feature_3_outlier_prob AS days_feature3,
           feature_1_outlier_prob / nullif(elapsed_time, 0) AS days_feature1_ratio,
           feature_2_outlier_prob / nullif(elapsed_time, 0) AS days_feature2_ratio,
           feature_3_outlier_prob / nullif(elapsed_time, 0) AS days_feature3_ratio
    FROM ({ENTITY_FEATURES_SQL})
"""


def rowwise_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sums, products, mean, min, max and stddev of each card's three outlier rates."""
    features_df = cards.card_features(read_cards(spark, data_dir))
    return features_df.select(
        "card_id", *alias_columns(cards.outlier_rate_combinations())
    )


ROWWISE_STATS_SQL = f"""
    SELECT card_id, a + b + c AS feature_outlier_prob_sum,
           a * b * c AS feature_outlier_prob_product, (a + b + c) / 3 AS feature_outlier_prob_mean,
           a + b AS feature1_plus_feature2, a + c AS feature1_plus_feature3,
           b + c AS feature2_plus_feature3, a * b AS feature1_mul_feature2,
           a * c AS feature1_mul_feature3, b * c AS feature2_mul_feature3,
           list_max([a, b, c]) AS feature_outlier_prob_max,
           list_min([a, b, c]) AS feature_outlier_prob_min,
           list_stddev_samp([a, b, c]) AS feature_outlier_prob_std
    FROM (
        SELECT card_id, feature_1_outlier_prob AS a, feature_2_outlier_prob AS b,
               feature_3_outlier_prob AS c
        FROM ({ENTITY_FEATURES_SQL})
    )
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the observed card category levels, with one row per card and indicator."""
    raw_df = read_cards(spark, data_dir)
    wide_df, names = encoding.one_hot(
        raw_df, encoding.find_levels(raw_df, list(CARD_LEVELS))
    )
    return wide_df.unpivot(
        "card_id", [quoted(name) for name in names], "indicator_name", "is_set"
    )


ONE_HOT_SQL = f"""
    WITH cells AS (
        SELECT card_id, category, coalesce(code::VARCHAR, 'nan') AS level
        FROM ({ALL_CARDS_SQL})
        UNPIVOT INCLUDE NULLS (code FOR category IN (feature_1, feature_2, feature_3))
    ),
    levels AS (SELECT category, level FROM cells UNION SELECT category, 'nan' FROM cells)
    SELECT card_id, category || '_' || levels.level AS indicator_name,
           (cells.level = levels.level)::INT AS is_set
    FROM cells JOIN levels USING (category)
"""


def with_stored_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cards, with each training card's ``fold`` from the stored outlier scores."""
    scores_df = read_table(spark, data_dir, "outlier_scores")
    folds_df = scores_df.filter(col("split") == OOF).select("card_id", "fold")
    joined_df = read_cards(spark, data_dir).join(folds_df, "card_id", "left")
    return joined_df.withColumn("fold", when(col("target").isNotNull(), col("fold")))


def target_encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold target encodings; training cards with no stored fold use fold 0."""
    fold = when(col("target").isNotNull(), zeroifnull("fold"))
    cards_df = cards.flag_outliers(with_stored_folds(spark, data_dir)).withColumn(
        "fold", fold
    )
    encoded_df = encoding.target_encode_out_of_fold(
        cards_df, list(CARD_LEVELS), cards.ENCODED_LABELS
    )
    return encoded_df.select(
        "card_id", "fold", *encoded_df.columns[len(cards_df.columns) :]
    )


_OUT_OF_FOLD_MEANS_SQL = ", ".join(
    f"""(SELECT avg(peer.{label}) FROM cards AS peer
         WHERE peer.{category} = card.{category} AND peer.fold IS DISTINCT FROM card.fold)
        AS {category}_{suffix}"""
    for category in CARD_LEVELS
    for suffix, label in (("outlier_prob", "outliers"), ("target_mean", "target"))
)

TARGET_ENCODE_OUT_OF_FOLD_SQL = f"""
    WITH cards AS (
        SELECT c.*, CASE WHEN target IS NOT NULL THEN coalesce(s.fold, 0) END AS fold
        FROM ({ALL_CARDS_SQL}) AS c
        LEFT JOIN outlier_scores AS s ON s.card_id = c.card_id AND s.split = 'oof'
    )
    SELECT card_id, fold, {_OUT_OF_FOLD_MEANS_SQL} FROM cards AS card
"""


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training cards to 11 shuffled folds of near-equal size."""
    train_df = read_table(spark, data_dir, "train_cards").select("card_id")
    return sampling.assign_folds(train_df, "card_id")


def assign_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training cards to 5 shuffled folds, stratified by the outlier label."""
    train_df = cards.flag_outliers(read_table(spark, data_dir, "train_cards"))
    labels_df = train_df.select("card_id", "outliers")
    return sampling.assign_folds(
        labels_df, "card_id", folds=sampling.STRATIFIED_FOLDS, stratify_by="outliers"
    )


def permute_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training card with its original target and a randomly permuted target."""
    return sampling.permute_column(
        read_table(spark, data_dir, "train_cards"), "card_id", "target"
    )
