"""Features derived from the card tables alone: tenure and categorical encodings."""

from dataclasses import replace
from functools import reduce
from itertools import combinations
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, quarter, try_divide, year

from cardsignal.features.settings import DEFAULT_SETTINGS, FeatureSettings
from cardsignal.functions import dates
from cardsignal.functions.arithmetic import row_std, row_sum
from cardsignal.functions.cleaning import flag_below
from cardsignal.operators.encoding import find_levels, one_hot, target_means
from cardsignal.operators.lookup import Lookup

ENCODED_LABELS = {"outlier_prob": "outliers", "target_mean": "target"}


def flag_outliers(
    cards: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the binary ``outliers`` label, which is null for cards without a target."""
    return cards.withColumn("outliers", flag_below("target", settings.outlier_below))


def drop_outliers(cards: DataFrame) -> DataFrame:
    """Filter out outlier cards, keeping unlabeled ones."""
    return cards.filter("outliers IS DISTINCT FROM 1")


def add_tenure(
    cards: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse ``first_active_month`` as a date and add ``quarter`` and ``elapsed_time`` in days."""
    activation_col = "first_active_month"
    return cards.withColumn(
        activation_col, dates.parse_month(activation_col)
    ).withColumns(
        {
            "quarter": quarter(activation_col),
            "elapsed_time": dates.whole_days_between(activation_col, settings.as_of),
        }
    )


def infer_card_levels(
    cards: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> FeatureSettings:
    """Return ``settings`` with the one-hot levels replaced by those observed in ``cards``."""
    return replace(settings, card_levels=find_levels(cards, list(settings.card_levels)))


def compute_target_encodings(
    cards: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> Lookup:
    """Compute the outlier rate and mean target of the labeled cards for each category level."""
    return target_means(
        flag_outliers(cards, settings), list(settings.card_levels), ENCODED_LABELS
    )


def card_features(
    cards: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    encodings: Lookup | None = None,
) -> DataFrame:
    """Add the outlier label, tenure, target encodings and one-hot columns to raw cards.

    Pass ``encodings`` from ``compute_target_encodings`` to avoid fitting them on ``cards``.
    """
    labeled_df = add_tenure(flag_outliers(cards, settings), settings)
    encodings = encodings or compute_target_encodings(cards, settings)
    encoded_df = encodings.attach_groupings(labeled_df, list(settings.card_levels))
    features_df, _one_hot_cols = one_hot(
        encoded_df, settings.card_levels, null_level=False
    )
    return features_df


def activation_date_features() -> dict[str, Column]:
    """Return optional columns for ``card_features``: the calendar parts of the activation date."""
    activation_col = "first_active_month"
    parts = dates.calendar_parts(activation_col)
    return {
        "first_year": year(activation_col),
        **{
            f"first_{name}": parts[name]
            for name in ("month", "weekofyear", "weekday", "weekend")
        },
    }


def tenure_interactions(
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> dict[str, Column]:
    """Return optional columns for ``card_features``: outlier rate/tenure products and ratios."""
    tenure_days = col("elapsed_time")
    rates = _outlier_rate_features(settings)
    return {
        **{f"days_{name}": tenure_days * rate for name, rate in rates.items()},
        **{
            f"days_{name}_ratio": try_divide(rate, tenure_days)
            for name, rate in rates.items()
        },
    }


def outlier_rate_combinations(
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> dict[str, Column]:
    """Return optional columns for ``card_features``: row-wise aggregates of the outlier rates.

    The min, max and standard deviation ignore null rates. The other columns propagate nulls.
    """
    rates = _outlier_rate_features(settings)
    rate_cols = list(rates.values())
    pairs = list(combinations(rates, 2))
    return {
        "feature_outlier_prob_sum": row_sum(rate_cols),
        "feature_outlier_prob_product": reduce(mul, rate_cols),
        "feature_outlier_prob_mean": row_sum(rate_cols) / len(rate_cols),
        **{f"{left}_plus_{right}": rates[left] + rates[right] for left, right in pairs},
        **{f"{left}_mul_{right}": rates[left] * rates[right] for left, right in pairs},
        "feature_outlier_prob_max": greatest(*rate_cols),
        "feature_outlier_prob_min": least(*rate_cols),
        "feature_outlier_prob_std": row_std(rate_cols),
    }


def _outlier_rate_features(settings: FeatureSettings) -> dict[str, Column]:
    return {
        name.replace("_", ""): col(f"{name}_outlier_prob")
        for name in settings.card_levels
    }
