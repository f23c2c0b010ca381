"""Row-level purchase features. Every transform preserves all rows and unrelated columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsignal.features.settings import DEFAULT_SETTINGS, FeatureSettings
from cardsignal.functions import dates
from cardsignal.functions.cleaning import (
    cap_values,
    fill_missing,
    map_codes,
    nullify_sentinels,
)
from cardsignal.operators.aggregate import add_group_statistics

# Integer encodings for the Y/N flags and the payment plan.
FLAG_CODES = {"Y": 1, "N": 0}
INSTALLMENT_PLAN_CODES = {"A": 0, "B": 1, "C": 2}

AMOUNT_CATEGORIES = ("category_2", "category_3")


def clean_purchases(
    raw_df: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Impute, cap, encode and cast the columns of a raw batch or streaming purchase log.

    Unparseable timestamps and unknown codes become null. If ``strict`` is set, a flag other than
    Y or N fails the job.
    """
    return raw_df.withColumns(
        {
            "purchase_date": dates.parse_timestamp("purchase_date"),
            "purchase_amount": cap_values("purchase_amount", settings.amount_cap),
            "installments": nullify_sentinels(
                "installments", settings.unknown_installments
            ),
            "authorized_flag": map_codes("authorized_flag", FLAG_CODES, strict=strict),
            "category_1": map_codes("category_1", FLAG_CODES, strict=strict),
            "category_2": fill_missing("category_2", float(settings.default_region)),
            "category_3": map_codes(
                "category_3", INSTALLMENT_PLAN_CODES, settings.default_plan
            ),
            "merchant_id": fill_missing("merchant_id", settings.default_merchant),
        }
    )


def add_calendar_parts(purchases: DataFrame) -> DataFrame:
    """Add ``month``, ``day``, ``hour``, ``weekofyear``, ``weekday`` and ``weekend``."""
    return purchases.withColumns(dates.calendar_parts("purchase_date"))


def add_holiday_countdowns(
    purchases: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the days until each holiday, or 0 if it has passed or is outside the horizon."""
    countdowns = dates.holiday_countdowns(
        "_age", settings.as_of, settings.holidays, settings.holiday_horizon
    )
    return _add_age_days(purchases, settings).withColumns(countdowns).drop("_age")


def add_amount_features(
    purchases: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the price per installment, ``month_diff``, and the amount multiplied and divided by it.

    Division by zero yields null, since one infinite price would corrupt the card's aggregates.
    """
    base_cols = {
        "price": expr("try_divide(purchase_amount, installments)"),
        "month_diff": dates.month_diff("_age", "month_lag"),
    }
    weighted_cols = {
        "duration": expr("purchase_amount * month_diff"),
        "amount_month_ratio": expr("try_divide(purchase_amount, month_diff)"),
    }
    return (
        _add_age_days(purchases, settings)
        .withColumns(base_cols)
        .withColumns(weighted_cols)
        .drop("_age")
    )


def add_category_amount_stats(
    purchases: DataFrame,
    statistics: Sequence[str] = ("mean", "min", "max", "sum"),
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``<category>_purchase_<statistic>`` amount aggregates per region and per payment plan."""
    aggregations = {
        f"purchase_{stat}": (stat, "purchase_amount") for stat in statistics
    }
    return add_group_statistics(purchases, AMOUNT_CATEGORIES, aggregations, within)


def _add_age_days(purchases: DataFrame, settings: FeatureSettings) -> DataFrame:
    return purchases.withColumn(
        "_age", dates.whole_days_between("purchase_date", settings.as_of)
    )
