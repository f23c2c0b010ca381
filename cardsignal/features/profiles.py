"""Aggregate a purchase log into one profile row per card."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import try_divide

from cardsignal.features import purchases
from cardsignal.features.settings import DEFAULT_SETTINGS, HOLIDAYS, FeatureSettings
from cardsignal.functions.dates import whole_days_between
from cardsignal.functions.statistics import SET_AGGREGATE_SQL
from cardsignal.operators.aggregate import (
    AggregationSpec,
    aggregate_by_spec,
    aggregate_unclustered,
    group_statistics,
    profile_table,
)
from cardsignal.operators.lookup import Lookup

# Above this many input partitions, each task sees only one or two purchases for most cards.
SHUFFLE_PARTITIONS = 32
# Above this many rows, the wide aggregation buffers exceed the log's size even with few partitions.
SCATTERED_ROWS = 400_000

_CALENDAR_PARTS = ("month", "day", "hour", "weekofyear")
_CODED_COLUMNS = (
    *_CALENDAR_PARTS,
    "weekday",
    "weekend",
    "authorized_flag",
    "category_1",
    "category_3",
)
_CATEGORY_MEANS = tuple(
    f"{category}_purchase_mean" for category in purchases.AMOUNT_CATEGORIES
)
_MEAN_AMOUNT_AGG = {"purchase_mean": ("mean", "purchase_amount")}
_ACTIVITY_SPAN_INPUTS = ("purchase_date_min", "purchase_date_max", "card_id_size")


@dataclass(frozen=True)
class ProfileSpec:
    """The aggregations to compute for each purchase column and the prefix for their outputs."""

    prefix: str
    statistics: AggregationSpec

    def only(self, outputs: Iterable[str]) -> "ProfileSpec":
        """Return a copy restricted to the given ``<column>_<statistic>`` outputs."""
        requested = set(outputs)
        selected_stats = {
            column: [stat for stat in stats if f"{column}_{stat}" in requested]
            for column, stats in self.statistics.items()
        }
        return self.updated(selected_stats)

    def updated(self, overrides: AggregationSpec) -> "ProfileSpec":
        """Return a copy with per-column overrides. Columns with no statistics are dropped."""
        merged = {**self.statistics, **overrides}
        return replace(
            self,
            statistics={column: stats for column, stats in merged.items() if stats},
        )

    def for_holidays(self, holidays: Collection[str]) -> "ProfileSpec":
        """Adapt the spec to a holiday calendar, dropping absent defaults and adding new holidays.

        A spec that aggregates none of the default holidays is returned unchanged.
        """
        removed = {name: () for name in HOLIDAYS if name not in holidays}
        added = {
            name: self.statistics.get(name, _MEAN_STATS)
            for name in holidays
            if name not in HOLIDAYS
        }
        has_holiday_features = any(name in HOLIDAYS for name in self.statistics)
        return self.updated(removed | added) if has_holiday_features else self


_MEAN_STATS = ("mean",)
_DISTRIBUTION_STATS = ("mean", "min", "max", "var", "skew")

# Aggregations for the recent purchase log.
RECENT_SPEC = ProfileSpec(
    "new",
    {
        "card_id": ("size", "count"),
        "purchase_date": ("min", "max"),
        "purchase_amount": ("sum", *_DISTRIBUTION_STATS),
        "installments": ("sum", "mean", "max", "var", "skew"),
        "month_lag": _DISTRIBUTION_STATS,
        **dict.fromkeys(("category_1", "category_2", "category_3"), _MEAN_STATS),
        **dict.fromkeys(
            ("merchant_id", "merchant_category_id", "subsector_id"), ("nunique",)
        ),
        **dict.fromkeys(_CALENDAR_PARTS, ("nunique", "mean", "min", "max")),
        **dict.fromkeys(("weekday", "weekend"), _MEAN_STATS),
        **dict.fromkeys(
            (
                "children_day_2017",
                "black_friday_2017",
                "christmas_day_2017",
                "mothers_day_2018",
            ),
            _MEAN_STATS,
        ),
        "price": ("mean", "min", "max", "var"),
        "month_diff": ("mean", "var", "skew"),
        "duration": _DISTRIBUTION_STATS,
        "amount_month_ratio": _DISTRIBUTION_STATS,
        **dict.fromkeys(_CATEGORY_MEANS, _MEAN_STATS),
    },
)

# The historical log is longer and includes declined purchases, so it gets extra aggregations.
HISTORY_SPEC = ProfileSpec(
    "hist",
    {
        **RECENT_SPEC.statistics,
        "purchase_date": ("min", "max", "count", "nunique"),
        "authorized_flag": _MEAN_STATS,
        **dict.fromkeys(HOLIDAYS, _MEAN_STATS),
        "price": ("sum", "mean", "min", "max", "var"),
        "month_diff": _DISTRIBUTION_STATS,
    },
)


def category_means(
    raw_df: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> Lookup:
    """Compute the mean purchase amount per region and per payment plan from a raw log."""
    cleaned_df = purchases.clean_purchases(raw_df, settings)
    return group_statistics(cleaned_df, purchases.AMOUNT_CATEGORIES, _MEAN_AMOUNT_AGG)


def build_card_profile(
    raw_df: DataFrame,
    spec: ProfileSpec,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    means: Lookup | None = None,
) -> DataFrame:
    """Clean a raw log, derive the purchase features and aggregate them by card.

    If the spec includes the first and last purchase times and the row count, the
    ``activity_span_features`` columns are added as well. Pass ``means`` from ``category_means`` to
    avoid computing them from this log. A large log is scanned at most three times: a column-pruned
    scan for the means and hot keys, then once for the hot keys and once for the remaining cards.
    """

    def derive_features(df: DataFrame) -> DataFrame:
        if uses_means and means.is_small:
            df = means.attach_groupings(df, purchases.AMOUNT_CATEGORIES)
        calendar_df = purchases.add_holiday_countdowns(
            purchases.add_calendar_parts(df), settings
        )
        return purchases.add_amount_features(calendar_df, settings)

    spec, cleaned_df = spec.for_holidays(settings.holidays), purchases.clean_purchases(
        raw_df, settings
    )
    uses_means = any(column in spec.statistics for column in _CATEGORY_MEANS)
    all_stats = [stat for stats in spec.statistics.values() for stat in stats]
    is_wide = len(all_stats) > len(raw_df.columns) or any(
        stat in SET_AGGREGATE_SQL for stat in all_stats
    )
    table_stats = None
    if is_wide:
        means_args = (
            (purchases.AMOUNT_CATEGORIES, _MEAN_AMOUNT_AGG)
            if uses_means and not means
            else ()
        )
        table_stats = profile_table(cleaned_df, "card_id", *means_args)
    if uses_means:
        means = means or (
            table_stats.group_statistics
            if table_stats
            else category_means(raw_df, settings)
        )
        # Only a broadcast preserves partitioning by card, so join large lookups before the shuffle.
        if not means.is_small:
            cleaned_df = means.attach_groupings(cleaned_df, purchases.AMOUNT_CATEGORIES)

    agg_args = spec.statistics, spec.prefix, _CODED_COLUMNS
    if table_stats and (
        table_stats.size > SCATTERED_ROWS
        or raw_df.rdd.getNumPartitions() > SHUFFLE_PARTITIONS
    ):
        _means, hot_keys, num_rows = table_stats
        profile = aggregate_unclustered(
            cleaned_df, "card_id", hot_keys, derive_features, *agg_args, num_rows
        )
    else:
        profile = aggregate_by_spec(derive_features(cleaned_df), ["card_id"], *agg_args)

    span_inputs = [f"{spec.prefix}_{name}" for name in _ACTIVITY_SPAN_INPUTS]
    if not set(span_inputs) <= set(profile.columns):
        return profile
    span_cols = activity_span_features(*span_inputs, settings.as_of)
    return profile.withColumns(
        {f"{spec.prefix}_{name}": expr for name, expr in span_cols.items()}
    )


def activity_span_features(
    first_col: str, last_col: str, count: str, as_of: date
) -> dict[str, Column]:
    """Return the active days (total and per purchase) and days since the last and first purchase."""
    active_days = whole_days_between(first_col, last_col)
    return {
        "purchase_date_diff": active_days,
        "purchase_date_average": try_divide(active_days, count),
        "purchase_date_uptonow": whole_days_between(last_col, as_of),
        "purchase_date_uptomin": whole_days_between(first_col, as_of),
    }


def activation_offset_features(
    activation_col: str, first_col: str, last_col: str
) -> dict[str, Column]:
    """Return the days from activation to the first and last purchase, which may be negative."""
    return {
        "first_buy": whole_days_between(activation_col, first_col),
        "last_buy": whole_days_between(activation_col, last_col),
    }
