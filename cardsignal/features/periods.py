"""Cross-period features that combine a card's recent and historical profiles.

A feature is null if the card is missing from a log it depends on, or if a divisor is zero.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide

# Feature name -> profile statistic to sum across the two periods.
SUM_FEATURES = {
    "card_id_total": "card_id_size",
    "card_id_cnt_total": "card_id_count",
    "purchase_amount_total": "purchase_amount_sum",
    "purchase_amount_mean": "purchase_amount_mean",
    "purchase_amount_max": "purchase_amount_max",
    "purchase_amount_min": "purchase_amount_min",
    "month_diff_mean": "month_diff_mean",
    "month_lag_mean": "month_lag_mean",
    "month_lag_max": "month_lag_max",
    "month_lag_min": "month_lag_min",
    "category_1_mean": "category_1_mean",
    "installments_total": "installments_sum",
    "installments_mean": "installments_mean",
    "installments_max": "installments_max",
    "duration_mean": "duration_mean",
    "duration_min": "duration_min",
    "duration_max": "duration_max",
    "amount_month_ratio_mean": "amount_month_ratio_mean",
    "amount_month_ratio_min": "amount_month_ratio_min",
    "amount_month_ratio_max": "amount_month_ratio_max",
}

# Feature name -> profile statistic for the recent-to-historical ratio.
RATIO_FEATURES = {
    "card_id_cnt_ratio": "card_id_count",
    "purchase_amount_ratio": "purchase_amount_sum",
    "installments_ratio": "installments_sum",
    "month_diff_ratio": "month_diff_mean",
}

# Feature name -> (amount statistic, installments statistic) for the cross-period price.
PRICE_FEATURES = {
    "price_total": ("purchase_amount_sum", "installments_sum"),
    "price_mean": ("purchase_amount_mean", "installments_mean"),
    "price_max": ("purchase_amount_max", "installments_max"),
}

LIFETIME_VALUE_INPUTS = ("card_id_count", "purchase_amount_sum", "month_diff_mean")


def cross_period_sums() -> dict[str, Column]:
    """Sum the recent and historical statistics. Means, mins and maxes are summed, not pooled."""
    return {
        name: _sum_across_periods(statistic) for name, statistic in SUM_FEATURES.items()
    }


def cross_period_ratios() -> dict[str, Column]:
    """Divide recent by historical statistics. A ratio above 1 indicates increased activity."""
    return {
        name: try_divide(f"new_{stat}", f"hist_{stat}")
        for name, stat in RATIO_FEATURES.items()
    }


def cross_period_prices() -> dict[str, Column]:
    """Return the amount per installment across both periods."""
    return {
        name: try_divide(_sum_across_periods(amount), _sum_across_periods(installments))
        for name, (amount, installments) in PRICE_FEATURES.items()
    }


def lifetime_value_features(with_combinations: bool = False) -> dict[str, Column]:
    """Return the customer lifetime value (CLV) for each period and the ratio of the two.

    CLV is purchase count * total amount / mean ``month_diff``. Set ``with_combinations`` to also
    include the mean and product of the two values.
    """
    history = _lifetime_value("hist")
    recent = _lifetime_value("new")
    features = {
        "hist_clv": history,
        "new_clv": recent,
        "clv_ratio": try_divide(recent, history),
    }
    if with_combinations:
        features |= {"clv_mean": (recent + history) / 2, "clv_prod": recent * history}
    return features


def _sum_across_periods(statistic: str) -> Column:
    # Starting from 0L promotes integers to bigint, which prevents overflow.
    return expr(f"0L + new_{statistic} + hist_{statistic}")


def _lifetime_value(prefix: str) -> Column:
    count, total_amount, mean_age = (
        col(f"{prefix}_{name}") for name in LIFETIME_VALUE_INPUTS
    )
    return try_divide(count * total_amount, mean_age)
