"""Check the feature table's columns and one synthetic card's values against hand-computed results."""

from datetime import datetime

import pytest

from cardsignal.queries.features import feature_table
from tests.awkward_data import write_table

CARD_FEATURES = """
    first_active_month target outliers quarter elapsed_time
    feature_1_outlier_prob feature_1_target_mean feature_2_outlier_prob feature_2_target_mean
    feature_3_outlier_prob feature_3_target_mean
    feature_1_1 feature_1_2 feature_1_3 feature_1_4 feature_1_5
    feature_2_1 feature_2_2 feature_2_3 feature_3_0 feature_3_1
"""
PER_LOG_FEATURES = """
    card_id_size card_id_count purchase_date_min purchase_date_max
    purchase_amount_sum purchase_amount_mean purchase_amount_min purchase_amount_max
    purchase_amount_var purchase_amount_skew
    installments_sum installments_mean installments_max installments_var installments_skew
    month_lag_mean month_lag_min month_lag_max month_lag_var month_lag_skew
    category_1_mean category_2_mean category_3_mean
    merchant_id_nunique merchant_category_id_nunique subsector_id_nunique
    month_nunique month_mean month_min month_max day_nunique day_mean day_min day_max
    hour_nunique hour_mean hour_min hour_max
    weekofyear_nunique weekofyear_mean weekofyear_min weekofyear_max weekday_mean weekend_mean
    children_day_2017_mean black_friday_2017_mean christmas_day_2017_mean mothers_day_2018_mean
    price_mean price_min price_max price_var month_diff_mean month_diff_var month_diff_skew
    duration_mean duration_min duration_max duration_var duration_skew
    amount_month_ratio_mean amount_month_ratio_min amount_month_ratio_max amount_month_ratio_var
    amount_month_ratio_skew category_2_purchase_mean_mean category_3_purchase_mean_mean
    purchase_date_diff purchase_date_average purchase_date_uptonow purchase_date_uptomin
    first_buy last_buy clv
"""
HIST_ONLY_FEATURES = """
    purchase_date_count purchase_date_nunique authorized_flag_mean price_sum
    mothers_day_2017_mean valentine_day_2017_mean fathers_day_2017_mean
    month_diff_min month_diff_max
"""
CROSS_LOG_FEATURES = """
    card_id_total card_id_cnt_total purchase_amount_total purchase_amount_mean purchase_amount_max
    purchase_amount_min month_diff_mean month_lag_mean month_lag_max month_lag_min category_1_mean
    installments_total installments_mean installments_max duration_mean duration_min duration_max
    amount_month_ratio_mean amount_month_ratio_min amount_month_ratio_max
    card_id_cnt_ratio purchase_amount_ratio installments_ratio month_diff_ratio
    price_total price_mean price_max clv_ratio
"""

# The historical transactions are 595, 476 and 396 full days before 2019-01-20; the new one is 324.
HIST_TRANSACTIONS = [
    ("c", "2017-06-03 10:00:00", -0.5, 2, -6, "Y", "N", None, None, None, 1, 5),
    ("c", "2017-10-01 00:00:00", 9.0, 0, -2, "N", "Y", 3.0, "B", "M_0", 2, 5),
    ("c", "2017-12-19 23:00:00", 0.3, 999, 0, "Y", "N", 3.0, "C", "M_1", None, 5),
]
NEW_TRANSACTIONS = [
    ("c", "2018-03-01 12:00:00", 0.4, 4, 2, "Y", "N", 2.0, "A", "M_2", 3, 6)
]

EXPECTED_VALUES = {
    "outliers": 1,
    "quarter": 2,
    "elapsed_time": 629,
    "feature_1_2": 1,
    "feature_3_target_mean": -33,
    "hist_purchase_date_min": (
        datetime(2017, 6, 3, 10) - datetime(1970, 1, 1)
    ).total_seconds(),
    "hist_purchase_amount_sum": 0.6,
    "hist_purchase_amount_max": 0.8,
    "hist_purchase_amount_var": (0.49 + 0.36 + 0.01) / 2,
    "hist_purchase_amount_skew": 1.5 * (-0.343 + 0.216 + 0.001) / 0.43**1.5,
    "hist_installments_mean": 1,
    "hist_installments_skew": None,
    "hist_authorized_flag_mean": 2 / 3,
    "hist_category_2_mean": 7 / 3,
    "hist_category_3_mean": 1,
    "hist_merchant_id_nunique": 2,
    "hist_merchant_category_id_nunique": 2,
    "hist_hour_mean": 11,
    "hist_weekofyear_mean": (22 + 39 + 51) / 3,
    "hist_weekday_mean": (5 + 6 + 1) / 3,
    "hist_weekend_mean": 2 / 3,
    "hist_mothers_day_2017_mean": 0,
    "hist_valentine_day_2017_mean": 8 / 3,
    "hist_fathers_day_2017_mean": 70 / 3,
    "hist_children_day_2017_mean": 11 / 3,
    "hist_black_friday_2017_mean": 54 / 3,
    "hist_christmas_day_2017_mean": (85 + 5) / 3,
    "new_mothers_day_2018_mean": 72,
    "hist_price_sum": -0.25,
    "hist_month_diff_min": 13,
    "hist_month_diff_skew": 0,
    "hist_duration_max": 10.4,
    "hist_amount_month_ratio_min": -0.5 / 13,
    "hist_category_2_purchase_mean_mean": 0.2,
    "hist_purchase_date_diff": 199,
    "hist_purchase_date_average": 199 / 3,
    "hist_purchase_date_uptonow": 396,
    "hist_purchase_date_uptomin": 595,
    "hist_first_buy": 33,
    "new_last_buy": 304,
    "new_month_diff_mean": 12,
    "new_purchase_amount_var": None,
    "card_id_total": 4,
    "purchase_amount_mean": 0.6,
    "installments_ratio": 2,
    "price_total": 1 / 6,
    "clv_ratio": (0.4 / 12) / (3 * 0.6 / 13),
}


def test_feature_names_and_values_match_hand_computed_results(spark, tmp_path):
    write_table(tmp_path, "train_cards", [("c", "2017-05", 2, 1, 0, -33.0)])
    write_table(tmp_path, "test_cards", [])
    write_table(tmp_path, "hist_transactions", HIST_TRANSACTIONS)
    write_table(tmp_path, "new_transactions", NEW_TRANSACTIONS)
    (card,) = feature_table(spark, str(tmp_path)).collect()

    names = (CARD_FEATURES + CROSS_LOG_FEATURES).split()
    names += [
        f"hist_{name}" for name in (PER_LOG_FEATURES + HIST_ONLY_FEATURES).split()
    ]
    names += [f"new_{name}" for name in PER_LOG_FEATURES.split()]
    assert len(names) == 206 and sorted(card.asDict()) == sorted(["card_id", *names])
    assert {name: card[name] for name in EXPECTED_VALUES} == pytest.approx(
        EXPECTED_VALUES
    )
