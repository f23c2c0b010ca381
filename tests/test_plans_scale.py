"""Test that physical plans scale to large, skewed tables."""

import re

import pytest

from cardsignal.queries import cards, features, purchases, scores, stacking

FORBIDDEN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
)

QUERIES = [
    purchases.clean_transactions,
    purchases.group_stat_columns,
    cards.one_hot,
    cards.target_encode_out_of_fold,
    cards.assign_stratified_folds,
    cards.permute_target,
    features.feature_table,
    scores.roc_auc,
    scores.quartic_loss,
    scores.gradient_sample,
    stacking.prediction_matrix,
]


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query) -> str:
        query(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_plan_avoids_unscalable_operators_and_skewed_windows(plan_of, query):
    plan = plan_of(query)
    assert not [node for node in (*FORBIDDEN_NODES, "collect_set") if node in plan]
    window_keys = set(re.findall(r"windowspecdefinition\((\w+)", plan))
    assert window_keys <= {"_bucket", "_w0", "_w1"}


@pytest.mark.parametrize(
    "query, columns",
    [
        (purchases.calendar_parts, {"card_id", "purchase_date"}),
        (features.attach_prediction, {"card_id", "target", "split", "probability"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, query, columns):
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan_of(query)))
    assert set(re.findall(r"(\w+):", schemas)) == columns


def test_filters_are_pushed_down(plan_of):
    assert re.search(r"PushedFilters: .*EqualTo\(split,oof\)", plan_of(scores.rmse))
    assert re.search(r"PushedFilters: .*In\(run,", plan_of(stacking.prediction_matrix))


def test_group_statistics_do_not_shuffle_purchases(plan_of):
    assert "hashpartitioning" not in plan_of(purchases.group_stat_columns)


def test_purchase_age_avoids_interval_arithmetic(plan_of):
    assert "make_dt_interval" not in plan_of(purchases.amount_time_terms)
