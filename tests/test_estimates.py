"""Tests that approximate queries stay within their error bounds of a brute-force result."""

import bisect
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, log10

from cardsignal.operators import metrics
from cardsignal.operators.aggregate import aggregate_by_spec
from cardsignal.queries import purchases, scores
from cardsignal.session import create_small_df
from cardsignal.sources.tables import LOG_TABLES
from tests.awkward_data import write_table
from tests.comparing import to_sorted_tuples, run_sql


def pairwise_auc(positives, negatives) -> float:
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_amount_quantiles_are_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows = sorted(purchases.approx_amount_quantiles(spark, input_dir).collect())
    assert len(rows) == 14
    for row in rows:
        sql = f"SELECT purchase_amount AS a FROM {LOG_TABLES[row.log_name]} WHERE a NOT NULL"
        amounts = sorted(run_sql(sql, input_dir)["a"].to_pylist())
        assert (row.amounts, row.over_cap) == (
            len(amounts),
            sum(a > 0.8 for a in amounts),
        )
        min_rank = bisect.bisect_left(amounts, row.amount) + 1
        max_rank = bisect.bisect_right(amounts, row.amount)
        tolerance = 0.0005 * len(amounts) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(amounts) * row.per_mille / 1000
            <= max_rank + tolerance
        )


def test_empty_transaction_log_returns_null_quantiles(spark, tmp_path):
    for name in LOG_TABLES.values():
        write_table(tmp_path, name, [])
    rows = purchases.approx_amount_quantiles(spark, str(tmp_path)).collect()
    assert [row[2:] for row in rows] == [(0, 0, None)] * 14


def test_approx_distinct_count_ignores_order_and_duplicates(spark):
    def estimate_distinct(df):
        keyed_df = df.withColumn("key", floor(log10(col("id") + 1)))
        return to_sorted_tuples(
            aggregate_by_spec(keyed_df, ["key"], {"id": ["approx_nunique"]})
        )

    reversed_df = spark.range(199_999, -1, -1, numPartitions=7)
    assert estimate_distinct(spark.range(0, 200_000, 1, 1)) == estimate_distinct(
        reversed_df.union(reversed_df)
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approx_auc_is_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    scored = run_sql(scores.SCORED_RUNS_SQL, input_dir).to_pandas()
    estimates = {
        row.run: row[1:] for row in scores.approx_roc_auc(spark, input_dir).collect()
    }
    assert len(estimates) == scored["run"].nunique()
    for run, rows in scored.groupby("run"):
        outliers, inliers = (
            -rows.prediction[(rows.target < -30) == label].values for label in (1, 0)
        )
        expected = len(outliers), len(inliers), pairwise_auc(outliers, inliers)
        assert estimates[run] == pytest.approx(expected, abs=0.005)


@pytest.mark.parametrize(
    "area, error", [(metrics.roc_auc, 1e-12), (metrics.approx_roc_auc, 0.005)]
)
def test_auc_handles_many_ties_and_missing_class(spark, configure, area, error):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    positives = [rng.choice([0.5, rng.random() + 0.2]) for _ in range(700)]
    negatives = [rng.choice([0.5, 0.0, rng.random()]) for _ in range(4_000)]
    rows = [("both", 1, p) for p in positives] + [("both", 0, p) for p in negatives]
    rows += [("ones", 1, 0.3), ("zeros", 0, 0.3)]
    scored = create_small_df(spark, rows, "run string, label int, prediction double")
    both_classes, positives_only, negatives_only = to_sorted_tuples(
        area(scored, ["run"])
    )
    assert both_classes[3] == pytest.approx(
        pairwise_auc(positives, negatives), abs=error
    )
    assert (positives_only, negatives_only) == (
        ("ones", 1, 0, None),
        ("zeros", 0, 1, None),
    )
