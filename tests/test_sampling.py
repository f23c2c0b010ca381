import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from cardsignal.operators import ranking, sampling, summaries
from cardsignal.queries import cards, scores
from cardsignal.session import create_small_df
from cardsignal.sources.tables import read_table
from tests.comparing import to_sorted_tuples


@pytest.fixture
def many_buckets(configure):
    """Disable AQE partition coalescing so that ranks span multiple buckets."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def gradients(spark):
    """Return 300 gradients, a third of which are tied in absolute value."""
    rng = random.Random(2)
    values = [0.5, -0.5] * 50 + [rng.gauss(0, 9) for _ in range(200)]
    rows = [(f"c{index}", value) for index, value in enumerate(values)]
    return create_small_df(spark, rows, "card_id string, gradient double")


def test_running_totals_span_buckets_and_keep_null_groups(spark, many_buckets):
    group_sizes = {"large": 200, "single": 1, None: 30}
    rows = [
        (group, n, n % 7) for group, size in group_sizes.items() for n in range(size)
    ]
    df = create_small_df(spark, rows, "team string, n int, value int")
    totals = ranking.running_total(df, col("value"), [desc("n")], ["team"]).collect()
    for group in group_sizes:
        group_rows = sorted(
            (row for row in totals if row.team == group), key=lambda row: -row.n
        )
        expected = list(accumulate(row.value for row in group_rows))
        assert [row.running_total for row in group_rows] == expected
        assert {row.group_total for row in group_rows} == {expected[-1]}


def test_folds_are_complete_balanced_and_randomized(spark, data_dir):
    folds = [
        fold for _card_id, fold in to_sorted_tuples(cards.assign_folds(spark, data_dir))
    ]
    fold_sizes = Counter(folds)
    assert len(folds) == read_table(spark, data_dir, "train_cards").count()
    assert sorted(fold_sizes) == list(range(1, 12))
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    assert len(set(np.diff(folds) % 11)) == 11


def test_folds_depend_on_seed_but_not_partitioning(spark, awkward_dir, configure):
    train_df = read_table(spark, awkward_dir, "train_cards").select("card_id")
    folds = to_sorted_tuples(sampling.assign_folds(train_df, "card_id"))
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        to_sorted_tuples(sampling.assign_folds(train_df.repartition(5), "card_id"))
        == folds
    )
    assert to_sorted_tuples(sampling.assign_folds(train_df, "card_id", seed=1)) != folds


@pytest.mark.parametrize("size", [0, 10])
def test_assign_folds_rejects_fewer_rows_than_folds(spark, size):
    with pytest.raises(ValueError, match="fewer than 11 rows"):
        sampling.assign_folds(spark.range(size), "id")


def test_stratified_folds_are_balanced_within_each_class(spark, data_dir):
    counts = Counter(
        row[1:] for row in cards.assign_stratified_folds(spark, data_dir).collect()
    )
    for label in (0, 1):
        fold_sizes = [counts[label, fold] for fold in range(1, 6)]
        assert 0 < min(fold_sizes) >= max(fold_sizes) - 1


def test_permutation_preserves_values_and_removes_correlation(spark, data_dir):
    rows = to_sorted_tuples(cards.permute_target(spark, data_dir))
    _card_ids, original, permuted = zip(*rows, strict=True)
    assert sorted(original) == sorted(permuted)
    assert abs(np.corrcoef(original, permuted)[0, 1]) < 5 / math.sqrt(len(rows))

    train_df = read_table(spark, data_dir, "train_cards").repartition(7)
    assert (
        to_sorted_tuples(sampling.permute_column(train_df, "card_id", "target")) == rows
    )


def test_gradient_sampling_is_applied_per_run(spark, awkward_dir, many_buckets):
    rates = sampling.GradientRates()
    rows = scores.gradient_sample(spark, awkward_dir).collect()
    assert len(rows) == scores.load_scored_runs(spark, awkward_dir).count()
    for run in {row.run for row in rows}:
        ranked = [row for row in rows if row.run == run]
        ranked.sort(key=lambda row: (-abs(row.gradient), row.card_id))
        num_top, num_sampled = int(rates.top * len(ranked)), int(
            rates.other * len(ranked)
        )
        assert all(row.is_top and row.weight == 1 for row in ranked[:num_top])
        assert not any(row.is_top for row in ranked[num_top:])
        weight_counts = Counter(row.weight for row in ranked[num_top:])
        assert weight_counts == {
            rates.other_weight: num_sampled,
            0.0: len(ranked) - num_top - num_sampled,
        }


@pytest.mark.parametrize("top_rows_limit", [0, 10, 1_000])
@pytest.mark.parametrize("top, other", [(0.8, 0.1), (0.0, 0.5), (0.5, 0.001)])
def test_cutoff_based_weights_match_rank_based_weights(
    gradients, monkeypatch, top_rows_limit, top, other
):
    monkeypatch.setattr(ranking, "TOP_ROWS_LIMIT", top_rows_limit)
    rates = sampling.GradientRates(top, other)
    ranked_df = sampling.sample_by_gradient(gradients, "card_id", rates=rates, seed=5)
    weight = sampling.gradient_weight(gradients, "card_id", 300, rates, seed=5)
    expected = to_sorted_tuples(ranked_df.select("card_id", "weight"))
    assert to_sorted_tuples(gradients.select("card_id", weight)) == expected


@pytest.mark.parametrize("fan_in", [1, 200])
def test_quantiles_stay_accurate_with_tree_aggregation(spark, monkeypatch, fan_in):
    monkeypatch.setattr(summaries, "MERGE_FAN_IN", fan_in)
    df = spark.range(0, 1_000_000, 1, 9).selectExpr("double(id * 7 % 1000000) AS x")
    quantiles_df = summaries.approx_quantiles(
        df, "x", [10, 500, 999], {"large": df.x >= 900_000}
    )
    for per_mille, large_count, quantile in quantiles_df.collect():
        assert large_count == 100_000 and abs(quantile - 1_000 * per_mille) <= 200


@pytest.mark.parametrize("fan_in", [1, 200])
def test_first_rows_handles_duplicates_at_limit(spark, monkeypatch, fan_in):
    monkeypatch.setattr(summaries, "MERGE_FAN_IN", fan_in)
    large_df = spark.range(0, 900, 1, 9).selectExpr("id * 7 % 450 AS n")
    assert to_sorted_tuples(summaries.first_rows(large_df, 5, "n")) == [
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
    ]
    rows = [(1, None), (2, "b"), (2, "b"), (None, "a"), (3, "a")]
    small_df = create_small_df(spark, rows, "n int, t string")
    assert to_sorted_tuples(summaries.first_rows(small_df, 3, "t")) == [
        (None, "a"),
        (2, "b"),
        (3, "a"),
    ]


@pytest.mark.parametrize(
    "top, other, ranks", [(0.25, 0.75, [225]), (0.375, 0.625, [188, 2])]
)
def test_sampling_cutoff_is_looked_up_from_nearest_end(
    gradients, monkeypatch, top, other, ranks
):
    rates = sampling.GradientRates(top, other)
    requested_ranks = []

    def spy_row_at(df, value, tiebreaker, rank, row_count):
        requested_ranks.append(rank)
        return ranking.row_at(df, value, tiebreaker, rank, row_count)

    monkeypatch.setattr(sampling, "row_at", spy_row_at)
    weight = sampling.gradient_weight(gradients, "card_id", 300, rates, seed=5)
    assert requested_ranks == ranks
    ranked_df = sampling.sample_by_gradient(gradients, "card_id", rates=rates, seed=5)
    expected = to_sorted_tuples(ranked_df.select("card_id", "weight"))
    assert to_sorted_tuples(gradients.select("card_id", weight)) == expected
