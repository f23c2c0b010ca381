import math
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cardsignal.features import profiles
from cardsignal.operators import aggregate, lookup, sorted_groups
from cardsignal.operators.aggregate import (
    add_group_statistics,
    aggregate_by_spec,
    aggregate_unclustered,
    profile_table,
)
from cardsignal.operators.lookup import Lookup, skew_join
from cardsignal.session import create_small_df
from cardsignal.sources.tables import read_table
from tests.comparing import to_sorted_tuples

GROUPS = {
    "spread": [1.0, 2.0, 4.0, 10.0],
    "constant": [0.1, 0.1, 0.1],
    "pair": [1.0, 2.0],
    "missing": [None],
    "tied": [2.0, 2.0, 1.0, 1.0, 9.0, None, None, None],
    None: [5.0],
}


@pytest.fixture
def grouped(spark):
    rows = [(key, value) for key, values in GROUPS.items() for value in values]
    return create_small_df(spark, rows, "key string, x double")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about a third of its rows on key 0 and some null keys and values."""
    rng = random.Random(1)
    keys = [None, *[0] * 25, *range(1, 50)]
    values = [None, *range(40)]
    rows = [(rng.choice(keys), rng.choice(values)) for _ in range(900)]
    return create_small_df(spark, rows, "key int, x int")


@pytest.mark.parametrize("codes", [(), ("x",)])
def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(grouped, codes):
    modes = dict(
        aggregate_by_spec(grouped, ["key"], {"x": ["mode"]}, codes=codes).collect()
    )
    assert modes == {
        "spread": 1.0,
        "constant": 0.1,
        "pair": 1.0,
        "missing": None,
        "tied": 1.0,
    }


def test_statistics_of_small_constant_and_all_null_groups(grouped):
    spec = {"x": ["size", "count", "nunique", "sum", "mean", "var", "skew"]}
    result = {
        row[0]: row[1:] for row in aggregate_by_spec(grouped, ["key"], spec).collect()
    }
    assert None not in result
    assert result["spread"] == pytest.approx((4, 4, 4, 17, 4.25, 16.25, 1.469335))
    assert result["constant"] == pytest.approx((3, 3, 1, 0.3, 0.1, 0, 0))
    assert result["pair"] == (2, 2, 2, 3, 1.5, 0.5, None)
    assert result["missing"] == (1, 0, 0, 0, None, None, None)


def test_spec_supports_callables_and_special_characters_in_column_names(grouped):
    def width(col):
        return F.max(col) - F.min(col)

    df = grouped.withColumnRenamed("x", "a.b c")
    profile = aggregate_by_spec(df, ["key"], {"a.b c": [width, "nunique"]}, "p")
    assert profile.columns == ["key", "p_a.b c_width", "p_a.b c_nunique"]
    assert ("spread", 9.0, 4) in to_sorted_tuples(profile)


@pytest.mark.parametrize("spec", [{"y": ["sum"]}, {"x": ["total"]}, {}])
def test_invalid_spec_raises(grouped, spec):
    with pytest.raises(ValueError, match="the spec names"):
        aggregate_by_spec(grouped, ["key"], spec)


def test_out_of_range_codes_raise(spark):
    df = create_small_df(spark, [(1, 0), (1, 64)], "key int, x int")
    with pytest.raises(SparkRuntimeException, match="from 0 to 63"):
        aggregate_by_spec(df, ["key"], {"x": ["nunique"]}, codes=["x"]).collect()


@pytest.mark.parametrize("busy_key_rows, listed", [(100, 9), (100, 0), (1_000_000, 9)])
def test_hot_key_handling_matches_plain_aggregation(
    skewed, monkeypatch, busy_key_rows, listed
):
    monkeypatch.setattr(aggregate, "LISTED_KEYS", listed)

    def add_derived_columns(df):
        return df.withColumn("twice", F.col("x") * 2)

    spec = {"x": ["size", "nunique", "mode"], "twice": ["sum", "max"]}
    hot_keys = profile_table(skewed, "key", busy_key_rows=busy_key_rows).busy_keys
    assert [row.key for row in hot_keys.table.collect()] == [0] * (busy_key_rows == 100)
    result = aggregate_unclustered(skewed, "key", hot_keys, add_derived_columns, spec)
    expected = aggregate_by_spec(add_derived_columns(skewed), ["key"], spec)
    assert result.dtypes == expected.dtypes
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)


def test_lookup_is_broadcast_only_when_small(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1_000)
    assert not Lookup.of(spark.range(2).selectExpr("array(repeat('x', 600))")).is_small
    assert Lookup.of(spark.range(0).groupBy("id").count()).is_small
    assert Lookup.of(spark.range(10), max_rows=10).is_small
    assert not Lookup.of(spark.range(11), max_rows=10).is_small


def test_group_statistics_match_for_broadcast_and_shuffle_joins(skewed):
    aggregations = {"total": ("sum", "x")}
    broadcast_df = add_group_statistics(skewed, ["key"], aggregations)
    shuffle_df = add_group_statistics(
        skewed, ["key"], aggregations, max_broadcast_rows=3
    )
    assert shuffle_df.columns == ["key", "x", "key_total"]
    assert to_sorted_tuples(shuffle_df) == to_sorted_tuples(broadcast_df)


def test_skew_join_matches_left_join(spark, skewed):
    lookup_df = create_small_df(
        spark, [(key, -key) for key in range(0, 60, 2)], "key int, found int"
    )
    joined = skew_join(skewed, lookup_df, ["key"], hot_keys=5)
    assert to_sorted_tuples(joined) == to_sorted_tuples(
        skewed.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_unclustered_keys_are_aggregated_in_batches(
    spark, monkeypatch, configure, capsys, batch_rows
):
    monkeypatch.setattr(sorted_groups, "CHUNK_ROWS", 5)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    edge_cases = {
        "infinite": [-math.inf, 1.0, 2.0],
        "undefined": [1.0, math.nan, 1.0],
        "all undefined": [math.nan] * 3,
        "far": [1e6, 1e6 + 1, 1e6 + 5],
    }
    rows = [
        (key, value)
        for key, values in (GROUPS | edge_cases).items()
        for value in values
    ]
    df = create_small_df(spark, rows, "key string, x double")

    def add_derived_columns(input_df):
        return input_df.selectExpr(
            "*", "try_cast(x AS int) AS `a.b`", "string(x) AS text"
        )

    agg_names = ["size", "count", "sum", "mean", "min", "max", "var", "skew", "mode"]
    spec = {
        "x": agg_names,
        "a.b": [*agg_names, "nunique"],
        "text": ["count", "nunique"],
    }
    result = aggregate_unclustered(
        df, "key", profile_table(df, "key").busy_keys, add_derived_columns, spec
    )
    result.explain()
    assert "Aggregate" not in capsys.readouterr().out
    expected = aggregate_by_spec(add_derived_columns(df), ["key"], spec)
    assert result.dtypes == expected.dtypes
    for row, expected_row in zip(
        to_sorted_tuples(result), to_sorted_tuples(expected), strict=True
    ):
        assert row[0] == expected_row[0]
        for value, expected_value in zip(row[1:], expected_row[1:], strict=True):
            assert value == (
                expected_value and pytest.approx(expected_value, rel=1e-9, nan_ok=True)
            )
