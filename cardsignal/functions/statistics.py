"""Named aggregations over the non-null values of a column."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cardsignal.functions.names import quoted

# 2^14 registers: under 1% standard error in at most 16 KB. Small groups stay sparse and exact.
_HLL_SKETCH_SQL = "hll_sketch_agg(if({0} IS NULL, NULL, xxhash64({0})), 14)"

# These keep bounded state per group, so Spark can partially aggregate groups of any size.
AGGREGATE_SQL = {
    "size": "count(1)",
    "count": "count({0})",
    "sum": "coalesce(sum({0}), 0)",
    "mean": "avg({0})",
    "min": "min({0})",
    "max": "max({0})",
    "var": "var_samp({0})",
    # Spark computes population skewness; the factor applies the sample bias correction.
    "skew": (
        "CASE WHEN count({0}) < 3 THEN NULL WHEN min({0}) = max({0}) THEN 0D "
        "ELSE skewness({0}) * sqrt(count({0}) * (count({0}) - 1D)) / (count({0}) - 2) END"
    ),
    # A merged sketch is estimated from its registers only, so the result ignores row order.
    "approx_nunique": f"hll_sketch_estimate(hll_union({_HLL_SKETCH_SQL}, {_HLL_SKETCH_SQL}))",
}

# These buffer a group's distinct values, so use them only for small groups or low cardinality.
SET_AGGREGATE_SQL = {
    "mode": "mode({0}, true)",
    "nunique": "bigint(size(collect_set({0})))",
}


def statistic(name: str, column: str, alias: str) -> Column:
    """Return the aggregation ``name`` over ``column``, aliased as ``alias``."""
    template = AGGREGATE_SQL.get(name) or SET_AGGREGATE_SQL[name]
    return expr(f"{template.format(quoted(column))} AS {quoted(alias)}")


def bitmask_count_distinct(column: str, alias: str) -> Column:
    """Return the exact distinct count of integers from 0 to 63, using a 64-bit bitmask."""
    value = quoted(column)
    error_sql = "raise_error('codes to be counted must be whole numbers from 0 to 63')"
    code = f"if({value} < 0 OR {value} > 63 OR {value} % 1 != 0, {error_sql}, int({value}))"
    bit_count = f"bit_count(bit_or(shiftleft(1L, {code})))"
    return expr(f"bigint(coalesce({bit_count}, 0)) AS {quoted(alias)}")
