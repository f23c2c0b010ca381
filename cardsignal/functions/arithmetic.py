"""Row-wise arithmetic that never raises and never returns NaN."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, sqrt, try_divide, when


def divide_or_infinity(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning signed infinity for a zero divisor and null for 0 / 0."""
    infinity = when(dividend > 0, math.inf).when(dividend < 0, -math.inf)
    return when(divisor == 0, infinity).otherwise(try_divide(dividend, divisor))


def row_sum(values: Sequence[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(add, values)


def row_std(values: Sequence[Column]) -> Column:
    """Return the sample standard deviation of the non-null values, or null with fewer than two."""
    zero = lit(0.0)
    count = row_sum([value.isNotNull().cast("int") for value in values])
    mean = try_divide(row_sum([coalesce(value, zero) for value in values]), count)
    sum_sq = row_sum([coalesce((value - mean) ** 2, zero) for value in values])
    all_equal = greatest(*values) == least(*values)
    return when(count >= 2, when(all_equal, zero).otherwise(sqrt(sum_sq / (count - 1))))
