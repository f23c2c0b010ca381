"""Min-max scaling and numeric downcasting based on each column's observed range."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, signum, when

from cardsignal.functions.names import quoted_col, quoted

FLOAT_LIMIT = float(np.finfo(np.float32).max)
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
NUMERIC_TYPES = (*INTEGER_BITS, "float", "double")


class ValueRange(NamedTuple):
    """The minimum and maximum of a column; both are None if it holds only nulls."""

    low: float | None
    high: float | None


class ColumnDowncast(NamedTuple):
    """A numeric column, its range and the narrowest type that holds it."""

    column: str
    range: ValueRange
    narrow_type: str


def column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, ValueRange]:
    """Compute the minimum and maximum of each column in a single scan."""
    if not columns:
        return {}
    bounds = df.selectExpr(
        *(f"struct(min({c}), max({c}))" for c in map(quoted, columns))
    )
    return {
        column: ValueRange(*min_max)
        for column, min_max in zip(columns, bounds.first(), strict=True)
    }


def minmax_scale(df: DataFrame, ranges: Mapping[str, ValueRange]) -> DataFrame:
    """Scale each column's range to [0, 1]. Out-of-range values map outside that interval.

    Compute ``ranges`` on the training set only, to avoid data leakage. Values and ranges are first
    clipped to the float32 range; a constant column scales to 0.
    """
    return df.withColumns(
        {
            name: _scale_value(quoted_col(name), value_range)
            for name, value_range in ranges.items()
        }
    )


def plan_downcasts(
    df: DataFrame, downcast_doubles: bool = True
) -> list[ColumnDowncast]:
    """For each numeric column, find the narrowest type whose range strictly contains its values.

    Downcasting doubles loses precision; set ``downcast_doubles=False`` to disable it.
    """
    numeric_dtypes = {
        name: dtype for name, dtype in df.dtypes if dtype in NUMERIC_TYPES
    }
    return [
        ColumnDowncast(
            name,
            value_range,
            _narrowest_type(numeric_dtypes[name], value_range, downcast_doubles),
        )
        for name, value_range in column_ranges(df, list(numeric_dtypes)).items()
    ]


def apply_downcasts(df: DataFrame, plan: Sequence[ColumnDowncast]) -> DataFrame:
    """Cast the columns to the types chosen by ``plan_downcasts``."""
    return df.withColumns(
        {column: quoted_col(column).cast(dtype) for column, _range, dtype in plan}
    )


def _scale_value(value: Column, value_range: ValueRange) -> Column:
    if value_range.low is None:
        return lit(None).cast("double")
    low, high = np.clip(
        np.array(value_range, dtype=float), -FLOAT_LIMIT, FLOAT_LIMIT
    ).tolist()
    value = value.cast("double")
    clipped = when(F.abs(value) > FLOAT_LIMIT, signum(value) * FLOAT_LIMIT).otherwise(
        value
    )
    return (clipped - low) / ((high - low) or 1.0)


def _narrowest_type(dtype: str, value_range: ValueRange, downcast_doubles: bool) -> str:
    if value_range.low is None:
        return dtype
    if dtype in INTEGER_BITS:
        for candidate, bits in INTEGER_BITS.items():
            if (
                -(2 ** (bits - 1)) < value_range.low
                and value_range.high < 2 ** (bits - 1) - 1
            ):
                return candidate
        return "bigint"
    fits_float = -FLOAT_LIMIT < value_range.low and value_range.high < FLOAT_LIMIT
    return "float" if downcast_doubles and fits_float else dtype
