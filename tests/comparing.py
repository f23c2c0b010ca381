"""Helpers for comparing a DataFrame with the result of a DuckDB reference query."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsignal.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert equal column names, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir, tables)
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert not mismatches, [
            (name, actual_row[name], expected_row[name]) for name in mismatches
        ]


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [_sort_key(value) for value in row]
    )


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_columns = [field.name for field in fields_floats_last]
    return sorted(
        table.to_pylist(),
        key=lambda row: [_sort_key(row[name]) for name in sort_columns],
    )


def _sort_key(value) -> tuple:
    return value is not None, round(value, 9) if isinstance(value, float) else value


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
