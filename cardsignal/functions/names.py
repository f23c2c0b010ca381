"""Helpers for column names from data or config, which may contain dots, spaces or dashes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column named exactly ``name``, escaping any special characters."""
    return col(quoted(name))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]
