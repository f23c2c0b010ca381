"""Render Python values as SQL literals."""

import json
import re
from collections.abc import Iterable
from datetime import date


def literal_sql(value: str | float | date | None) -> str:
    """Return the SQL literal for a string, number, date or null."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Quote and backslash escaping depends on the session config, so hex-encode such strings.
        is_plain = re.fullmatch(r"[\w ,.:/-]*", value, re.ASCII)
        return f"'{value}'" if is_plain else f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, date):
        return f"DATE '{value:%Y-%m-%d}'"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"cannot write a {type(value).__name__} as a SQL constant")


def array_literal_sql(values: Iterable, element_type: str) -> str:
    """Return the SQL for a constant numeric array, which may be nested.

    Spark constant-folds it into one literal, so its length does not affect planning or codegen.
    """
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"
