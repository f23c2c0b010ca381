"""Column expressions for cleaning raw values."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cardsignal.functions.literals import literal_sql
from cardsignal.functions.names import quoted


def fill_missing(column: str, default: str | float) -> Column:
    """Replace missing values with ``default``. For doubles, NaN also counts as missing."""
    value = (
        f"nanvl({quoted(column)}, NULL)"
        if isinstance(default, float)
        else quoted(column)
    )
    return expr(f"coalesce({value}, {literal_sql(default)})")


def cap_values(column: str, upper: float) -> Column:
    """Cap a double column at ``upper``. Unlike ``least``, this preserves nulls.

    NaN is converted to null, because Spark would count it and sort it above every number.
    """
    value = f"nanvl({quoted(column)}, NULL)"
    limit = literal_sql(float(upper))
    return expr(f"if({value} > {limit}, {limit}, {value})")


def nullify_sentinels(column: str, sentinels: Collection) -> Column:
    """Replace sentinel values that mean "unknown" with null."""
    codes = ", ".join(map(literal_sql, sentinels or [None]))
    return expr(f"if({quoted(column)} IN ({codes}), NULL, {quoted(column)})")


def map_codes(
    column: str,
    codes: Mapping[str, int],
    default: str | None = None,
    strict: bool = False,
) -> Column:
    """Map string codes to integers, treating null as the code ``default``.

    Unmapped values return null, or fail the job if ``strict`` is set.
    """
    value = f"coalesce({quoted(column)}, {literal_sql(default)})"
    cases = " ".join(
        f"WHEN {literal_sql(code)} THEN {number}" for code, number in codes.items()
    )
    error_prefix = literal_sql(f"{column} should be one of {', '.join(codes)} but is ")
    fallback = (
        f"raise_error({error_prefix} || coalesce({value}, 'null'))"
        if strict
        else "NULL"
    )
    return expr(f"CASE {value} {cases} ELSE {fallback} END")


def flag_below(column: str, threshold: float) -> Column:
    """Return 1 for values strictly below ``threshold``, else 0, so that the mean is a rate."""
    return expr(f"int({quoted(column)} < {literal_sql(threshold)})")
