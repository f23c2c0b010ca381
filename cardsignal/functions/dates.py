"""Date arithmetic on local timestamps. Results are independent of the session time zone."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cardsignal.functions.literals import literal_sql
from cardsignal.functions.names import quoted

EPOCH = date(1970, 1, 1)
DAYS_PER_MONTH = 30
SATURDAY = 5

_MONTH_PATTERN = r"(?!0000)\d{4}-\d{2}"
_TIMESTAMP_PATTERN = _MONTH_PATTERN + r"-\d{2} \d{2}:\d{2}:\d{2}"


def parse_timestamp(column: str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``. Other formats and invalid times return null."""
    return _cast_if_matches(column, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_month(column: str) -> Column:
    """Strictly parse ``yyyy-MM`` as the first day of that month. Invalid input returns null."""
    return _cast_if_matches(column, _MONTH_PATTERN, "date")


def whole_days_between(start: str | date, end: str | date) -> Column:
    """Count the 24-hour periods between two columns or dates, floored: -12 hours gives -1."""
    start_ts = _timestamp_ntz_sql(start)
    end_ts = _timestamp_ntz_sql(end)
    day_diff = f"datediff(date({end_ts}), date({start_ts}))"
    if type(end) is date:
        # Interval arithmetic is expensive, and unnecessary when the end is at midnight.
        return expr(
            f"{day_diff} - bigint({start_ts} > CAST(date({start_ts}) AS timestamp_ntz))"
        )
    return expr(
        f"{day_diff} - bigint({start_ts} + make_dt_interval({day_diff}) > {end_ts})"
    )


def epoch_seconds(column: str) -> Column:
    """Return seconds since the Unix epoch, interpreting the local time as UTC."""
    return expr(
        f"double(CAST({_timestamp_ntz_sql(column)} - {_timestamp_ntz_sql(EPOCH)} AS decimal(18, 6)))"
    )


def calendar_parts(column: str) -> dict[str, Column]:
    """Extract month, day, hour, ISO week, weekday (Monday is 0) and a non-null weekend flag."""
    timestamp = quoted(column)
    parts = ("month", "day", "hour", "weekofyear", "weekday")
    return {
        **{part: expr(f"{part}({timestamp})") for part in parts},
        "weekend": expr(f"if(weekday({timestamp}) >= {SATURDAY}, 1, 0)"),
    }


def holiday_countdowns(
    age_days: str, as_of: date, holidays: Mapping[str, date], horizon: int
) -> dict[str, Column]:
    """Return the whole days until each holiday if between 1 and ``horizon`` - 1, else 0.

    The ``age_days`` column holds the whole days from the event to ``as_of``. Each countdown is a
    constant offset from it, so date arithmetic runs once regardless of the number of holidays.
    """
    countdowns = {}
    for name, holiday in holidays.items():
        days_left = f"int({quoted(age_days)} + {(holiday - as_of).days})"
        countdowns[name] = expr(
            f"if({days_left} > 0 AND {days_left} < {horizon}, {days_left}, 0)"
        )
    return countdowns


def month_diff(age_days: str, month_lag: str) -> Column:
    """Return the age of the card's cutoff: purchase age in whole 30-day periods plus month lag."""
    return expr(f"floor({quoted(age_days)} / {DAYS_PER_MONTH}) + {quoted(month_lag)}")


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    text = quoted(column)
    return expr(
        rf"if({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {data_type}), NULL)"
    )


def _timestamp_ntz_sql(column_or_date: str | date) -> str:
    value = (
        quoted(column_or_date)
        if isinstance(column_or_date, str)
        else literal_sql(column_or_date)
    )
    return f"CAST({value} AS timestamp_ntz)"
