import math
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, expr, lit, struct

from cardsignal.functions import arithmetic, cleaning, dates, losses
from cardsignal.functions.literals import array_literal_sql, literal_sql
from cardsignal.functions.names import alias_columns
from cardsignal.session import create_small_df


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on values of column x, or on (x, y) pairs."""

    def evaluate_expression(expression, dtype, values):
        rows = [
            value if isinstance(value, tuple) else (value, None) for value in values
        ]
        df = create_small_df(spark, rows, f"x {dtype}, y {dtype}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_cap_values_clips_upper_bound_only_and_preserves_nulls(evaluate):
    capped = evaluate(
        cleaning.cap_values("x", 0.8), "double", [5.0, -5.0, None, math.nan]
    )
    assert capped == [0.8, -5.0, None, None]


def test_fill_missing_replaces_null_and_nan(evaluate):
    filled = evaluate(cleaning.fill_missing("x", 1.0), "double", [2.0, None, math.nan])
    assert filled == [2.0, 1.0, 1.0]


def test_sentinels_become_null(evaluate):
    values = [-1, 0, 999, None]
    assert evaluate(cleaning.nullify_sentinels("x", (-1, 999)), "int", values) == [
        None,
        0,
        None,
        None,
    ]
    assert evaluate(cleaning.nullify_sentinels("x", ()), "int", values) == values


def test_map_codes_requires_exact_match(evaluate):
    code_expr = cleaning.map_codes("x", {"A": 0, "B": 1}, default="A")
    assert evaluate(code_expr, "string", ["A", "B", None, "a", "B "]) == [
        0,
        1,
        0,
        None,
        None,
    ]


def test_strict_map_codes_rejects_unknown_values(evaluate):
    flag_expr = cleaning.map_codes("x", {"Y": 1, "N": 0}, strict=True)
    assert evaluate(flag_expr, "string", ["Y", "N"]) == [1, 0]
    with pytest.raises(SparkRuntimeException, match="x should be one of Y, N but is y"):
        evaluate(flag_expr, "string", ["Y", "y"])


def test_flag_below_excludes_threshold(evaluate):
    assert evaluate(cleaning.flag_below("x", -30), "double", [-30.0, -30.01, None]) == [
        0,
        1,
        None,
    ]


def test_parse_timestamp_returns_null_for_malformed_input(evaluate):
    # Synthetic malformed variants of the same timestamp.
    malformed = [
        "2017-10-15",
        "2017-10-15 0:30:00",
        "2017-10-15 24:00:00",
        "0000-10-15 00:30:00",
    ]
    parsed = evaluate(
        dates.parse_timestamp("x"), "string", ["2017-10-15 00:30:00", *malformed]
    )
    assert parsed == [datetime(2017, 10, 15, 0, 30), None, None, None, None]


def test_parse_month_returns_null_for_malformed_input(evaluate):
    parsed = evaluate(
        dates.parse_month("x"), "string", ["2017-02", "2017-13", "2017-2", "2017"]
    )
    assert parsed == [date(2017, 2, 1), None, None, None]


def test_whole_days_between_floors_to_24_hour_periods(evaluate):
    start = datetime(2017, 10, 14, 12)
    ends = [
        datetime(2017, 10, 15, 11, 59, 59),
        datetime(2017, 10, 15, 12),
        datetime(2017, 10, 14, 11, 59, 59, 999_999),
        datetime(2017, 10, 13, 12),
        datetime(1960, 1, 1, 5),
    ]
    days = evaluate(
        dates.whole_days_between("x", "y"),
        "timestamp_ntz",
        [(start, end) for end in ends],
    )
    assert days == [(end - start).days for end in ends]


def test_epoch_seconds_preserves_fractional_seconds(evaluate):
    timestamps = [
        datetime(1970, 1, 2, 0, 0, 0, 500_000),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
    ]
    assert evaluate(dates.epoch_seconds("x"), "timestamp_ntz", timestamps) == [
        86400.5,
        -1.0,
        None,
    ]


def test_january_first_can_fall_in_last_iso_week_of_previous_year(evaluate):
    parts = struct(*alias_columns(dates.calendar_parts("x")))
    (actual,) = evaluate(parts, "timestamp_ntz", [datetime(2017, 1, 1)])
    assert (actual.weekofyear, actual.weekday, actual.weekend) == (52, 6, 1)


def test_holiday_countdown_is_zero_outside_horizon(evaluate):
    holidays = {"eve": date(2020, 1, 10)}
    countdown = dates.holiday_countdowns("x", date(2020, 1, 20), holidays, 100)["eve"]
    assert evaluate(countdown, "bigint", [9, 10, 11, 109, 110, None]) == [
        0,
        0,
        1,
        99,
        0,
        0,
    ]


def test_month_diff_uses_floor_division(evaluate):
    ages_and_lags = [(-1, 0), (29, 0), (30, -2), (30, None)]
    assert evaluate(dates.month_diff("x", "y"), "bigint", ages_and_lags) == [
        -1,
        0,
        -1,
        None,
    ]


def test_division_by_zero_returns_signed_infinity(evaluate):
    ratio = arithmetic.divide_or_infinity(col("x"), col("y"))
    pairs = [(0.5, 0.0), (-0.5, 0.0), (0.0, 0.0), (None, 0.0), (1.0, 4.0)]
    assert evaluate(ratio, "double", pairs) == [math.inf, -math.inf, None, None, 0.25]


def test_row_std_ignores_nulls(evaluate):
    std_expr = arithmetic.row_std([col("x"), col("y"), lit(None).cast("double")])
    actual = evaluate(std_expr, "double", [(1.0, 3.0), (0.1, 0.1), (1.0, None)])
    assert actual == [math.sqrt(2), 0.0, None]


def test_quartic_loss_gradient_and_hessian(evaluate):
    functions = (losses.quartic_error, losses.quartic_gradient, losses.quartic_hessian)
    array_expr = array(*(func(col("x"), col("y")) for func in functions))
    assert evaluate(array_expr, "double", [(3.0, 1.0), (1.0, 3.0)]) == [
        [16, -32, 48],
        [16, 32, 48],
    ]


def test_cross_entropy_is_finite_for_fully_confident_wrong_prediction(evaluate):
    loss = losses.cross_entropy(col("x"), col("y"))
    actual = evaluate(loss, "double", [(1.0, 0.0), (0.0, 1.0), (1.0, 0.5)])
    assert actual == pytest.approx([34.5388, 34.5396, math.log(2)], abs=1e-4)


@pytest.mark.parametrize(
    "value", ["plain", "it's \\ ${odd}\né", "", 7, -0.1, date(2020, 2, 29)]
)
def test_literals_round_trip_through_sql(evaluate, value):
    assert evaluate(expr(literal_sql(value)), "int", [0]) == [value]


def test_array_literals_preserve_full_precision(evaluate):
    values = [[0.1 + 0.2, 1e-300], [-1.5e300]]
    assert evaluate(expr(array_literal_sql(values, "array<double>")), "int", [0]) == [
        values
    ]
