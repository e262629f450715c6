import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import ArithmeticException

from tests.builders import collect_values, table
from tripmart.functions import numbers, times
from tripmart.functions.expressions import literal
from tripmart.functions.keys import surrogate_key

DST_GAP_TIMESTAMP = literal(datetime(2025, 3, 9, 2, 30))


def evaluate(spark, *expressions):
    return tuple(spark.sql(f"SELECT {', '.join(expressions)}").first())


def make_doubles_df(spark, samples):
    return table(spark, [(x,) for x in samples], {"x": "double"})


def reference_round_half_away(x):
    return Decimal(x).quantize(Decimal(1), ROUND_HALF_UP)


def test_to_money_decimal_rounds_scaled_double_half_away_from_zero(spark):
    rng = random.Random(0)
    samples = [1.005, 0.125, -0.125, 2.675, 0.004999999999999999, 999999.994, -0.0]
    samples += [rng.randrange(-(10**8), 10**8) / 1000 for _ in range(5000)]
    expected = [reference_round_half_away(x * 100) / 100 for x in samples]
    assert (
        collect_values(make_doubles_df(spark, samples), numbers.to_money_decimal("x"))
        == expected
    )
    assert expected[:3] == [Decimal("1.00"), Decimal("0.13"), Decimal("-0.13")]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("x", [float("nan"), float("-inf"), 999999.995, -1e6, 1e300])
def test_to_money_decimal_rejects_non_finite_and_out_of_range_values(
    spark, configure, ansi, x
):
    configure("spark.sql.ansi.enabled", ansi)
    assert evaluate(spark, numbers.fits_money_decimal(literal(x))) == (False,)
    with pytest.raises(ArithmeticException):
        evaluate(spark, numbers.to_money_decimal(literal(x)))


def test_round_half_away_uses_binary_value_and_normalizes_negative_zero(spark):
    rounded = collect_values(
        make_doubles_df(spark, [1.005, 0.125, -0.125, -0.001]),
        numbers.round_half_away("x", 2),
    )
    assert list(map(str, rounded)) == ["1.0", "0.13", "-0.13", "0.0"]


def test_money_aggregates_skip_nulls(spark):
    amounts_df = make_doubles_df(spark, [0.1, 0.2, 0.2, None]).selectExpr(
        f"{numbers.to_money_decimal('x')} AS x"
    )
    aggregates = [
        numbers.money_sum("x"),
        numbers.money_sum_or_zero("x"),
        numbers.money_mean("x"),
    ]
    assert tuple(amounts_df.selectExpr(*aggregates).first()) == (
        Decimal("0.5"),
        Decimal("0.5"),
        1 / 6,
    )
    assert tuple(amounts_df.filter("x IS NULL").selectExpr(*aggregates).first()) == (
        None,
        0,
        None,
    )


@pytest.mark.parametrize(
    ("start", "end", "seconds"),
    [
        (
            datetime(2025, 1, 1, 0, 0, 0, 900000),
            datetime(2025, 1, 1, 0, 0, 1, 100000),
            1,
        ),
        (
            datetime(2025, 1, 1, 0, 0, 0, 100000),
            datetime(2025, 1, 1, 0, 0, 0, 900000),
            0,
        ),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500000),
            datetime(1970, 1, 1, 0, 0, 0, 500000),
            1,
        ),
        (datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 3, 30), 7200),
        (datetime(2025, 1, 1, 0, 1), datetime(2025, 1, 1), -60),
    ],
)
def test_whole_seconds_between_counts_wall_clock_boundaries(spark, start, end, seconds):
    assert evaluate(
        spark, times.whole_seconds_between(literal(start), literal(end))
    ) == (seconds,)


def test_micros_since_origin_is_exact(spark):
    timestamp = datetime(9999, 12, 31, 23, 59, 59, 999999)
    expected = (timestamp - datetime.min) // timedelta(microseconds=1)
    assert evaluate(spark, times.micros_since_origin(literal(timestamp))) == (expected,)


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    extractors = [
        times.hour_of_day,
        times.iso_weekday,
        times.week_start,
        times.month_start,
    ]
    expected = (2, 7, date(2025, 3, 3), datetime(2025, 3, 1))
    assert (
        evaluate(spark, *(extract(DST_GAP_TIMESTAMP) for extract in extractors))
        == expected
    )


def test_iso_weeks_match_python_datetime(spark):
    days = [
        date(year, 12, 25) + timedelta(offset)
        for year in range(2014, 2028)
        for offset in range(14)
    ]
    calendar_df = table(spark, [(day,) for day in days], {"day": "date"})
    year_week = times.iso_year_week("day")
    assert collect_values(calendar_df, year_week) == [
        int(f"{day:%G%V}") for day in days
    ]
    assert collect_values(calendar_df, times.iso_week_monday(year_week)) == [
        day - timedelta(day.weekday()) for day in days
    ]


def test_surrogate_key_encodes_null_as_empty_string(spark):
    key = surrogate_key(
        "NULL", literal(datetime(2025, 3, 9, 2, 30, 0, 120000)), "12D", "double('-0.0')"
    )
    assert evaluate(spark, key) == (
        hashlib.md5(b"-2025-03-09 02:30:00.12-12.0--0.0").hexdigest(),
    )


def test_literals_round_trip(spark):
    samples = (
        None,
        -3,
        1e-7,
        float("inf"),
        "it's a \\ path",
        date(1969, 1, 2),
        datetime(2025, 3, 9, 2, 30),
    )
    assert evaluate(spark, *map(literal, samples)) == samples
