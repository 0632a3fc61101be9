import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from faresight.functions import clock, numeric, text
from faresight.sources.small import create_local_dataframe


def evaluate(spark, expression, values, data_type):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [result for result, in df.select(expression).collect()]


def test_rounds_half_away_from_zero_after_double_precision_scaling(spark):
    rng = random.Random(1)
    values = [1.005, 0.125, -0.125, 0.004999999999999999, 2.0**60]
    values += [rng.randint(-99_999, 99_999) / 1000 for _ in range(3000)]
    expected = [
        float(Decimal(x * 100).to_integral_value(ROUND_HALF_UP)) / 100 for x in values
    ]
    assert expected[:3] == [1.0, 0.13, -0.13]
    assert evaluate(spark, numeric.round_half_away("x"), values, "double") == expected


def test_rounding_avoids_negative_zero_and_preserves_null(spark):
    zero_result, null_result = evaluate(
        spark, numeric.round_half_away("x"), [-0.001, None], "double"
    )
    assert math.copysign(1, zero_result) == 1 and null_result is None


@pytest.mark.parametrize(
    "values, total",
    [
        ([0.1] * 1000 + [None], 100.0),
        ([0.07, -0.07], 0.0),
        ([None], None),
        ([1e300, 1.25], 1e300),
        ([7e13] * 1400, 9.8e16),
        ([1e17, 0.01, 9999.99, 10000.01, -1e17], 20000.01),
        ([1e22, 1e15, 1e15 + 1, -1e22], 2e15 + 1),
    ],
)
def test_sums_are_exact_and_handle_extreme_values(spark, values, total):
    assert evaluate(spark, numeric.exact_sum("x"), values, "double") == [total]


def test_numbers_round_trip_through_sql_literals(spark):
    values = [0.1 + 0.2, -1e-310, 1.7e308, math.inf, -math.inf]
    assert spark.sql(f"SELECT {numeric.sql_number(values)}").first()[0] == values


@pytest.mark.parametrize(
    "start, end, minutes",
    [
        ("2024-01-05 10:00:59", "2024-01-05 10:01:01", 1),
        ("2024-01-05 10:00:00", "2024-01-05 10:00:59.999999", 0),
        ("2024-01-05 10:01:00", "2024-01-05 10:00:59", -1),
        ("2024-03-10 01:50:00", "2024-03-10 03:10:00", 80),
    ],
)
def test_minutes_between_counts_wall_clock_minute_boundaries(
    spark, start, end, minutes
):
    times = [tuple(map(datetime.fromisoformat, (start, end)))]
    df = create_local_dataframe(spark, times, "a timestamp_ntz, b timestamp_ntz")
    assert df.select(clock.minutes_between("a", "b")).first()[0] == minutes


def test_calendar_fields_ignore_session_time_zone(spark):
    times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
    ]

    def evaluate_on_times(expression):
        return evaluate(spark, expression, times, "timestamp_ntz")

    assert evaluate_on_times(clock.hour_of_day("x")) == [time.hour for time in times]
    assert evaluate_on_times(clock.day_of_week("x")) == [
        time.isoweekday() for time in times
    ]
    assert evaluate_on_times(clock.hour_start("x")) == [
        time.replace(minute=0, second=0) for time in times
    ]
    assert (
        list(map(clock.from_epoch_seconds, evaluate_on_times(clock.epoch_seconds("x"))))
        == times
    )


def test_within_days_includes_entire_end_date(spark):
    times = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 31, 23, 59, 59, 999_999),
        datetime(2024, 2, 1),
    ]
    in_range = clock.within_days("x", date(2024, 1, 1), date(2024, 1, 31))
    assert evaluate(spark, in_range, times, "timestamp_ntz") == [True, True, False]


def test_parse_integer_accepts_only_ascii_digits(spark):
    # Deliberately malformed values, made up for this test.
    cases = {
        " 02 ": 2,
        "999999999": 999_999_999,
        "1234567890": None,
        "２": None,
        "2.0": None,
    }
    cases |= {"-1": None, "1\n": None, "\t1": None, "": None, None: None}
    parsed = evaluate(spark, text.parse_integer(col("x")), cases, "string")
    assert parsed == list(cases.values())


def test_parse_timestamp_ntz_accepts_only_valid_complete_timestamps(spark):
    valid = {
        " 2024-02-29T23:59:59 ": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    # Deliberately malformed values, made up for this test.
    malformed = [
        "2023-02-29 10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        "2024-01-05",
    ]
    malformed += [
        "2024-01-05 10:00:00Z",
        "2024-01-05 10:00:00\n",
        "0000-01-01 00:00:00",
        "NaT",
        None,
    ]
    parsed = evaluate(
        spark, text.parse_timestamp_ntz(col("x")), [*valid, *malformed], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(malformed)]


def test_has_content_treats_unicode_whitespace_as_blank(spark):
    texts = ["　 \t\u0085 ", "", "​", " a "]
    assert evaluate(spark, text.has_content(col("x")), texts, "string") == [0, 0, 1, 1]
