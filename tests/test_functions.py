"""Tests for calendar arithmetic, parsing, labels and rounding."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tallydesk.config import DayRange, start_of_day_utc
from tallydesk.functions import clock, labels, measures
from tallydesk.functions.parsing import parse_instant, parse_written_date
from tallydesk.operators.spines import hour_spine
from tests.compare import collect_rows
from tests.rows import parse_local_time, make_dataframe


def evaluate(spark, data_type, values, function, *args):
    df = make_dataframe(spark, f"x {data_type}", [(value,) for value in values])
    return [value for (value,) in collect_rows(df.select(function(F.col("x"), *args)))]


@pytest.mark.parametrize(
    "day, hours", [("2023-03-12", 23), ("2023-08-20", 24), ("2023-11-05", 25)]
)
def test_day_bounds_account_for_dst(spark, day, hours):
    days = DayRange.through(date.fromisoformat(day), date.fromisoformat(day))
    start, end = days.bounds()
    assert end - start == timedelta(hours=hours)
    assert hour_spine(spark, days, "America/New_York").count() == hours


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Asia/Kolkata", "Pacific/Chatham"]
)
def test_local_day_and_hour_match_zoneinfo(spark, zone):
    starts = (
        parse_local_time("1969-12-31 12:00"),
        parse_local_time("2023-03-11 20:00"),
        parse_local_time("2023-11-04 20:00"),
    )
    timestamps = [
        start + step * timedelta(minutes=19) for start in starts for step in range(80)
    ]
    local_times = [ts.astimezone(ZoneInfo(zone)) for ts in timestamps]
    days = evaluate(spark, "timestamp", timestamps, clock.local_day, zone)
    hours = evaluate(spark, "timestamp", timestamps, clock.local_hour, zone)
    assert list(zip(days, hours)) == [(time.date(), time.hour) for time in local_times]


def test_hour_buckets_align_with_half_hour_utc_offset(spark):
    origin = start_of_day_utc(date(2023, 8, 20), "Asia/Kolkata")
    timestamps = [origin + timedelta(minutes=minutes) for minutes in (-1, 0, 59)]
    assert evaluate(spark, "timestamp", timestamps, clock.hour_since, origin) == [
        datetime(2023, 8, 19, 17, 30),
        datetime(2023, 8, 19, 18, 30),
        datetime(2023, 8, 19, 18, 30),
    ]


def test_parses_only_iso_timestamps_with_offset(spark):
    expected = {
        "2023-08-21T09:15:00.120-0400": datetime(2023, 8, 21, 13, 15, 0, 120_000),
        "2023-08-21T09:15:00-04:00": datetime(2023, 8, 21, 13, 15),
        "2023-08-21T09:15:00.123456+0530": datetime(2023, 8, 21, 3, 45, 0, 123_456),
        "2023-08-21T09:15:00+02": datetime(2023, 8, 21, 7, 15),
        "2023-08-21T09:15Z": datetime(2023, 8, 21, 9, 15),
        "2023-08-21T09:15:00": None,
        "2023-13-21T09:15:00Z": None,
        "2023-02-30T09:15:00Z": None,
        "2023-08-21T09:15:00Z\n": None,
        "2023": None,
        "now": None,
        "": None,
    }
    assert evaluate(spark, "string", expected, parse_instant) == list(expected.values())


def test_transfer_date_parsing_is_strict(spark):
    valid = ["2023-08-21", "2023-08-21T23:59:00-0400", "2023-08-21T", "21-Aug-2023"]
    invalid = ["21-AUG-2023", "1-Aug-2023", "31-Sep-2023", "21-Abc-2023", "2023-02-30"]
    invalid += [
        "2023-08-21 09:00",
        " 2023-08-21",
        "2023-08-21\n",
        "2023-8-21",
        "tbd",
        "",
        None,
    ]
    parsed = evaluate(spark, "string", valid + invalid, parse_written_date)
    assert parsed == [date(2023, 8, 21)] * len(valid) + [None] * len(invalid)


def test_formats_hour_and_day_labels(spark):
    hours = [0, 6, 7, 11, 12, 18, 19, 23, None]
    hour_labels = ["12am", "6am", "7am", "11am", "12pm", "6pm", "7pm", "11pm", None]
    day_parts = [
        "12am-6am",
        "12am-6am",
        "7am",
        "11am",
        "12pm",
        "6pm",
        "7pm-11pm",
        "7pm-11pm",
        None,
    ]
    assert evaluate(spark, "int", hours, labels.hour_label) == hour_labels
    assert evaluate(spark, "int", hours, labels.day_part) == day_parts
    assert evaluate(spark, "date", [date(2023, 9, 5)], labels.day_label) == [
        "05-Sep-2023"
    ]


def test_close_rates_are_rounded_before_labelling_and_banding(spark):
    counts = [(9, 10), (3, 4), (2, 3), (1, 32), (22_499, 25_000), (0, 0)]
    rate = measures.close_rate_pct(F.col("closed"), F.col("created"))
    result_df = make_dataframe(spark, "closed int, created int", counts).select(
        measures.pct_label(rate), measures.close_rate_band(rate)
    )
    assert collect_rows(result_df) == [
        ("90.0%", "green"),
        ("75.0%", "amber"),
        ("66.67%", "red"),
        ("3.12%", "red"),
        ("90.0%", "green"),
        ("0.0%", "red"),
    ]


def test_pct_label_uses_shortest_representation_for_every_rate(spark):
    rates = [hundredths / 100 for hundredths in range(10_001)]
    assert evaluate(spark, "double", rates, measures.pct_label) == [
        f"{x}%" for x in rates
    ]


def test_rounding_is_half_to_even_on_the_binary_value(spark):
    rounded = evaluate(
        spark, "double", [0.125, 0.375, 1.015, -0.125], measures.two_places
    )
    assert rounded == [0.12, 0.38, 1.01, -0.12]


def test_sum_treats_null_and_non_finite_as_zero_and_truncates_toward_zero(spark):
    values = [None, float("nan"), float("inf"), float("-inf"), 2.75, -2.75]
    df = make_dataframe(
        spark, "n int, x double", list(enumerate([*values, 2.9999999996]))
    )
    sums_df = df.groupBy("n").agg(measures.truncated_sum("x")).orderBy("n")
    assert [total for _, total in collect_rows(sums_df)] == [0, 0, 0, 0, 2, -2, 2]


@pytest.mark.parametrize("partitions", [1, 4, 7])
def test_sum_does_not_accumulate_floating_point_error(spark, partitions):
    df = spark.range(100_000, numPartitions=partitions).withColumn("x", F.lit(0.3))
    assert collect_rows(df.agg(measures.truncated_sum("x"))) == [(30_000,)]


def test_mean_duration_does_not_overflow(spark):
    durations_df = make_dataframe(
        spark, "x bigint", [(7_200_000_000_000_000_000,)] * 2 + [(None,)]
    )
    assert collect_rows(durations_df.agg(clock.mean_hours(F.col("x")))) == [(2e9,)]
