"""Tests for backlog forecast intervals derived from weekly backtests."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tallydesk.cli import main
from tallydesk.config import DayRange
from tallydesk.models.backlog_ranges import forecast_ranges, trial_periods, with_ranges
from tests.compare import assert_same_rows
from tests.rows import make_dataframe, make_ticket

CUTOFF_DATE = date(2023, 10, 23)
LEAD_FORECAST_SCHEMA = (
    "project string, day date, days_ahead int, actual bigint, forecast double"
)


def test_backtests_start_on_same_weekday_and_end_by_cutoff():
    assert trial_periods(DayRange(CUTOFF_DATE, date(2023, 11, 2)), weeks=2) == [
        DayRange(date(2023, 10, 16), CUTOFF_DATE),
        DayRange(date(2023, 10, 9), date(2023, 10, 19)),
    ]


def test_interval_uses_running_max_error_and_is_clamped_at_zero(spark):
    forecast = [("a", None, 1, 9, 10.0), ("a", None, 2, 9, 2.0), ("a", None, 3, 9, 8.0)]
    forecast += [("young", None, 1, 1, 1.0)]
    backtests = [("a", None, 1, 5, 8.0), ("a", None, 1, 5, 4.0), ("a", None, 2, 5, 5.5)]
    intervals_df = with_ranges(
        make_dataframe(spark, LEAD_FORECAST_SCHEMA, forecast),
        make_dataframe(spark, LEAD_FORECAST_SCHEMA, backtests),
    )
    assert_same_rows(
        intervals_df.select("project", "days_ahead", "low", "high", "trials"),
        [("a", 1, 7.0, 13.0, 2), ("a", 2, 0.0, 5.0, 1), ("a", 3, 5.0, 11.0, 0)]
        + [("young", 1, None, None, 0)],
    )


def test_only_spikes_before_cutoff_widen_interval(spark):
    # One ticket per day, none resolved, plus spikes of four on a Tuesday and nine on the cutoff.
    days = [CUTOFF_DATE - timedelta(days=age) for age in range(1, 81)]
    days += [date(2023, 10, 17)] * 4 + [CUTOFF_DATE] * 9
    tickets_df = make_dataframe(
        spark, "tickets", [make_ticket("", created=str(day)) for day in days]
    )
    tuesday_forecast = 86 + 4 * 128 / 255
    assert_same_rows(
        forecast_ranges(tickets_df, DayRange(CUTOFF_DATE, date(2023, 10, 25)), weeks=1),
        [
            ("10000", CUTOFF_DATE, 1, 93, 85.0, 85.0, 85.0, 1),
            (
                "10000",
                date(2023, 10, 24),
                2,
                93,
                tuesday_forecast,
                tuesday_forecast - 4,
                tuesday_forecast + 4,
                1,
            ),
        ],
    )


def test_rejects_zero_backtest_weeks(spark):
    with pytest.raises(ValueError, match="at least one week"):
        forecast_ranges(
            make_dataframe(spark, "tickets", []),
            DayRange.through(CUTOFF_DATE, CUTOFF_DATE),
            weeks=0,
        )


def test_forecast_command_publishes_both_tables_for_empty_input(warehouse, empty_dir):
    path_args = ["--data", empty_dir, "--out", warehouse.path]
    assert (
        main(["forecast", "--cut", str(CUTOFF_DATE), "--trial-weeks", "1", *path_args])
        == 0
    )
    for name in ("backlog_forecast", "backlog_forecast_ranges"):
        assert warehouse.table(name).read().isEmpty()
