"""Tests for the six reports against hand-calculated results for a small single-day dataset."""

from __future__ import annotations

from datetime import date

import pytest

from tallydesk.config import DayRange, ReportRules
from tallydesk.functions.labels import DAY_PARTS
from tallydesk.operators.backlog import backlog_ledger
from tallydesk.operators.contacts import contacts_by_queue, enrich_contacts
from tallydesk.operators.scorecards import agent_scorecard
from tallydesk.operators.tickets import (
    daily_cohorts,
    unresolved_by_channel,
    unresolved_details,
)
from tallydesk.operators.volume import channel_hours, pivot_day_parts
from tests.compare import collect_rows
from tests.rows import parse_local_time, make_dataframe, make_ticket

DAY = DayRange.day_before(date(2023, 8, 21))
TICKETS = [
    ("T1", "Email", "2023-08-20 00:00:00", "2023-08-20 01:30:00", "Resolved", "A"),
    ("T2", "Email", "2023-08-20 06:59:59", "2023-08-20 09:29:59", "Resolved", "A"),
    ("T3", "Portal", "2023-08-20 07:00:00", None, "Resolved", "A"),
    ("T4", "Portal", "2023-08-20 18:59:59", None, "Open", "A"),
    ("T5", "Phone", "2023-08-20 19:00:00", "2023-08-21 00:00:00", "Resolved", "B"),
    ("T6", "Email", "2023-08-20 23:59:59", None, None, "C"),
    ("T7", None, "2023-08-20 12:00:00", "2023-08-20 13:00:00", "Closed", "C"),
    ("T8", "Portal", "2023-08-20 19:00:00", None, "Open", None),
    ("T9", "Email", "2023-08-19 23:59:59", "2023-08-20 08:00:00", "Resolved", "A"),
    ("T10", "Live Chat", "2023-08-21 00:00:00", None, "Open", "B"),
    (
        "T11",
        "Email",
        "2023-08-20 10:00:00",
        "2023-08-20 11:00:00",
        "Resolved",
        "A",
        "10001",
    ),
]
METRICS = [
    ("q1", "a1", 2.0, parse_local_time("2023-08-20 06:00")),
    ("q1", "a9", 3.0, parse_local_time("2023-08-20 07:00")),
    ("q2", "a1", 4.0, parse_local_time("2023-08-20 19:00")),
    ("q3", "a1", 50.0, parse_local_time("2023-08-20 07:00")),
    ("q9", "a1", 1.0, parse_local_time("2023-08-20 12:00")),
]


@pytest.fixture(scope="module")
def tickets(spark):
    columns = "channel", "created", "resolved", "status_snapshot", "assignee", "project"
    rows = [make_ticket(key, **dict(zip(columns, values))) for key, *values in TICKETS]
    return make_dataframe(spark, "tickets", rows)


@pytest.fixture(scope="module")
def cohort(tickets):
    return daily_cohorts(tickets, days=DAY)


def make_enriched_contacts(spark, metrics):
    queues_df = make_dataframe(
        spark, "queues", [("q1", "Billing"), ("q2", "Technical"), ("q3", "testqueue")]
    )
    agents_df = make_dataframe(spark, "agents", [("a1", "ana")])
    return enrich_contacts(
        make_dataframe(spark, "contact_metrics", metrics), agents_df, queues_df
    )


def collect_ordered_rows(report_df):
    rows = collect_rows(report_df.orderBy("row_no"))
    assert [row[-1] for row in rows] == list(range(1, len(rows) + 1))
    return [row[:-1] for row in rows]


def nonzero_day_parts(matrix_df):
    assert matrix_df.columns == ["channel", *DAY_PARTS]
    return [
        (
            channel,
            {
                day_part: volume
                for day_part, volume in zip(DAY_PARTS, volumes)
                if volume != 0
            },
        )
        for channel, *volumes in collect_rows(matrix_df)
    ]


def test_contacts_by_queue_filters_out_excluded_and_unknown_queues(spark):
    report_df = contacts_by_queue(make_enriched_contacts(spark, METRICS))
    assert collect_ordered_rows(report_df) == [("Billing", 5), ("Technical", 4)]


def test_contact_total_truncation_tolerates_floating_point_error(spark):
    fractional_df = make_enriched_contacts(
        spark, [("q1", "a1", 0.1, parse_local_time("2023-08-20 06:00"))] * 10
    ).coalesce(1)
    assert collect_ordered_rows(contacts_by_queue(fractional_df)) == [("Billing", 1)]


def test_ledger_includes_inactive_days_and_ends_at_run_date(tickets):
    days = DayRange(date(2023, 8, 18), date(2023, 8, 23)).as_of(date(2023, 8, 21))
    assert collect_rows(backlog_ledger(tickets, days, opening=10)) == [
        (date(2023, 8, 18), 10, 0, 0, 10),
        (date(2023, 8, 19), 10, 1, 0, 11),
        (date(2023, 8, 20), 11, 8, 4, 15),
        (date(2023, 8, 21), 15, 1, 1, 15),
    ]


def test_ledger_allows_negative_balance(spark):
    old_ticket_df = make_dataframe(
        spark,
        "tickets",
        [make_ticket("T", created="2023-01-01", resolved="2023-08-20 09:00")],
    )
    assert collect_rows(backlog_ledger(old_ticket_df, DAY, opening=0)) == [
        (DAY.start, 0, 0, 1, -1)
    ]


@pytest.mark.parametrize("end", [date(2023, 8, 20), date(2023, 8, 10)])
def test_ledger_is_empty_for_empty_date_range(tickets, end):
    assert (
        collect_rows(
            backlog_ledger(tickets, DayRange(date(2023, 8, 20), end), opening=1)
        )
        == []
    )


def test_scorecard_is_ordered_by_close_rate(cohort):
    assert collect_ordered_rows(agent_scorecard(cohort)) == [
        ("B", 1, 1, 5.0, 100.0, "100.0%", "green"),
        ("A", 4, 3, 2.0, 75.0, "75.0%", "amber"),
        ("C", 2, 0, None, 0.0, "0.0%", "red"),
    ]


def test_report_rules_configure_project_timezone_and_thresholds(tickets):
    rules = ReportRules(zone="Pacific/Auckland", project="10001", green_from=101)
    report_df = agent_scorecard(daily_cohorts(tickets, rules), ["report_day"], rules)
    assert collect_ordered_rows(report_df) == [
        (date(2023, 8, 21), "A", 1, 1, 1.0, 100.0, "100.0%", "amber")
    ]


def test_unresolved_by_channel_includes_null_status_and_excludes_null_channel(cohort):
    assert collect_ordered_rows(unresolved_by_channel(cohort)) == [
        ("Portal", 2),
        ("Email", 1),
    ]


def test_unresolved_details_include_closed_ticket_with_ttr(cohort):
    ttr_by_ticket = dict(
        collect_rows(unresolved_details(cohort).select("ticket_key", "ttr_hours"))
    )
    assert ttr_by_ticket == {"T4": None, "T6": None, "T7": 1.0, "T8": None}


def test_volume_matrix_rolls_up_off_hours_and_sorts_phone_last(spark, cohort):
    assert nonzero_day_parts(
        pivot_day_parts(channel_hours(cohort, make_enriched_contacts(spark, METRICS)))
    ) == [
        ("Email", {"12am-6am": 2, "7pm-11pm": 1}),
        ("Portal", {"7am": 1, "6pm": 1, "7pm-11pm": 1}),
        ("Phone", {"12am-6am": 2, "7am": 3, "12pm": 1, "7pm-11pm": 4}),
    ]


def test_hourly_phone_volume_is_truncated_before_rollup(spark, cohort):
    hours = [
        parse_local_time("2023-11-05 01:00"),
        parse_local_time("2023-11-05 01:00", fold=1),
        parse_local_time("2023-11-05 02:00"),
    ]
    contacts_df = make_enriched_contacts(
        spark, [("q1", "a1", 0.75, hour) for hour in hours]
    )
    matrix_df = pivot_day_parts(channel_hours(cohort.limit(0), contacts_df))
    assert nonzero_day_parts(matrix_df) == [("Phone", {"12am-6am": 1})]


def test_volume_matrix_includes_phone_row_for_empty_input(spark, cohort):
    matrix_df = pivot_day_parts(
        channel_hours(cohort.limit(0), make_enriched_contacts(spark, []))
    )
    assert nonzero_day_parts(matrix_df) == [("Phone", {})]
