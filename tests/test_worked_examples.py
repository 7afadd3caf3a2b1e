"""Test queries against hand-computed results on small datasets with ties, nulls and boundaries."""

from __future__ import annotations

from datetime import date

import pytest

from tallydesk.plans import catalog
from tests.compare import assert_same_rows
from tests.rows import (
    parse_local_time,
    make_issue,
    make_page,
    make_ticket,
    write_tables,
)

RESOLVED_FIELDS = {"status_snapshot": "Resolved"}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: catalog()[name](
        spark, write_tables(tmp_path, **tables)
    )


def make_ticket_updates(*versions):
    """Build ticket updates from (key, updated, fields) tuples with sequential update IDs."""
    return [
        make_ticket(
            key,
            update_id=update_id,
            updated=updated,
            received_at="2023-11-12",
            **fields,
        )
        for update_id, (key, updated, fields) in enumerate(versions)
    ]


def test_backlog_opening_audit(run):
    tickets = [
        make_ticket("just before", created="2023-08-17 23:59"),
        make_ticket("at midnight", created="2023-08-18 00:00"),
        make_ticket(
            "resolved at midnight", created="2023-08-01", resolved="2023-08-18 00:00"
        ),
        make_ticket(
            "resolved before", created="2023-08-01", resolved="2023-08-17 23:59"
        ),
        make_ticket("undated"),
        make_ticket("unlisted", created="2023-08-01", project="other"),
        make_ticket("no project", created="2023-08-01", project=None),
    ]
    openings = [("10000", 5), ("idle", 2)]
    assert_same_rows(
        run("backlog_opening_audit", tickets=tickets, backlog_openings=openings),
        [("10000", 5, 2, 3), ("idle", 2, 0, 2), ("other", None, 1, None)],
    )


def test_outdated_stored_tickets(run):
    monday, tuesday = "2023-08-21", "2023-08-22"
    stored = [
        make_ticket(key, updated=monday) for key in ("same", "closed", "stale feed")
    ]
    stored += [
        make_ticket("reopened", updated=monday, **RESOLVED_FIELDS),
        make_ticket("undated"),
    ]
    updates = make_ticket_updates(
        ("same", monday, RESOLVED_FIELDS),
        ("closed", tuesday, {}),
        ("closed", tuesday, RESOLVED_FIELDS),
        ("stale feed", None, RESOLVED_FIELDS),
        ("reopened", tuesday, {}),
        ("undated", monday, {}),
        ("new", None, {}),
    )
    assert_same_rows(
        run("outdated_stored_tickets", tickets=stored, ticket_updates=updates),
        [
            (
                "closed",
                "closed_since",
                parse_local_time(monday),
                parse_local_time(tuesday),
            ),
            (
                "reopened",
                "reopened_since",
                parse_local_time(monday),
                parse_local_time(tuesday),
            ),
            ("undated", "changed_since", None, parse_local_time(monday)),
            ("new", "not_stored", None, None),
        ],
    )


def test_status_backlog_daily(run):
    updates = make_ticket_updates(
        ("T", "2023-11-10 09:00", {"status_snapshot": "Open"}),
        ("T", "2023-11-12 00:00", RESOLVED_FIELDS),
        ("U", "2023-11-11 09:00", {"status_snapshot": "Open"}),
        ("U", "2023-11-11 09:00", {}),
        ("V", None, RESOLVED_FIELDS),
    )
    status_days = [("Open", 10), ("Open", 11), ("Resolved", 12), (None, 11), (None, 12)]
    assert_same_rows(
        run("status_backlog_daily", ticket_updates=updates),
        [(status, date(2023, 11, day), 1) for status, day in status_days],
    )


def test_time_to_assignment(run):
    monday = {"created": "2023-08-21 00:00", "channel": "Email"}
    sunday = {"created": "2023-08-27 20:00", "channel": "Email"}
    updates = make_ticket_updates(
        ("one hour", "2023-08-21 00:00", monday),
        ("one hour", "2023-08-21 01:00", monday | {"assignee": "Ana"}),
        ("three hours", "2023-08-27 23:00", sunday),
        (
            "three hours",
            "2023-08-27 23:00",
            sunday | {"assignee": "Bo", "channel": "Portal"},
        ),
        ("never", "2023-08-22", monday),
        ("week before", "2023-08-22", {"created": "2023-08-20 23:59"}),
    )
    assert_same_rows(
        run("time_to_assignment", ticket_updates=updates),
        [
            (date(2023, 8, 21), "Email", 3, 2, 1, 2.0),
            (date(2023, 8, 14), None, 1, 0, 0, None),
        ],
    )


def test_office_hours_ttr(run):
    email = {"channel": "Email", **RESOLVED_FIELDS}
    tickets = [
        make_ticket(
            "2 of 62", created="2023-08-25 18:00", resolved="2023-08-28 08:00", **email
        ),
        make_ticket(
            "12 of 12", created="2023-08-22 07:00", resolved="2023-08-22 19:00", **email
        ),
        make_ticket(
            "13 of 25", created="2023-08-22 07:00", resolved="2023-08-23 08:00", **email
        ),
        make_ticket(
            "backwards",
            created="2023-08-22 09:00",
            resolved="2023-08-22 08:00",
            **email,
        ),
        make_ticket(
            "saturday",
            created="2023-09-02 10:00",
            resolved="2023-09-02 12:00",
            **RESOLVED_FIELDS,
        ),
        make_ticket(
            "not closed", created="2023-09-04 10:00", resolved="2023-09-04 12:00"
        ),
    ]
    assert_same_rows(
        run("office_hours_ttr", tickets=tickets),
        [
            (date(2023, 8, 1), "Email", 3, 33.0, 9.0, 2),
            (date(2023, 9, 1), None, 1, 2.0, 0.0, 1),
        ],
    )


def test_issue_search_completeness(run):
    def make_response(total, *keys):
        return {"total": total, "issues": [make_issue(key) for key in keys]}

    pages = [
        make_page(1, make_response(9, "A", "a", None)),
        make_page(2, make_response(2, "A")),
        make_page(3, make_response(7, "B"), http_status=500),
        make_page(4, make_response(2, "A"), search_id=2),
        make_page(5, make_response(0, "A"), search_id=3),
        make_page(6, "{", search_id=4),
    ]
    assert_same_rows(
        run("issue_search_completeness", issue_pages=pages),
        [
            (1, 3, 2, 2, 2, 1, "complete"),
            (2, 1, 1, 2, 1, 0, "short"),
            (3, 1, 1, 0, 1, 0, "over"),
            (4, 1, 0, None, 0, 0, "failed"),
        ],
    )


def test_metric_hour_coverage(run):
    first_hour = parse_local_time("2023-08-16 00:00")
    last_hour = parse_local_time("2023-11-06 23:00")
    malformed_hour = parse_local_time("2023-11-05 01:00", 1)
    partial_response = {"MetricResults": [], "NextToken": "t"}
    final_response = {"MetricResults": []}
    pages = [
        make_page(1, partial_response, hour_start=first_hour),
        make_page(
            2,
            final_response,
            hour_start=parse_local_time("2023-08-16 00:59"),
            page_token="t",
        ),
        make_page(3, partial_response, hour_start=last_hour),
        make_page(4, partial_response, hour_start=last_hour),
        make_page(5, None, hour_start=last_hour, page_token="t"),
        make_page(6, "{}", hour_start=malformed_hour),
        make_page(7, final_response, hour_start=parse_local_time("2023-11-07 00:00")),
    ]
    coverage_df = run("metric_hour_coverage", metric_pages=pages)
    assert coverage_df.count() == 577
    assert_same_rows(
        coverage_df.filter("pages > 0"),
        [
            (first_hour, 2, 2, 0, "complete"),
            (last_hour, 3, 2, 1, "partial"),
            (malformed_hour, 1, 0, 0, "missing"),
        ],
    )


def test_issue_field_drift(run):
    early, late = "2023-09-01", "2023-09-02"
    pages = [
        make_page(
            1,
            {"issues": [{"fields": {"status": None, "Status": 1.5}}, {"fields": 7}]},
            early,
        ),
        make_page(
            2, {"issues": [{"fields": {"status": None, "Status": "1"}}] * 2}, late
        ),
        make_page(3, {"issues": [{"fields": {"refused": []}}]}, http_status=429),
    ]
    assert_same_rows(
        run("issue_field_drift", issue_pages=pages),
        [
            (
                "status",
                "null",
                3,
                parse_local_time(early),
                parse_local_time(late),
                True,
            ),
            (
                "Status",
                "number",
                1,
                parse_local_time(early),
                parse_local_time(early),
                False,
            ),
            (
                "Status",
                "string",
                2,
                parse_local_time(late),
                parse_local_time(late),
                False,
            ),
        ],
    )


def test_ticket_quality_audit(run):
    valid_fields = {
        "created": "2023-08-21",
        "resolved": "2023-08-21",
        "channel": "Phone",
        "assignee": "",
    }
    tickets = [
        make_ticket("clean", **valid_fields, **RESOLVED_FIELDS),
        make_ticket("spelling", **valid_fields, status_snapshot=" RESOLVED "),
        make_ticket(
            "backwards",
            **valid_fields | {"resolved": "2023-08-20", "channel": "email"},
            **RESOLVED_FIELDS,
        ),
        make_ticket("bare", project=None, **RESOLVED_FIELDS),
    ]
    missing_field_findings = [
        "no_created",
        "no_project",
        "no_channel",
        "no_assignee",
        "status_without_time",
    ]
    assert_same_rows(
        run("ticket_quality_audit", tickets=tickets),
        [
            ("spelling", "status_spelling", "10000"),
            ("spelling", "time_without_status", "10000"),
            ("backwards", "negative_ttr", "10000"),
            ("backwards", "other_channel", "10000"),
            *(("bare", finding, None) for finding in missing_field_findings),
        ],
    )


def test_unknown_dimension_ids(run):
    nine_am = parse_local_time("2023-08-21 09:00")
    ten_am = parse_local_time("2023-08-21 10:00")
    metrics = [("Q1", "a2", 1.25, nine_am)] * 2 + [("Q1", None, float("nan"), ten_am)]
    metrics += [("q1", "a1", 5.0, ten_am)]
    dimensions = {
        "queues": [("q1", None)],
        "agents": [("a1", None), ("Q1", "an agent")],
    }
    assert_same_rows(
        run("unknown_dimension_ids", contact_metrics=metrics, **dimensions),
        [
            ("queue", "Q1", 3, 2.5, nine_am, ten_am),
            ("agent", "a2", 2, 2.5, nine_am, nine_am),
        ],
    )


def test_report_totals_reconcile(run):
    tickets = [
        make_ticket(
            "A",
            created="2023-08-21 00:00",
            channel="Email",
            assignee="Ana",
            **RESOLVED_FIELDS,
        ),
        make_ticket("B", created="2023-08-21 23:59"),
        make_ticket("C", created="2023-08-21 23:59", channel="Phone", assignee="Ana"),
        make_ticket("D", created="2023-08-23", project="other"),
    ]
    queues = [("q1", "Billing"), ("q2", "testqueue"), ("q3", None)]
    values = [
        ("q1", 0.5),
        ("q1", 0.5),
        ("q1", None),
        ("q2", 2.0),
        ("q3", 4.0),
        (None, 8.0),
    ]
    metrics = [
        (queue, "a1", value, parse_local_time("2023-08-22 00:00"))
        for queue, value in values
    ]
    assert_same_rows(
        run(
            "report_totals_reconcile",
            tickets=tickets,
            queues=queues,
            contact_metrics=metrics,
        ),
        [
            (date(2023, 8, 21), 3, 1, 2, 1, 2, 0.0, 0.0, 0.0),
            (date(2023, 8, 22), 0, 0, 0, 0, 0, 2.0, 12.0, 1.0),
        ],
    )


def test_contact_lateness_profile(run):
    queued_at = parse_local_time("2023-08-21 23:59:00")
    export_times = ["21 23:58:59.5", "21 23:59:10", "21 23:59:10.9", "22 00:00:00"]
    contacts = [
        (n, None, None, queued_at, parse_local_time(f"2023-08-{time}"))
        for n, time in enumerate(export_times)
    ]
    contacts += [contacts[3], contacts[3], (9, "q1", "a1", None, queued_at)]
    assert_same_rows(
        run("contact_lateness_profile", contacts=contacts),
        [(date(2023, 8, 21), 4, 2, 10, 60, 60, 1)],
    )


def test_scorecard_as_of_day_end(run):
    base_fields = {"created": "2023-08-21 09:00", "assignee": "Ana"}
    updates = make_ticket_updates(
        ("closed at midnight", "2023-08-21 09:00", base_fields),
        ("closed at midnight", "2023-08-22 00:00", base_fields | RESOLVED_FIELDS),
        ("tied", "2023-08-21 23:59", base_fields | {"assignee": "Bo"}),
        ("tied", "2023-08-21 23:59", base_fields | RESOLVED_FIELDS),
        ("tied", "2023-08-25", base_fields | RESOLVED_FIELDS | {"assignee": None}),
        ("first seen too late", "2023-08-22", base_fields),
    )
    assert_same_rows(
        run("scorecard_as_of_day_end", ticket_updates=updates),
        [(date(2023, 8, 21), "Ana", 2, 1, 2, 1)],
    )


def test_reopen_rates(run):
    resolved_by_ana = {"resolved": "2023-08-21", "assignee": "Ana"}
    updates = make_ticket_updates(
        ("T", "2023-08-21 09:00", resolved_by_ana),
        ("T", "2023-08-21 10:00", resolved_by_ana | {"assignee": "Bo"}),
        ("T", "2023-08-21 12:00", {}),
        ("T", "2023-08-21 12:00", resolved_by_ana),
        ("T", None, {}),
        ("U", "2023-08-21 09:00", resolved_by_ana | {"assignee": None}),
    )
    assert_same_rows(
        run("reopen_rates", ticket_updates=updates + updates[:1]),
        [("Ana", 2, 1, 0.5, 3.0), (None, 1, 0, 0.0, None)],
    )


def test_status_transitions(run):
    open_fields = {"status_snapshot": "Open"}
    updates = make_ticket_updates(
        ("T", "2023-11-05 00:00", open_fields),
        ("T", "2023-11-05 00:30", open_fields),
        ("T", "2023-11-05 03:00", RESOLVED_FIELDS),
        ("U", "2023-08-21 09:00", open_fields),
        ("U", "2023-08-21 09:00", {}),
    )
    assert_same_rows(
        run("status_transitions", ticket_updates=updates),
        [("Open", "Resolved", 1, 1, 4.0, 0.5), ("Open", None, 1, 1, 0.0, 0.5)],
    )


def test_resolution_survival(run):
    created_at = "2023-11-12 20:00"
    tickets = [
        make_ticket("one hour", created=created_at, resolved="2023-11-12 21:00"),
        make_ticket("nearly two", created=created_at, resolved="2023-11-12 21:59"),
        make_ticket("open for two", created="2023-11-12 22:00"),
        make_ticket("three hours", created=created_at, resolved="2023-11-12 23:00"),
        make_ticket("ends on the cut", created=created_at, resolved="2023-11-13 00:00"),
        make_ticket("backwards", created=created_at, resolved="2023-11-12 19:00"),
    ]
    assert_same_rows(
        run("resolution_survival", tickets=tickets),
        [(None, 1, 5, 2, 0.6), (None, 3, 2, 1, 0.3)],
    )


def test_agent_red_streaks(run):
    day_statuses = [(day, {}) for day in (1, 2, 2, 7, 8, 9, 10)] + [
        (8, RESOLVED_FIELDS)
    ] * 3
    tickets = [
        make_ticket(
            f"{assignee}{n}", created=f"2023-08-{day:02d}", assignee=assignee, **status
        )
        for n, (day, status) in enumerate(day_statuses)
        for assignee in ("Ana", None)
    ]
    assert_same_rows(
        run("agent_red_streaks", tickets=tickets),
        [("Ana", date(2023, 8, 1), date(2023, 8, 7), 3, 4, False)],
    )


def test_backlog_age_daily(run):
    tickets = [
        make_ticket(
            "turns 30", created="2023-07-09 23:59", resolved="2023-08-09 00:00"
        ),
        make_ticket("turns 7", created="2023-08-01", resolved="2023-08-09 00:00"),
        make_ticket(
            "same day", created="2023-08-07 09:00", resolved="2023-08-07 23:59"
        ),
        make_ticket("last day", created="2023-11-12 23:59", project=None),
        make_ticket("undated"),
    ]
    assert_same_rows(
        run("backlog_age_daily", tickets=tickets),
        [
            ("10000", date(2023, 8, 7), 2, 0, 1, 1, 0, 29),
            ("10000", date(2023, 8, 8), 2, 0, 0, 1, 1, 30),
            (None, date(2023, 11, 12), 1, 1, 0, 0, 0, 0),
        ],
    )


def test_queue_volume_anomalies(run):
    times = [parse_local_time("2023-11-05 01:30", fold=n % 2) for n in range(5)] + [
        parse_local_time("2023-08-21 09:00")
    ] * 4
    contacts = [(n, "q1", None, time, time) for n, time in enumerate(times)]
    assert_same_rows(
        run(
            "queue_volume_anomalies",
            contacts=contacts + contacts[-1:],
            queues=[("q1", None)],
        ),
        [("q1", date(2023, 11, 5), 1, 5, 0.0, 0.0, 5.0)],
    )


def test_phone_ticket_lead_lag(run):
    morning = parse_local_time("2023-08-21 09:59")
    noon = parse_local_time("2023-08-21 12:00")
    lead_lag_df = run(
        "phone_ticket_lead_lag",
        contacts=[(1, "q1", None, morning, morning)] * 2
        + [(2, "q2", None, noon, noon)],
        queues=[("q1", None), ("q2", "testqueue")],
        tickets=[make_ticket("T", created="2023-08-21 11:00", channel="Email")],
    )
    assert_same_rows(
        lead_lag_df.filter("lag_hours IN (0, 2) AND channel != 'Portal'"),
        [
            ("Email", 0, 2353, -1 / 2352),
            ("Email", 2, 2351, 1.0),
            ("Live Chat", 0, 2353, None),
            ("Live Chat", 2, 2351, None),
        ],
    )


def make_contacts(*calls):
    """Build contacts from (queue, agent, local time string or datetime), duplicating the first."""
    rows = [
        (
            contact_id,
            queue,
            agent,
            parse_local_time(time) if isinstance(time, str) else time,
            parse_local_time("2023-11-13"),
        )
        for contact_id, (queue, agent, time) in enumerate(calls)
    ]
    return [*rows, rows[0]]


def test_organization_backlog(run):
    tickets = [
        make_ticket(
            "a",
            organization="",
            created="2023-08-21 23:59",
            resolved="2023-08-22 00:00",
        ),
        make_ticket(
            "b", organization="", created="2023-08-21 23:59", resolved="2023-08-25"
        ),
        make_ticket("undated", organization="", resolved="2023-08-25"),
        make_ticket("nobody's", created="2023-08-21"),
    ]
    assert_same_rows(
        run("organization_backlog", tickets=tickets),
        [
            ("", date(2023, 8, 21), 0, 2, 0, 2, 2),
            ("", date(2023, 8, 22), 2, 0, 1, 1, 2),
            ("", date(2023, 8, 25), 1, 0, 2, -1, 2),
        ],
    )


def test_unresolved_rollup(run):
    tickets = [
        make_ticket("a", channel="Email", organization="X"),
        make_ticket("b", channel="Email", organization="Y", **RESOLVED_FIELDS),
        make_ticket("c", organization="X", status_snapshot="resolved"),
        make_ticket("d"),
    ]
    assert_same_rows(
        run("unresolved_rollup", tickets=tickets),
        [(depth, "10000", "Email", None, 2, 1, 1) for depth in (2, 3)]
        + [(depth, "10000", None, None, 2, 2, 1) for depth in (2, 3)]
        + [(1, "10000", None, None, 4, 3, 1), (0, None, None, None, 4, 3, 1)],
    )


def test_ticket_bursts(run):
    times = {
        "b": "08-21 23:45",
        "a": "08-21 23:45",
        "c": "08-22 00:15",
        "d": "08-22 00:45:01",
    }
    tickets = [
        make_ticket(f"{key}{component or ''}", organization="X", component=component)
        | {
            "created": parse_local_time(f"2023-{time}"),
            "channel": None if key == "c" else "Email",
        }
        for key, time in times.items()
        for component in ("1", None)
    ]
    assert_same_rows(
        run("ticket_bursts", tickets=tickets),
        [
            (
                "X",
                "1",
                parse_local_time("2023-08-21 23:45"),
                parse_local_time("2023-08-22 00:15"),
                "a1",
                3,
                1,
            )
        ],
    )


def test_queue_week_over_week(run):
    queues = [("q1", "Sales"), ("q2", "Sales"), ("q3", None), ("q4", "testqueue")]
    metrics = [
        (queue, "a", 2.25, parse_local_time("2023-08-21 23:00")) for queue, _ in queues
    ]
    metrics += [
        ("q1", "a", 5.9, parse_local_time("2023-08-28 00:00")),
        ("q2", "a", None, parse_local_time("2023-08-29")),
    ]
    assert_same_rows(
        run("queue_week_over_week", queues=queues, contact_metrics=metrics),
        [
            ("Sales", date(2023, 8, 21), 4, 0, None),
            ("Sales", date(2023, 8, 28), 5, 4, 25.0),
            ("Sales", date(2023, 8, 29), 0, 0, None),
        ],
    )


def test_contacts_by_zone_hour(run):
    times = [
        "2023-11-05 01:29",
        "2023-11-05 01:30",
        parse_local_time("2023-11-05 01:00", fold=1),
        None,
    ]
    contacts = make_contacts(
        *((queue, None, time) for queue in ("q1", "q2", "q3") for time in times)
    )
    day, india_tz = date(2023, 11, 5), "Asia/Kolkata"
    assert_same_rows(
        run(
            "contacts_by_zone_hour",
            contacts=contacts,
            queues=[("q1", None), ("q2", "testqueue")],
        ),
        [
            ("America/New_York", day, 1, 3),
            (india_tz, day, 10, 1),
            (india_tz, day, 11, 2),
        ],
    )


def test_weekday_hour_profile(run):
    times = [
        "2023-11-05 01:00",
        parse_local_time("2023-11-05 01:00", fold=1),
        "2023-11-12 01:59",
    ]
    times += ["2023-08-06 23:59", "2023-11-13 00:00", None]
    contacts = make_contacts(*(("q1", None, time) for time in times))
    profile_df = run(
        "weekday_hour_profile", contacts=contacts, queues=[("q1", None), ("idle", None)]
    )
    assert profile_df.count() == 2 * 168
    assert_same_rows(profile_df.filter("idle_days < 14"), [("q1", 7, 1, 3 / 14, 2, 12)])


def test_phone_agent_weekly_load(run):
    contacts = make_contacts(
        ("q2", "a", "2023-08-21 00:00"),
        ("q1", "a", "2023-08-27 23:59"),
        ("q1", "b", "2023-08-22"),
        ("q1", None, "2023-08-22"),
        ("unknown", "a", "2023-08-22"),
        ("q2", "a", "2023-08-28 00:00"),
    )
    dimensions = {
        "queues": [("q1", None), ("q2", "testqueue")],
        "agents": [("a", "ana")],
    }
    assert_same_rows(
        run("phone_agent_weekly_load", contacts=contacts, **dimensions),
        [
            ("a", date(2023, 8, 21), "ana", 2, 2, "q1", 0.5),
            ("b", date(2023, 8, 21), None, 1, 1, "q1", 0.5),
            ("a", date(2023, 8, 28), "ana", 1, 1, "q2", 1.0),
        ],
    )


def test_staffing_pools(run):
    edges = [
        ("q1", "a"),
        ("q2", "a"),
        ("q2", "b"),
        ("q3", "q1"),
        ("q4", None),
        ("unknown", "a"),
    ]
    calls = [(*edge, None) for edge in edges] * 10
    contacts = make_contacts(*[("q3", "b", None)] * 9, *calls)
    queues = [(f"q{n}", None) for n in range(1, 5)]
    large_pool = [("queue", "q1"), ("queue", "q2"), ("agent", "a"), ("agent", "b")]
    assert_same_rows(
        run("staffing_pools", contacts=contacts, queues=queues),
        [(*member, "q1", 2, 2) for member in large_pool]
        + [("queue", "q3", "q3", 1, 1), ("agent", "q1", "q3", 1, 1)],
    )


def test_agent_scorecard_monthly(run):
    august = {"created": "2023-08-31 23:00"}
    tickets = [
        make_ticket(
            "a",
            assignee="Ana",
            resolved="2023-08-31 22:00",
            **august,
            **RESOLVED_FIELDS,
        )
    ]
    tickets += [
        make_ticket("b", assignee="Bo", **august, **RESOLVED_FIELDS),
        make_ticket("nobody's", **august),
    ]
    tickets += [
        make_ticket(
            f"c{n}",
            assignee="Cy",
            resolved="2023-08-31 23:07:30",
            **august,
            **RESOLVED_FIELDS,
        )
        for n in range(3)
    ]
    tickets += [make_ticket("c", assignee="Cy", **august)]
    tickets += [make_ticket("d", assignee="Cy", created="2023-09-01 00:00")]
    assert_same_rows(
        run("agent_scorecard_monthly", tickets=tickets),
        [
            ("10000", date(2023, 8, 1), "Ana", 1, 1, -1.0, 100.0, "green", 1),
            ("10000", date(2023, 8, 1), "Bo", 1, 1, None, 100.0, "green", 1),
            ("10000", date(2023, 8, 1), "Cy", 4, 3, 0.12, 75.0, "amber", 3),
            ("10000", date(2023, 9, 1), "Cy", 1, 0, None, 0.0, "red", 1),
        ],
    )
