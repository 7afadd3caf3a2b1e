"""Streaming job tests for out-of-order data, duplicates, failures and restarts. Malformed pages are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallydesk.config import DayRange, ReportRules
from tallydesk.jobs import reports
from tallydesk.plans import live, schedule
from tallydesk.plans.definitions import load_sql_definition
from tallydesk.session import SQL_DEFAULTS
from tallydesk.sources.inputs import append_input, read_input, stream_input
from tallydesk.streaming import contacts, day_close, tickets, volume
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import (
    parse_local_time,
    make_dataframe,
    make_issue,
    make_page,
    make_ticket,
)
from tests.stops import stopped_while_writing

# Job name -> (job factory, static input tables, last table written in each micro-batch).
JOBS = {
    "stream_issue_pages": (tickets.TicketsFromPages, [], "quarantine/issue_pages"),
    "stream_ticket_merge": (tickets.TicketMerge, ["tickets"], "current_tickets"),
    "stream_backlog_ledger": (
        lambda *inputs: tickets.BacklogLedgers(*inputs, schedule.PROJECT_LEDGER_DAYS),
        ["backlog_openings"],
        "backlog_ledgers",
    ),
    "stream_unresolved_by_channel": (tickets.UnresolvedBoard, [], "unresolved_board"),
    "stream_stale_ticket_alerts": (
        tickets.StaleTicketAlerts,
        [],
        "stale_ticket_alerts",
    ),
    "stream_hourly_contacts": (contacts.HourlyContacts, ["queues"], "hourly_contacts"),
    "stream_agent_sessions": (contacts.AgentSessions, [], "agent_sessions"),
    "stream_queue_surges": (contacts.QueueSurges, ["queues"], "queue_surges"),
    "stream_channel_volume": (volume.ChannelVolume, ["queues"], "channel_volume"),
}


@pytest.fixture
def queues(spark):
    return make_dataframe(spark, "queues", [("q1", "Billing")])


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends an input batch, runs the job on it and returns the result."""
    input_dir = str(tmp_path / "inbox")

    def process_batch(job, **rows_by_feed):
        for feed in job.feeds:
            append_input(
                make_dataframe(spark, feed, rows_by_feed.get(feed, [])).coalesce(1),
                input_dir,
                feed,
            )
        streams = {feed: stream_input(spark, input_dir, feed) for feed in job.feeds}
        job.start(streams, availableNow=True).awaitTermination()
        return job.result()

    return process_batch


def make_contact(contact_id, queued_at, exported=None):
    return (
        contact_id,
        "q1",
        "a1",
        parse_local_time(queued_at),
        parse_local_time(exported or queued_at),
    )


def make_ticket_update(update_id, ticket_key, updated_at, **overrides):
    return make_ticket(
        ticket_key,
        update_id=update_id,
        updated=updated_at,
        received_at=updated_at,
        **overrides,
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_after_out_of_order_batches_and_mid_batch_failure(
    spark, warehouse, awkward_dir, tmp_path, name
):
    job_factory, input_names, last_table = JOBS[name]
    inputs = [read_input(spark, awkward_dir, table) for table in input_names]
    input_dir = str(tmp_path / "inbox")

    def run_job(split_index=None):
        job = job_factory(warehouse, *inputs)
        for feed in job.feeds if split_index is not None else ():
            feed_df = read_input(spark, awkward_dir, feed)
            append_input(
                feed_df.filter(F.monotonically_increasing_id() % 2 == split_index),
                input_dir,
                feed,
            )
        streams = {feed: stream_input(spark, input_dir, feed) for feed in job.feeds}
        job.start(streams, availableNow=True).awaitTermination()
        return job.result()

    run_job(split_index=1)
    with stopped_while_writing(last_table):
        run_job(split_index=0)
    assert_matches_sql(run_job(), load_sql_definition(name), awkward_dir)


def test_default_state_store_deduplicates_across_restarts(spark, awkward_dir):
    session = spark.newSession()
    for setting, value in SQL_DEFAULTS.items():
        session.conf.set(setting, value)
    hourly_df = live.stream_hourly_contacts(session, awkward_dir)
    assert_matches_sql(
        hourly_df, load_sql_definition("stream_hourly_contacts"), awkward_dir
    )


def test_late_contact_merges_sessions_across_week_boundary(warehouse, deliver):
    job = contacts.AgentSessions(warehouse)
    initial_contacts = [
        make_contact(1, "2023-08-20 19:40"),
        make_contact(2, "2023-08-20 20:40"),
    ]
    assert deliver(job, contacts=initial_contacts).count() == 2
    merged_df = deliver(
        job, contacts=[make_contact(3, "2023-08-20 20:10"), initial_contacts[1]]
    )
    assert_same_rows(
        merged_df,
        [
            (
                "a1",
                parse_local_time("2023-08-20 19:40"),
                parse_local_time("2023-08-20 20:40"),
                3,
            )
        ],
    )


def test_late_contact_rewrites_one_partition_and_removes_superseded_sessions(
    warehouse, deliver
):
    job = contacts.AgentSessions(warehouse)
    timestamps = [
        parse_local_time("2023-08-21 00:00") + timedelta(hours=n) for n in range(500)
    ]
    deliver(
        job,
        contacts=[(n, "q1", f"a{n % 20}", ts, ts) for n, ts in enumerate(timestamps)],
    )
    files_before = set(Path(job.sessions.path).rglob("*.parquet"))
    result = collect_rows(
        deliver(job, contacts=[make_contact(999, "2023-08-21 01:30")])
    )
    (partition_dir,) = {
        file.parent
        for file in set(Path(job.sessions.path).rglob("*.parquet")) - files_before
    }
    read_parquet = warehouse.spark.read.parquet
    assert len(result) == 500 and read_parquet(str(partition_dir)).count() < 60
    assert_same_rows(read_parquet(job.sessions.path).drop("shelf"), result)


def test_ticket_merge_writes_only_changed_tickets(spark, warehouse, deliver):
    existing_df = make_dataframe(
        spark,
        "tickets",
        [make_ticket(f"HD-{n}", updated="2023-08-21") for n in range(500)],
    )
    job = tickets.TicketMerge(warehouse, existing_df)
    newer = make_ticket_update(1, "HD-1", "2023-08-22")
    older = make_ticket_update(2, "HD-2", "2023-08-20")
    deliver(job, ticket_updates=[newer])
    assert job.tickets.table.read().count() == 502
    assert deliver(job, ticket_updates=[newer, older]).count() == 500
    assert job.tickets.table.read().count() == 502


def test_compaction_removes_superseded_state(warehouse, deliver, monkeypatch):
    monkeypatch.setattr("tallydesk.streaming.job.COMPACT_AFTER", 2)
    job = tickets.UnresolvedBoard(warehouse)
    for day in (21, 22, 23):
        deliver(
            job,
            ticket_updates=[
                make_ticket_update(day, "T", f"2023-08-{day}", channel="Email")
            ],
        )
    assert job.tickets.table.read().count() == 1
    assert not list(Path(warehouse.path).rglob("changes/*"))


def test_board_recomputes_oldest_ticket_after_resolution(warehouse, deliver):
    job = tickets.UnresolvedBoard(warehouse)
    first, second, third = (
        make_ticket_update(
            day, f"T{day}", "2023-08-25", created=f"2023-08-{day}", channel="Email"
        )
        for day in (21, 22, 23)
    )
    resolved_fields = {
        "updated": parse_local_time("2023-08-26"),
        "status_snapshot": "Resolved",
    }
    deliver(job, ticket_updates=[first, second, third])
    board_df = deliver(job, ticket_updates=[second | resolved_fields])
    assert_same_rows(
        board_df, [("10000", "Email", 2, 2, parse_local_time("2023-08-21"))]
    )
    board_df = deliver(job, ticket_updates=[first | resolved_fields])
    assert_same_rows(
        board_df, [("10000", "Email", 1, 1, parse_local_time("2023-08-23"))]
    )


def test_late_contact_updates_its_hour_without_rewriting_other_weeks(
    warehouse, queues, deliver
):
    job = contacts.HourlyContacts(warehouse, queues)
    deliver(
        job,
        contacts=[
            make_contact(1, "2023-08-08 09:00"),
            make_contact(2, "2023-08-22 09:00"),
        ],
    )
    earlier_week_files = job.hours.read(["2023-08-07"]).inputFiles()
    hourly_df = deliver(
        job,
        contacts=[
            make_contact(2, "2023-08-22 09:00"),
            make_contact(3, "2023-08-22 09:59"),
        ],
    )
    expected = [
        (parse_local_time("2023-08-08 09:00"), 1),
        (parse_local_time("2023-08-22 09:00"), 2),
    ]
    assert_same_rows(hourly_df.select("hour_start", "contacts_queued"), expected)
    assert (
        earlier_week_files
        and job.hours.read(["2023-08-07"]).inputFiles() == earlier_week_files
    )
    assert not Path(
        warehouse.path, "state"
    ).exists(), "repeats are found without a table of ids"


def test_late_contacts_from_previous_week_retract_surge_alert(
    warehouse, queues, deliver
):
    job = contacts.QueueSurges(warehouse, queues)
    is_8pm_window = F.col("window_start") == F.lit(parse_local_time("2023-08-20 20:00"))
    alerts_df = deliver(
        job,
        contacts=[
            make_contact(contact_id, "2023-08-20 20:50") for contact_id in range(3)
        ],
    )
    assert alerts_df.filter(is_8pm_window).count() == 1
    alerts_df = deliver(
        job,
        contacts=[
            make_contact(contact_id, "2023-08-20 19:00") for contact_id in (7, 8)
        ],
    )
    assert alerts_df.filter(is_8pm_window).count() == 0 and alerts_df.count() == 3


def test_reopening_ticket_reverts_resolution_in_backlog(spark, warehouse, deliver):
    opening_balances_df = make_dataframe(spark, "backlog_openings", [("10000", 5)])
    job = tickets.BacklogLedgers(
        warehouse, opening_balances_df, DayRange.day_before(date(2023, 8, 22))
    )
    resolved_update = make_ticket_update(
        1, "T", "2023-08-21 10:00", resolved="2023-08-21 10:00"
    )
    assert deliver(job, ticket_updates=[resolved_update]).first().total == 4
    assert (
        deliver(job, ticket_updates=[make_ticket_update(2, "T", "2023-08-25")])
        .first()
        .total
        == 5
    )
    assert deliver(job, ticket_updates=[resolved_update]).first().total == 5


def test_channel_change_removes_empty_group(warehouse, deliver):
    job = tickets.UnresolvedBoard(warehouse)
    deliver(
        job, ticket_updates=[make_ticket_update(1, "T", "2023-08-21", channel="Email")]
    )
    board_df = deliver(
        job, ticket_updates=[make_ticket_update(2, "T", "2023-08-22", channel="Portal")]
    )
    assert collect_rows(board_df) == [("10000", "Portal", 1, 1, None)]


def test_stale_alert_is_raised_by_other_ticket_updates_and_cleared_by_own_update(
    warehouse, deliver
):
    job = tickets.StaleTicketAlerts(warehouse)

    def get_alert_keys_after_update(*update_args):
        alerts_df = deliver(job, ticket_updates=[make_ticket_update(*update_args)])
        return [alert.ticket_key for alert in alerts_df.collect()]

    assert get_alert_keys_after_update(1, "HD-1", "2023-08-21 09:00") == []
    assert get_alert_keys_after_update(2, "HD-5000000", "2023-08-24 08:59") == []
    assert get_alert_keys_after_update(3, "HD-5000000", "2023-08-24 09:00") == ["HD-1"]
    assert get_alert_keys_after_update(4, "HD-1", "2023-08-22 09:00") == []


def test_malformed_page_is_quarantined_once_and_stale_page_is_ignored(
    warehouse, deliver
):
    job = tickets.TicketsFromPages(warehouse)
    body = {"issues": [make_issue("T")]}
    malformed_page = make_page(2, "<html>")
    deliver(job, issue_pages=[make_page(1, body, fetched="2023-09-02"), malformed_page])
    current_df = deliver(
        job, issue_pages=[malformed_page, make_page(3, body, fetched="2023-09-01")]
    )
    assert collect_rows(current_df.select("ticket_key", "page_id")) == [("T", 1)]
    assert collect_rows(job.quarantine.read().select("page_id", "verdict")) == [
        (2, "malformed")
    ]


def test_day_is_published_once_after_both_feeds_pass_cutoff(warehouse, queues, deliver):
    monday = date(2023, 8, 21)
    job = day_close.DayClose(warehouse, queues, monday, grace=timedelta(hours=1))
    opened_update = make_ticket_update(
        1, "T", "2023-08-21 09:00", created="2023-08-21 09:00", assignee="Ana"
    )
    cutoff_update = make_ticket_update(2, "undated", "2023-08-22 01:00")
    resolved_update = opened_update | make_ticket_update(
        3, "T", "2023-08-22 08:01", status_snapshot="Resolved"
    )
    grace_period_contact = make_contact(
        1, "2023-08-21 23:50", exported="2023-08-22 00:59"
    )

    next_day_contact = make_contact(2, "2023-08-22 08:00")
    assert deliver(
        job,
        contacts=[grace_period_contact, next_day_contact],
        ticket_updates=[opened_update],
    ).isEmpty()
    closed_days_df = deliver(job, ticket_updates=[cutoff_update, resolved_update])
    assert_same_rows(
        closed_days_df,
        [(monday, parse_local_time("2023-08-22 08:00"), 1, 1, 0, 1, 1, 0, 1)],
    )
    published_df = reports.get_report_table(warehouse, reports.QUEUES).read()
    assert collect_rows(published_df) == [(monday, "Billing", 1, 1)]

    late_contacts = [
        grace_period_contact,
        make_contact(3, "2023-08-21 12:00"),
        make_contact(4, "2023-08-20 12:00"),
    ]
    summary_df = deliver(job, contacts=late_contacts, ticket_updates=[resolved_update])
    reloaded_df = reports.get_report_table(warehouse, reports.QUEUES).read()
    assert reloaded_df.inputFiles() == published_df.inputFiles()
    corrections_df = job.corrections.read().select(
        "feed", "row_id", "ticket_updates.status_snapshot"
    )
    expected = [
        ("ticket_updates", 3, "Resolved"),
        ("contacts", 3, None),
        ("contacts", 4, None),
    ]
    assert_same_rows(corrections_df, expected)
    assert_same_rows(
        summary_df.select("late_contacts", "late_updates"), [(1, 1), (1, 0)]
    )
    assert collect_rows(job.quarantine.read().select("row_id", "reason")) == [
        (2, "no_event_time")
    ]


@pytest.mark.parametrize("cuts", [[], [2], [1, 3]])
def test_day_includes_rows_received_before_close_regardless_of_batching(
    warehouse, queues, deliver, cuts
):
    monday = date(2023, 8, 21)
    events = [
        ("contacts", make_contact(1, "2023-08-21 10:00")),
        ("contacts", make_contact(2, "2023-08-21 23:58", exported="2023-08-22 00:01")),
        (
            "ticket_updates",
            make_ticket_update(1, "T", "2023-08-22 06:00", created="2023-08-22 06:00"),
        ),
        ("contacts", make_contact(3, "2023-08-21 23:59", exported="2023-08-22 06:01")),
    ]
    job = day_close.DayClose(warehouse, queues, monday)
    for start, end in zip([0, *cuts], [*cuts, None], strict=True):
        batch = {
            feed: [row for row_feed, row in events[start:end] if row_feed == feed]
            for feed in job.feeds
        }
        deliver(job, **batch)
    published_df = reports.get_report_table(warehouse, reports.QUEUES).read()
    assert collect_rows(published_df) == [(monday, "Billing", 2, 1)]
    assert collect_rows(job.corrections.read().select("row_id")) == [(3,)]


def test_day_includes_earliest_contacts_in_half_hour_offset_time_zone(
    warehouse, queues, deliver
):
    tuesday = date(2023, 8, 22)
    job = day_close.DayClose(
        warehouse, queues, tuesday, ReportRules(zone="Asia/Kolkata")
    )
    just_after_midnight = "2023-08-21 14:40"
    next_day = "2023-08-22 14:40"
    contact_rows = [make_contact(1, just_after_midnight), make_contact(2, next_day)]
    deliver(
        job,
        contacts=contact_rows,
        ticket_updates=[make_ticket_update(1, "T", next_day)],
    )
    published_df = reports.get_report_table(warehouse, reports.QUEUES).read()
    assert collect_rows(published_df) == [(tuesday, "Billing", 1, 1)]


def test_day_close_retry_is_idempotent_after_final_write_fails(
    spark, warehouse, awkward_dir
):
    def create_job():
        queues_df = read_input(spark, awkward_dir, "queues")
        return day_close.DayClose(warehouse, queues_df, schedule.HISTORY.start)

    # The stream deduplicates rows before passing a micro-batch to the job, so do the same here.
    feeds = day_close.DayClose.feeds
    batch = {feed: read_input(spark, awkward_dir, feed).distinct() for feed in feeds}
    with stopped_while_writing("completed_days"):
        create_job().apply(batch, 0)
    create_job().apply(batch, 0)
    assert_matches_sql(
        create_job().result(), load_sql_definition("stream_day_close"), awkward_dir
    )


def test_day_close_cleans_up_checkpoint_dir(spark, warehouse, queues, deliver):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    job = day_close.DayClose(warehouse, queues, date(2023, 8, 21))
    contact_rows = [
        make_contact(1, "2023-08-21 09:00"),
        make_contact(2, "2023-08-22 09:00"),
    ]
    assert (
        deliver(
            job,
            contacts=contact_rows,
            ticket_updates=[make_ticket_update(1, "T", "2023-08-22")],
        ).count()
        == 1
    )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_intraday_batch_writes_only_changed_tables(spark, warehouse, queues):
    def get_tables_written_by_batch(batch_id, *contact_rows):
        commits_before = set(Path(warehouse.path).rglob("receipts/*.json"))
        job = day_close.DayClose(warehouse, queues, date(2023, 8, 21))
        rows_by_feed = {"contacts": contact_rows, "ticket_updates": []}
        job.apply(
            {
                feed: make_dataframe(spark, feed, rows_by_feed[feed])
                for feed in job.feeds
            },
            batch_id,
        )
        new_commits = (
            set(Path(warehouse.path).rglob("receipts/*.json")) - commits_before
        )
        return {
            commit_file.parents[1].name.removeprefix("_") for commit_file in new_commits
        }

    assert len(get_tables_written_by_batch(0, make_contact(1, "2023-08-21 09:00"))) == 5
    assert get_tables_written_by_batch(1, make_contact(2, "2023-08-21 10:00")) == {
        "waiting"
    }
    late_contact = make_contact(3, "2023-08-20 10:00", exported="2023-08-21 11:00")
    assert get_tables_written_by_batch(2, late_contact) == {"corrections"}
    assert get_tables_written_by_batch(2, late_contact) == set()
