"""Tests for batch job output, idempotency and failure recovery. Invalid pages are synthetic."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from tallydesk.config import DayRange
from tallydesk.jobs import loads, reports, revisions
from tallydesk.jobs.backfill import backfill, count_published_rows
from tallydesk.jobs.daily import run_daily_reports
from tallydesk.jobs.intake import (
    IncrementalPageIngestor,
    PageIngestor,
    InvalidPagesError,
)
from tallydesk.plans import schedule
from tallydesk.plans.definitions import load_sql_definition
from tallydesk.sources.inputs import read_input
from tallydesk.sources.pages import ISSUE_PAGES
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import (
    parse_local_time,
    make_dataframe,
    make_issue,
    make_page,
    make_ticket,
    write_tables,
)
from tests.stops import stopped_while_writing

MORNING_ARGS = schedule.RUN_DATE, schedule.LEDGER_DAYS, schedule.OPENING_BACKLOG


def list_data_files(table, partitions=None):
    return set(table.read(partitions).inputFiles())


def test_invalid_pages_are_quarantined_with_reason_and_body(warehouse, tmp_path):
    truncated_json = ' {"issues": [{"key": "A"},'
    pages = [
        make_page(1, {"issues": []}),
        make_page(2, truncated_json),
        make_page(3, "{}", http_status=503),
    ]
    PageIngestor(warehouse, write_tables(tmp_path, issue_pages=pages)).judged(
        ISSUE_PAGES
    )
    quarantined_df = warehouse.table("quarantine/issue_pages").read()
    expected = [(2, "malformed", truncated_json), (3, "http_error", "{}")]
    assert_same_rows(quarantined_df.select("page_id", "verdict", "body"), expected)


def test_strict_mode_publishes_no_reports_if_agent_page_is_invalid(warehouse, tmp_path):
    valid_tables = {
        "queue_pages": [],
        "metric_pages": [],
        "issue_pages": [make_page(1, {"issues": []})],
    }
    pages_dir = write_tables(
        tmp_path, agent_pages=[make_page(1, "<html>")], **valid_tables
    )
    with pytest.raises(InvalidPagesError, match="1 of the agent_pages"):
        run_daily_reports(
            PageIngestor(warehouse, pages_dir, strict=True), *MORNING_ARGS
        )
    assert not Path(warehouse.path, "reports").exists()
    assert loads.load_issues(PageIngestor(warehouse, pages_dir, strict=True)).isEmpty()


def test_daily_rerun_recovers_from_failure_without_duplicates(warehouse, awkward_dir):
    with stopped_while_writing(reports.SCORECARD):
        run_daily_reports(PageIngestor(warehouse, awkward_dir), *MORNING_ARGS)
    assert reports.get_report_table(warehouse, reports.DETAILS).exists
    assert not reports.get_report_table(warehouse, reports.SCORECARD).exists
    assert not warehouse.table("run_manifest").exists

    manifest_df = run_daily_reports(PageIngestor(warehouse, awkward_dir), *MORNING_ARGS)
    assert_matches_sql(
        manifest_df, load_sql_definition("daily_reports_run"), awkward_dir
    )
    for name in {row.report for row in manifest_df.collect()} - {reports.LEDGER}:
        expected_sql = f"SELECT * FROM ({load_sql_definition(name)}) WHERE report_day = '2023-08-31'"
        assert_matches_sql(
            reports.get_report_table(warehouse, name).read(), expected_sql, awkward_dir
        )


def test_external_readers_see_no_duplicates_after_rerun(spark, warehouse, awkward_dir):
    for _ in range(2):
        manifest = run_daily_reports(
            IncrementalPageIngestor(warehouse, awkward_dir), *MORNING_ARGS
        ).collect()
    for name, n_rows, _ in manifest:
        reader = spark.read.format("csv" if name == reports.DETAILS else "parquet")
        reader = reader.options(header=True, multiLine=True, escape='"')
        assert reader.load(f"{warehouse.path}/reports/{name}").count() == n_rows > 0


def test_incremental_run_parses_only_new_pages_and_matches_full_rebuild(
    warehouse, awkward_dir, tmp_path
):
    page_tables = {
        name: rows
        for name, rows in generate_edge_case_tables(seed=1).items()
        if "pages" in name
    }
    initial_dir = write_tables(
        tmp_path / "first", **{name: rows[::2] for name, rows in page_tables.items()}
    )
    run_daily_reports(IncrementalPageIngestor(warehouse, initial_dir), *MORNING_ARGS)
    for rows in page_tables.values():
        rows[::2] = [row | {"body": "spoiled since it was parsed"} for row in rows[::2]]
    ingestor = IncrementalPageIngestor(
        warehouse, write_tables(tmp_path / "second", **page_tables)
    )
    manifest_df = run_daily_reports(ingestor, *MORNING_ARGS)
    assert_matches_sql(
        manifest_df, load_sql_definition("daily_reports_run"), awkward_dir
    )
    assert ingestor.judged(ISSUE_PAGES).count() == len(page_tables["issue_pages"])


def test_backfill_skips_complete_days_and_reprocesses_partial_days(
    spark, warehouse, awkward_dir
):
    input_dfs = map(
        partial(read_input, spark, awkward_dir),
        ["tickets", "contact_metrics", "queues"],
    )
    first_range = DayRange(date(2023, 8, 29), date(2023, 9, 1))
    second_range = DayRange(first_range.end, date(2023, 9, 3))
    run_backfill = partial(
        backfill,
        warehouse,
        *input_dfs,
        DayRange(first_range.start, second_range.end),
        days_per_step=3,
    )

    assert run_backfill(max_steps=1) == [first_range]
    committed_files = list_data_files(
        reports.get_report_table(warehouse, reports.VOLUME)
    )
    with stopped_while_writing(reports.DETAILS):
        run_backfill()
    assert run_backfill() == [second_range]
    assert run_backfill() == []

    assert (
        list_data_files(
            reports.get_report_table(warehouse, reports.VOLUME), first_range
        )
        == committed_files
    )
    expected_sql = f"""SELECT * FROM ({load_sql_definition("report_backfill_restart")})
                     WHERE report_day BETWEEN '{first_range.start}' AND '{second_range.last}'"""
    assert_matches_sql(count_published_rows(warehouse), expected_sql, awkward_dir)


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, warehouse
):
    def make_update(update_id, key, created, received, status="Open"):
        timestamps = {"created": created, "updated": received, "received_at": received}
        return make_ticket(
            key, update_id=update_id, status_snapshot=status, **timestamps
        )

    initial_updates = [
        make_update(1, "quiet", "2023-08-21", "2023-08-25"),
        make_update(2, "solved", "2023-08-22", "2023-08-25"),
        make_update(3, "moved", "2023-08-23", "2023-08-25"),
        make_update(4, "bystander", "2023-08-23", "2023-08-25"),
    ]
    new_updates = [
        make_update(5, "solved", "2023-08-22", "2023-08-26", "Resolved"),
        make_update(6, "moved", "2023-08-24", "2023-08-26"),
    ]
    revisions.publish_open_tickets(
        warehouse, make_dataframe(spark, "ticket_updates", initial_updates)
    )
    unaffected_files = list_data_files(
        revisions.get_open_tickets_table(warehouse), ["2023-08-21"]
    )
    updates_df = make_dataframe(spark, "ticket_updates", initial_updates + new_updates)
    open_tickets_df = revisions.refresh_open_tickets(
        warehouse, updates_df, since=parse_local_time("2023-08-26")
    )

    expected = [("quiet", 1), ("bystander", 2), ("moved", 2)]
    assert_same_rows(open_tickets_df.select("ticket_key", "run_no"), expected)
    table = revisions.get_open_tickets_table(warehouse)
    assert table.partitions == ["2023-08-21", "2023-08-23", "2023-08-24"]
    assert list_data_files(table, ["2023-08-21"]) == unaffected_files


@pytest.mark.parametrize(
    "merge, name",
    [
        (loads.refresh_queues, "queues"),
        (loads.refresh_agents, "agents"),
        (loads.upsert_tickets, "tickets"),
        (loads.upsert_metrics, "contact_metrics"),
    ],
)
def test_merge_is_idempotent(spark, warehouse, awkward_dir, merge, name):
    existing_df = read_input(spark, awkward_dir, name)
    ingestor = PageIngestor(warehouse, awkward_dir)
    first_result = collect_rows(
        merge(ingestor, existing_df).select(*existing_df.columns)
    )
    written_rows = collect_rows(warehouse.table(name).read())
    assert_same_rows(merge(ingestor).select(*existing_df.columns), first_result)
    assert_same_rows(warehouse.table(name).read(), written_rows)


def test_ticket_upsert_recovers_from_failure_and_preserves_other_partitions(
    warehouse, tmp_path
):
    def make_ingestor(dir_name, updated, *keys):
        pages = [
            make_page(1, {"issues": [make_issue(key, updated=updated) for key in keys]})
        ]
        return PageIngestor(
            warehouse, write_tables(tmp_path / dir_name, issue_pages=pages)
        )

    loads.upsert_tickets(
        make_ingestor("monday", "2023-08-21T09:00Z", "HD-1", "HD-2000001")
    )
    initial_rows = collect_rows(warehouse.table("tickets").read())
    unaffected_files = list_data_files(warehouse.table("tickets"), [0])
    ingestor = make_ingestor("tuesday", "2023-08-22T09:00Z", "HD-2000001", None)
    with stopped_while_writing("tickets"):
        loads.upsert_tickets(ingestor)
    assert_same_rows(warehouse.table("tickets").read(), initial_rows)

    outcomes_df = loads.upsert_tickets(ingestor).select("ticket_key", "outcome")
    assert_same_rows(outcomes_df, [("HD-1", "untouched"), ("HD-2000001", "replaced")])
    assert list_data_files(warehouse.table("tickets"), [0]) == unaffected_files
    quarantined_df = warehouse.table("quarantine/issues").read()
    assert collect_rows(quarantined_df.select("page_id", "entry_no", "reason")) == [
        (1, 2, "no_key")
    ]


def test_metrics_upsert_skips_partitions_without_new_data(spark, warehouse, tmp_path):
    existing_rows = [
        ("q1", None, 1.0, parse_local_time(f"2023-08-{day} 09:00"))
        for day in (30, 31, 31)
    ]
    pages = [
        make_page(
            1, {"MetricResults": [{"Dimensions": {"QUEUE": "q1"}, "Collections": []}]}
        )
    ]
    ingestor = PageIngestor(warehouse, write_tables(tmp_path, metric_pages=pages))
    merged_df = loads.upsert_metrics(
        ingestor, make_dataframe(spark, "contact_metrics", existing_rows)
    )

    expected = [(1.0, "untouched"), (None, "replaced")]
    assert_same_rows(merged_df.select("contacts_queued", "outcome"), expected)
    assert warehouse.table("contact_metrics").last_written == ["2023-08-31"]


def test_contacts_are_deduplicated_across_batches_failures_and_reruns(spark, warehouse):
    monday = parse_local_time("2023-08-21 09:00")
    friday = parse_local_time("2023-08-25 09:00")
    on_time = (1, "q1", None, monday, monday)
    no_queue = (2, None, "a1", monday, monday)
    late = (3, "unknown", "a1", monday, friday)
    no_timestamp = (4, "q1", "a1", None, friday)
    first_batch_df = make_dataframe(spark, "contacts", [on_time, on_time, no_queue])
    second_batch_df = make_dataframe(
        spark, "contacts", [on_time, no_queue, late, no_timestamp]
    )

    loads.load_contacts(warehouse, first_batch_df, "first")
    with stopped_while_writing("quarantine/contacts"):
        loads.load_contacts(warehouse, second_batch_df, "second")
    loads.load_contacts(warehouse, first_batch_df, "first")
    loads.load_contacts(warehouse, second_batch_df, "second")

    counts_df = loads.count_stored_contacts(warehouse)
    assert_same_rows(counts_df, [(date(2023, 8, 21), 2, 1, 1), (None, 0, 1, 0)])
    reasons_df = (
        warehouse.table("quarantine/contacts").read().select("contact_id", "reason")
    )
    assert_same_rows(reasons_df, [(2, "no_queue_id"), (4, "no_queued_at")])


def test_updates_without_timestamp_are_excluded_from_history(spark, warehouse):
    no_timestamp = make_ticket("T", update_id=2)
    updates = [
        make_ticket("T", update_id=1, updated="2023-08-21"),
        no_timestamp,
        no_timestamp,
    ]
    history_df = loads.build_ticket_history(
        warehouse, make_dataframe(spark, "ticket_updates", updates)
    )
    assert collect_rows(history_df.select("period_no", "valid_to", "versions")) == [
        (1, None, 1)
    ]
    quarantined_df = warehouse.table("quarantine/ticket_updates").read()
    assert collect_rows(quarantined_df.select("update_id", "reason")) == [
        (2, "no_updated")
    ]
