"""Tests for the CLI, run in-process with the test Spark session."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from tallydesk.cli import STREAMING_JOBS, LOAD_JOBS, MODELS, Run, build_parser, main
from tallydesk.plans import catalog
from tallydesk.plans.definitions import load_sql_definition
from tallydesk.sources.inputs import append_input, read_input
from tallydesk.sources.schemas import SCHEMAS, TICKET_COLUMNS
from tests.compare import assert_matches_sql, sql_rows
from tests.rows import make_issue, make_page, make_ticket, write_tables

MORNING_ARGS = "--run-date 2023-09-02 --ledger-start 2023-08-30 --ledger-end 2023-09-04 --opening 7"


@pytest.fixture
def folders(warehouse, awkward_dir):
    return ["--data", awkward_dir, "--out", warehouse.path]


def test_daily_applies_options_and_exports_details(warehouse, tmp_path, capsys):
    issues = [make_issue("HD-1", created="2023-08-31T20:00Z", project={"id": "7"})]
    empty_tables = {"queue_pages": [], "agent_pages": [], "metric_pages": []}
    data_dir = write_tables(
        tmp_path, issue_pages=[make_page(1, {"issues": issues})], **empty_tables
    )
    options = [
        *MORNING_ARGS.split(),
        "--zone",
        "Asia/Tokyo",
        "--project",
        "7",
        "--strict",
    ]
    assert main(["daily", "--data", data_dir, "--out", warehouse.path, *options]) == 0
    assert "|backlog_ledger|4|8|" in capsys.readouterr().out.replace(" ", "")

    (export_path,) = Path(warehouse.path).glob(
        "reports/unresolved_details/report_day=2023-09-01/*.csv"
    )
    records = csv.DictReader(export_path.read_text().splitlines())
    assert [record["ticket_key"] for record in records] == ["HD-1"]


def test_strict_mode_failure_reports_quarantine_table(folders, capsys):
    assert main(["load", "issues", *folders, "--strict"]) == 1
    assert "quarantine/issue_pages" in capsys.readouterr().err


def test_reports_missing_required_option(folders, capsys):
    assert main(["load", "contacts", *folders]) == 1
    assert "--batch" in capsys.readouterr().err


def test_rejects_missing_table_and_unknown_time_zone(warehouse, folders, capsys):
    assert main(["superseded", f"{warehouse.path}/absent"]) == 1
    assert "nothing has been published" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["load", "issues", *folders, "--zone", "Eastern"])


def test_reports_missing_input_file(spark, tmp_path, capsys):
    assert main(["query", "ticket_ttr", "--data", str(tmp_path)]) == 1
    assert "tickets.parquet" in capsys.readouterr().err


@pytest.mark.parametrize("table", LOAD_JOBS)
def test_every_load_publishes_its_table(warehouse, folders, table):
    assert main(["load", table, *folders, "--batch", "first"]) == 0
    row_count = warehouse.table(table).read().count()
    assert row_count > 0
    if table in SCHEMAS:
        assert read_input(warehouse.spark, warehouse.path, table).count() == row_count


@pytest.mark.parametrize(
    "table, query",
    [
        ("queues", "queue_dimension_refresh"),
        ("agents", "agent_dimension_refresh"),
        ("tickets", "ticket_pages_upsert"),
        ("contact_metrics", "contact_metrics_upsert"),
    ],
)
def test_initial_load_merges_into_existing_rows(
    warehouse, awkward_dir, folders, table, query
):
    assert main(["load", table, *folders]) == 0
    assert not {"outcome", "old_name"} & set(warehouse.table(table).read().columns)
    merged_df = read_input(warehouse.spark, warehouse.path, table)
    expected_sql = (
        f"SELECT {', '.join(merged_df.columns)} FROM ({load_sql_definition(query)})"
    )
    assert_matches_sql(merged_df, expected_sql, awkward_dir)


@pytest.mark.parametrize("model", MODELS)
def test_saved_model_scores_new_tickets(warehouse, awkward_dir, tmp_path, model):
    model_args = [model, "--model-dir", str(tmp_path / "model")]
    assert main(["train", *model_args, "--data", awkward_dir]) == 0
    scoring_dir = write_tables(
        tmp_path / "new", tickets=[make_ticket("HD-1", channel="Email")]
    )
    assert (
        main(["score", *model_args, "--data", scoring_dir, "--out", warehouse.path])
        == 0
    )
    (scored_row,) = warehouse.table(model).read().collect()
    assert scored_row.ticket_key == "HD-1" and scored_row[len(TICKET_COLUMNS)] >= 0


def test_backfill_reports_its_steps(folders, capsys):
    date_args = ["--first-day", "2023-08-30", "--last-day", "2023-09-02"]
    main(["backfill", *folders, *date_args, "--days-per-step", "2", "--max-steps", "1"])
    assert capsys.readouterr().out == "published 2023-08-30 through 2023-08-31\n"


def test_streaming_job_processes_one_json_file_per_batch(
    spark, warehouse, awkward_dir, folders
):
    source_dir = f"{warehouse.path}-inbox"
    updates_df = read_input(spark, awkward_dir, "ticket_updates")
    append_input(updates_df.repartition(2), source_dir, "ticket_updates", "json")
    options = [
        "--inbox",
        source_dir,
        "--format",
        "json",
        "--files-per-batch",
        "1",
        "--compact",
    ]
    main(["live", "unresolved_by_channel", *folders, *options])

    assert warehouse.table("current_tickets").notes["batch_id"] == 1
    result_df = warehouse.table("unresolved_board").read()
    assert_matches_sql(
        result_df, load_sql_definition("stream_unresolved_by_channel"), awkward_dir
    )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_every_streaming_job_can_be_instantiated(folders, empty_dir, tmp_path, job):
    date_args = ["--first-day", "2023-08-30", "--last-day", "2023-09-02"]
    model_args = ["--model-dir", str(tmp_path / "models")]
    if job == "intake_triage":
        assert main(["train", "triage", *model_args, "--data", empty_dir]) == 0
    args = build_parser().parse_args(
        ["live", job, *folders, "--inbox", "unused", *date_args, *model_args]
    )
    assert STREAMING_JOBS[job](Run(args)).feeds


def test_query_result_is_published_and_shown(warehouse, awkward_dir, folders, capsys):
    main(["query", "transfer_lag", *folders, "--out-format", "csv"])
    output_table = warehouse.table("transfer_lag")
    assert output_table.read().count() == len(sql_rows(awkward_dir, "transfer_lag"))
    main(["show", output_table.path])
    assert "avg_lag_days" in capsys.readouterr().out


def test_list_prints_every_query_with_its_docstring(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: query.__doc__ for name, query in catalog().items()}
