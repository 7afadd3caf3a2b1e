"""Name normalization, reconciliation, archiving and erasure tests with hand-computed results and fictitious names."""

from __future__ import annotations

import json
import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallydesk.cli import main
from tallydesk.functions.text import remove_json_entries
from tallydesk.jobs import upkeep
from tallydesk.jobs.archive import archive_pages
from tallydesk.jobs.erasure import SOURCES, erase_customers
from tallydesk.operators.names import name_spellings, find_split_scorecard_rows
from tallydesk.plans.definitions import load_sql_definition
from tallydesk.plans.reports import daily_reports_run
from tallydesk.sources.inputs import read_input
from tallydesk.sources.pages import PAGE_SOURCES
from tallydesk.sources.tables import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, sql_rows
from tests.rows import (
    parse_local_time,
    make_dataframe,
    make_issue,
    make_page,
    make_ticket,
    write_tables,
)
from tests.stops import stopped_while_writing

EDGE_CASE_TEXT = st.text('[]{},:"\\é', max_size=4) | st.just("issues")
JSON_VALUES = st.recursive(
    st.none() | st.integers() | EDGE_CASE_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(EDGE_CASE_TEXT, children, max_size=3),
    max_leaves=8,
)


def test_spellings_merge_only_on_case_unicode_form_and_whitespace(spark, warehouse):
    composed, decomposed = "Zoë Park", "Zoë Park"
    assignees = [composed, composed, decomposed, " ZOË\t\nPARK ", "Zoe Park", None]
    organizations = ["zoë park", "", " \r", "b c", "b c", "B c"]
    rows = [
        make_ticket(
            f"HD-{n}", assignee=assignee, organization=organization, channel=" Email"
        )
        for n, (assignee, organization) in enumerate(
            zip(assignees, organizations, strict=True)
        )
    ]
    assert_same_rows(
        upkeep.merge_name_spellings(warehouse, make_dataframe(spark, "tickets", rows)),
        [
            ("assignee", composed, composed, 2, 3, 4),
            ("assignee", decomposed, composed, 1, 3, 4),
            ("assignee", assignees[3], composed, 1, 3, 4),
            ("assignee", "Zoe Park", "Zoe Park", 1, 1, 1),
            ("organization", "zoë park", "zoë park", 1, 1, 1),
            ("organization", "", "", 1, 2, 2),
            ("organization", " \r", "", 1, 2, 2),
            ("organization", "b c", "b c", 1, 1, 1),
            ("organization", "b c", "B c", 1, 2, 2),
            ("organization", "B c", "B c", 1, 2, 2),
        ],
    )
    rows[2] |= {"assignee": composed, "organization": ""}
    rows[3]["assignee"], rows[4]["organization"] = composed, "B c"
    cleaned_df = read_input(spark, f"{warehouse.path}/cleaned", "tickets")
    assert_same_rows(cleaned_df, collect_rows(make_dataframe(spark, "tickets", rows)))
    assert name_spellings(cleaned_df).filter("spelling <> canonical").isEmpty()


def test_phone_reconciliation_assigns_first_matching_status(spark, warehouse):
    last_hour = parse_local_time("2023-08-31 23:00")
    midnight = parse_local_time("2023-09-01 00:00")
    contact_rows = [
        (1, "q1", None, last_hour),
        (2, "q1", None, parse_local_time("2023-08-31 23:59")),
        (3, "q1", "a", last_hour),
    ]
    contact_rows += [contact_rows[0], (4, None, "a", midnight), (5, "q1", "a", None)]
    metric_rows = [("q1", None, 1.0, last_hour)] * 2 + [
        ("q1", None, 1e-7, parse_local_time("2023-08-31 23:30"))
    ]
    metric_rows += [
        ("q1", "a", math.nan, last_hour),
        ("q1", "b", 1.5, last_hour),
        ("q2", "a", None, midnight),
    ]
    daily_df = upkeep.reconcile_phone_sources(
        warehouse,
        make_dataframe(spark, "contacts", contact_rows),
        make_dataframe(spark, "contact_metrics", metric_rows),
        make_dataframe(spark, "queues", [("q1", "Billing")]),
    )
    assert_same_rows(
        daily_df,
        [
            (date(2023, 8, 31), "q1", "Billing", 3, 3.5000001, 2.5000001, 0, 1, 1, 1),
            (date(2023, 9, 1), None, None, 1, 0.0, 1.0, 1, 0, 0, 0),
            (date(2023, 9, 1), "q2", None, 0, 0.0, 0.0, 0, 1, 0, 0),
        ],
    )
    assert_same_rows(
        warehouse.table("phone_disagreements").read().drop("report_day"),
        [
            (last_hour, "q1", "a", 1, 0.0, "differing"),
            (last_hour, "q1", "b", 0, 1.5, "only_reported"),
            (midnight, None, "a", 1, 0.0, "only_counted"),
            (midnight, "q2", "a", 0, 0.0, "only_reported"),
        ],
    )


def test_archiving_recovers_from_failure_and_preserves_reports(
    spark, warehouse, awkward_dir, tmp_path
):
    with stopped_while_writing("warehouse/issue_pages"):
        archive_pages(warehouse, awkward_dir)
    summary_df = archive_pages(warehouse, awkward_dir)
    assert_matches_sql(
        summary_df, load_sql_definition("landed_pages_archive"), awkward_dir
    )

    retained = {}
    for name in (source.name for source in PAGE_SOURCES):
        raw_pages = pq.read_table(f"{awkward_dir}/{name}.parquet")
        retained[name], archived = (
            pq.read_table(
                f"{warehouse.path}/{folder}", columns=raw_pages.column_names
            ).to_pylist()
            for folder in (name, f"archive/{name}")
        )
        assert sorted(map(repr, retained[name] + archived)) == sorted(
            map(repr, raw_pages.to_pylist())
        )
    retained_dir = write_tables(tmp_path / "kept", **retained)
    for report in ("contacts_by_queue", "unresolved_details", "hourly_channel_volume"):
        assert_same_rows(sql_rows(retained_dir, report), sql_rows(awkward_dir, report))
    daily_df = daily_reports_run(spark, warehouse.path)
    assert_matches_sql(daily_df, load_sql_definition("daily_reports_run"), awkward_dir)
    in_place_summary_df = archive_pages(warehouse, warehouse.path)
    assert_matches_sql(
        in_place_summary_df, load_sql_definition("landed_pages_archive"), awkward_dir
    )


@given(
    st.lists(JSON_VALUES, min_size=1, max_size=4),
    JSON_VALUES,
    st.sets(st.integers(1, 4)),
)
def test_remove_json_entries_preserves_other_content(entries, other_value, positions):
    body = {
        "before": other_value,
        "issues": entries,
        "after": {"issues": [other_value]},
    }
    remaining = [
        entry
        for position, entry in enumerate(entries, start=1)
        if position not in positions
    ]
    filtered_json = remove_json_entries(json.dumps(body, indent=1), "issues", positions)
    assert json.loads(filtered_json) == body | {"issues": remaining}


def test_erasure_cascades_by_ticket_key_across_sources_and_recovers_from_failure(
    spark, warehouse, tmp_path, capsys
):
    def make_org_issue(key, *org_names):
        return make_issue(
            key,
            customfield_10002=[{"name": name} for name in org_names],
            summary=f"on {key}",
        )

    def make_body(*issues):
        return f'{{"total": 9, "issues": {json.dumps(issues)}, "cost": 1.10}}'

    erased_customer = "Café Gone"
    retained_issues = [make_org_issue("C", "Cafe Gone"), make_org_issue(None), None]
    data_dir = write_tables(
        tmp_path / "data",
        tickets=[
            make_ticket("A", organization=" CAFÉ GONE "),
            make_ticket("B"),
            make_ticket("a"),
        ],
        ticket_updates=[make_ticket("A", update_id=1)] * 2
        + [make_ticket("C", update_id=2)],
        issue_pages=[
            make_page(
                1,
                make_body(
                    retained_issues[0],
                    make_org_issue("B", "Other", erased_customer),
                    make_org_issue(None, erased_customer),
                    *retained_issues[1:],
                ),
            ),
            make_page(2, make_body(make_org_issue("A"))),
            make_page(3, make_body(make_org_issue("C", erased_customer))[:-1]),
            make_page(
                4, make_body(make_org_issue("C", erased_customer)), http_status=500
            ),
            make_page(5, make_body()),
        ],
    )
    with stopped_while_writing("issue_pages"):
        erase_customers(warehouse, data_dir, [erased_customer])
    assert_same_rows(
        erase_customers(warehouse, data_dir, [erased_customer]),
        [
            ("tickets", "A", 1, 1, 0),
            ("tickets", "B", 1, 0, 0),
            ("tickets", "a", 1, 0, 1),
            ("ticket_updates", "A", 2, 0, 0),
            ("ticket_updates", "C", 1, 0, 1),
            ("issue_pages", "A", 1, 0, 0),
            ("issue_pages", "B", 1, 1, 0),
            ("issue_pages", "C", 1, 0, 1),
            ("issue_pages", None, 3, 1, 2),
        ],
    )
    bodies_df = read_input(spark, warehouse.path, "issue_pages").select(
        "page_id", "body"
    )
    assert_same_rows(
        bodies_df,
        enumerate(
            [make_body(*retained_issues), make_body(), None, None, make_body()], start=1
        ),
    )
    files = Path(warehouse.path).rglob("*.parquet")
    stored_text = repr([pq.read_table(file).to_pylist() for file in files])
    assert not any(
        erased_text in stored_text
        for erased_text in (erased_customer, "GONE", "on A", "on B")
    )

    rerun_warehouse = Warehouse(spark, str(tmp_path / "again"))
    erase_customers(rerun_warehouse, warehouse.path, [erased_customer])
    for name in SOURCES:
        assert_same_rows(
            rerun_warehouse.table(name).read(),
            collect_rows(warehouse.table(name).read()),
        )
    assert (
        main(
            [
                "erase",
                "--data",
                data_dir,
                "--out",
                rerun_warehouse.path,
                "--customers",
                "Other",
            ]
        )
        == 1
    )
    assert "new folder" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command, table",
    [
        ("merge-names", "name_spellings"),
        ("reconcile", "phone_agreement"),
        ("service-clocks --as-of 2023-11-13", "service_clocks"),
        ("forecast --cut 2023-10-23 --days 7", "backlog_forecast"),
        ("dispatch", "dispatch_plan"),
        ("archive", "archive/issue_pages"),
        ("erase --customers Nobody", "ticket_updates"),
    ],
)
def test_commands_publish_an_empty_table_for_empty_input(
    warehouse, empty_dir, command, table
):
    assert main([*command.split(), "--data", empty_dir, "--out", warehouse.path]) == 0
    assert warehouse.table(table).read().isEmpty()


def test_split_scorecard_rows_include_band_of_canonical_assignee(spark):
    resolved_fields = {"status_snapshot": "Resolved"}
    rows = [make_ticket("", assignee="Ana", **resolved_fields)] * 3 + [
        make_ticket("", assignee="ANA")
    ]
    rows += [
        make_ticket("", assignee="ANA", channel="Email"),
        make_ticket("", assignee="Bo"),
        make_ticket(""),
    ]
    spelling_rows = [("assignee", "ANA", "Ana"), ("organization", "Bo", "Ana")]
    spellings_df = make_dataframe(
        spark, "kind string, spelling string, canonical string", spelling_rows
    )
    assert_same_rows(
        find_split_scorecard_rows(
            make_dataframe(spark, "tickets", rows), spellings_df, by=["channel"]
        ),
        [
            (None, "Ana", "Ana", 3, 100.0, "green", 4, 75.0, "amber"),
            (None, "Ana", "ANA", 1, 0.0, "red", 4, 75.0, "amber"),
        ],
    )
