"""Tests for validating and flattening raw API responses. All payloads are synthetic."""

from __future__ import annotations

import json

import pytest

from tallydesk.operators.page_audits import field_types
from tallydesk.sources import pages
from tests.compare import assert_same_rows, collect_rows
from tests.rows import parse_local_time, make_dataframe, make_issue, make_page


def judged(spark, source, raw_pages):
    return pages.judge_pages(make_dataframe(spark, source.name, raw_pages), source)


def test_first_matching_validation_rule_sets_verdict(spark):
    expected_verdicts = {
        None: "no_body",
        "": "no_body",
        " ": "malformed",
        "<html></html>": "malformed",
        "null": "malformed",
        '[{"issues": []}]': "malformed",
        '{"issues": [{"key": "A"}, {"key"': "malformed",
        '{"issues": []} trailing': "malformed",
        '{"issues": []}]': "malformed",
        '{"issues": []},{"issues": []}': "malformed",
        '{"issues": [{}]},"end of the landed body"] junk': "malformed",
        "{'issues': []}": "malformed",
        '{"issues": [], "total": NaN}': "malformed",
        '{"issues": [{},]}': "malformed",
        '{"errorMessages": ["refused"]}': "no_list",
        '{"Issues": []}': "no_list",
        '{"issues": null}': "no_list",
        '{"issues": {"key": "A"}}': "no_list",
        '{"issues": "[]"}': "no_list",
        '\n{"issues": []} ': "empty",
        '{"issues": [null, 7]}': "ok",
        '{"issues": [{}], "total": 1, "total": 1}': "ok",
    }
    raw_pages = [
        make_page(page_id, body) for page_id, body in enumerate(expected_verdicts)
    ]
    raw_pages.append(make_page(99, {"issues": [{}]}, http_status=429))
    validated_df = (
        judged(spark, pages.ISSUE_PAGES, raw_pages)
        .orderBy("page_id")
        .select("body", "verdict")
    )
    assert collect_rows(validated_df) == [
        *expected_verdicts.items(),
        ('{"issues": [{}]}', "http_error"),
    ]


def test_invalid_fields_become_null_without_dropping_issue_or_page(spark):
    issues = [
        make_issue("missing"),
        make_issue("null", customfield_10002=None, assignee=None, status=None),
        make_issue("empty", customfield_10002=[], assignee={}, status={"name": "Open"}),
        make_issue(
            "retyped",
            customfield_10002={"name": "X"},
            assignee="Ana",
            status={"name": "Open"},
        ),
        make_issue(
            "two",
            customfield_10002=[{"name": 'é"\n'}, {"name": "Y"}],
            summary="x" * 300_000,
        ),
    ]
    issues_df = pages.issues_from_pages(
        judged(spark, pages.ISSUE_PAGES, [make_page(1, {"issues": issues})])
    )
    assert_same_rows(
        issues_df.select(
            "entry_no", "ticket_key", "organization", "assignee", "status_snapshot"
        ),
        [
            (1, "missing", None, None, None),
            (2, "null", None, None, None),
            (3, "empty", None, None, "Open"),
            (4, "retyped", None, None, "Open"),
            (5, "two", 'é"\n', None, None),
        ],
    )


def test_incompatible_values_are_not_coerced_to_schema_type(spark):
    issues = [
        make_issue("A", assignee={"displayName": name})
        for name in ({"a": 1}, [], '{"a":1}')
    ]
    validated_df = judged(
        spark, pages.ISSUE_PAGES, [make_page(1, {"issues": issues, "total": 2.9})]
    )
    assert collect_rows(validated_df.select("total")) == [(None,)]
    assignees_df = (
        pages.issues_from_pages(validated_df).orderBy("entry_no").select("assignee")
    )
    assert collect_rows(assignees_df) == [(None,), (None,), ('{"a":1}',)]


@pytest.mark.parametrize("excess", ["string", "number"])
def test_parses_valid_page_exceeding_fast_parser_limits(spark, excess):
    oversized_values = {"string": json.dumps("x" * 21_000_000), "number": "1" * 2000}
    issues = [
        make_issue("A", description="@"),
        7,
        make_issue("B", assignee="Ana", status={"name": "Open"}),
    ]
    body = json.dumps({"issues": issues, "total": 3}).replace(
        '"@"', oversized_values[excess]
    )
    validated_df = judged(
        spark, pages.ISSUE_PAGES, [make_page(1, body), make_page(2, body[:-1])]
    )
    assert_same_rows(
        validated_df.select("verdict", "total"), [("ok", 3), ("malformed", None)]
    )
    issues_df = pages.issues_from_pages(validated_df).select(
        "entry_no", "ticket_key", "status_snapshot"
    )
    assert_same_rows(issues_df, [(1, "A", None), (2, None, None), (3, "B", "Open")])


EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "true",
        "3",
        "-0",
        "1.50",
        "1e3",
        "12345678901234567890.123",
        "[]",
        "{}",
        '""',
    ),
    *(
        '"3"',
        '"1.50"',
        '":x"',
        '"7:"',
        r'"\u007b\"a\": 1}\\"',
        '"[]"',
        '"null"',
        '{"name": 1.50}',
    ),
    *(
        '[[{"name": "x"}], {"name": "y"}]',
        '[7, {"Value": 2}]',
        '[{"name": {}, "Value": "3"}]',
    ),
]
# Each @ is a placeholder at a position where the schema expects a value.
BODY_TEMPLATES = {
    pages.ISSUE_PAGES: [
        '"issues": @, "total": @, "NextToken": @',
        '"error": {"issues": [@]}',
        '"issues": [@, {"key": @, "fields": @}, {"key": "last"}]',
        '"issues": [{"fields": {"assignee": {"displayName": @}, "components": @, "status": @}}]',
    ],
    pages.METRIC_PAGES: [
        '"MetricResults": [{"Dimensions": {"QUEUE": @}, "Collections": [{"Value": @}]}]',
        '"MetricResults": [{"Collections": @, "Dimensions": {"AGENT": "a1"}}]',
    ],
}


@pytest.mark.parametrize("source", BODY_TEMPLATES, ids=lambda source: source.name)
def test_fallback_parser_matches_fast_parser(spark, source):
    fragments = [
        template.replace("@", value)
        for template in BODY_TEMPLATES[source]
        for value in EDGE_CASE_JSON_VALUES
    ]
    prefixes = [
        "",
        '"a": 1, "a": 2,',
        f'"a": {"1" * 2000},',
        f'"a": {"[" * 2000}{"]" * 2000},',
    ]
    bodies = [
        f"{{{prefix} {fragment}}}" for prefix in prefixes for fragment in fragments
    ]
    validated_df = judged(
        spark, source, [make_page(*page_args) for page_args in enumerate(bodies)]
    )
    flatten = (
        pages.issues_from_pages
        if source == pages.ISSUE_PAGES
        else pages.results_from_pages
    )
    for df in validated_df.select("page_id", "verdict", "next_token", "total"), flatten(
        validated_df
    ):
        rows_by_prefix = [[] for _ in prefixes]
        for page_id, *values in collect_rows(df.drop("fetched_at")):
            rows_by_prefix[page_id // len(fragments)].append(
                (page_id % len(fragments), *values)
            )
        for fallback_rows in rows_by_prefix[1:]:
            assert_same_rows(fallback_rows, rows_by_prefix[0])


def test_padding_does_not_change_verdict_or_values(spark):
    result = {
        "Dimensions": {"QUEUE": {"a": 1}, "AGENT": 7},
        "Collections": [{"Value": "3"}],
    }
    responses = [{"MetricResults": [result]}, {"error": {"MetricResults": []}}]
    responses += [response | {"padding": "x" * 21_000_000} for response in responses]
    validated_df = judged(
        spark,
        pages.METRIC_PAGES,
        [make_page(*page_args) for page_args in enumerate(responses)],
    )
    expected_entry = {
        "Dimensions": {"QUEUE": None, "AGENT": "7"},
        "Collections": [{"Value": 3.0}],
    }
    assert_same_rows(
        validated_df.select("verdict", "entries"),
        [("ok", [expected_entry]), ("no_list", None)] * 2,
    )


def test_handles_deep_nesting_nested_lists_and_duplicate_keys(spark):
    deep_body = json.dumps(
        {
            "issues": [
                make_issue("A]", tree="@", status={"name": "Open"}),
                make_issue("B"),
            ]
        }
    )
    deep_body = deep_body.replace('"@"', '[{"]": ' * 1000 + "1" + "}]" * 1000)
    nested_list_body = '{"a": 1, "a": 2, "error": {"issues": []}}'
    duplicate_keys_body = (
        '{"issues": [{"key": "first"}], "issues": [{"key": "early", "key": "C"}]}'
    )
    raw_pages = [
        make_page(1, deep_body),
        make_page(2, nested_list_body),
        make_page(3, nested_list_body, http_status=500),
        make_page(4, duplicate_keys_body),
    ]
    validated_df = judged(spark, pages.ISSUE_PAGES, raw_pages)
    expected_verdicts = enumerate(["ok", "no_list", "http_error", "ok"], start=1)
    assert_same_rows(validated_df.select("page_id", "verdict"), expected_verdicts)
    issues_df = pages.issues_from_pages(validated_df).select(
        "ticket_key", "status_snapshot"
    )
    assert_same_rows(issues_df, [("A]", "Open"), ("B", None), ("C", None)])


def test_field_types_do_not_depend_on_the_parser(spark):
    fields = {
        "string": "{}",
        "number": 1,
        "boolean": True,
        "null": None,
        "object": {},
        "array": [],
    }
    body = json.dumps({"issues": [{"fields": fields}]})
    raw_df = make_dataframe(
        spark,
        "issue_pages",
        [make_page(1, body), make_page(2, '{"a": 1, "a": 2, ' + body[1:])],
    )
    types_df = field_types(raw_df).select("field_name", "json_type", "occurrences")
    assert_same_rows(types_df, [(name, name, 2) for name in fields])


def test_validation_does_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    judged(session, pages.ISSUE_PAGES, [make_page(1, "{}")]).collect()
    assert session.conf.getAll == original_conf


def test_deduplication_keeps_latest_by_fetch_time_then_page_then_position(spark):
    def make_issues_response(*pairs):
        return {
            "issues": [
                make_issue(key, status={"name": status}) for key, status in pairs
            ]
        }

    raw_pages = [
        make_page(
            1, make_issues_response(("A", "fetched last")), fetched="2023-09-02 07:00"
        ),
        make_page(
            2,
            make_issues_response(
                ("A", "landed late"), ("B", "lower page"), (None, "no key")
            ),
        ),
        make_page(3, make_issues_response(("B", "first entry"), ("B", "second entry"))),
    ]
    tickets_df = pages.tickets_from_pages(judged(spark, pages.ISSUE_PAGES, raw_pages))
    expected = [("A", "fetched last"), ("B", "second entry")]
    assert_same_rows(tickets_df.select("ticket_key", "status_snapshot"), expected)


def test_drops_queue_whose_latest_type_is_not_standard(spark):
    def make_queues_response(*queues):
        return {
            "QueueSummaryList": [
                dict(zip(("Id", "Name", "QueueType"), q)) for q in queues
            ]
        }

    raw_pages = [
        make_page(
            1,
            make_queues_response(
                ("q1", "Old", "STANDARD"), ("q2", "Sales", "STANDARD")
            ),
        ),
        make_page(
            2, make_queues_response(("q1", None, "STANDARD"), ("q2", "Sales", "AGENT"))
        ),
        make_page(3, make_queues_response((None, "No id", "STANDARD"))),
    ]
    queues_df = pages.queues_from_pages(judged(spark, pages.QUEUE_PAGES, raw_pages))
    assert collect_rows(queues_df) == [("q1", None)]


def test_restated_metric_replaces_previous_value_with_null_agent(spark):
    def make_metrics_response(*values):
        collections = [{"Value": value} for value in values]
        return {
            "MetricResults": [
                {"Dimensions": {"QUEUE": "q1"}, "Collections": collections}
            ]
        }

    raw_pages = [
        make_page(1, make_metrics_response(3)),
        make_page(2, make_metrics_response(120.5, 9)),
    ]
    metrics_df = pages.metrics_from_pages(judged(spark, pages.METRIC_PAGES, raw_pages))
    assert_same_rows(
        metrics_df, [(parse_local_time("2023-08-31 09:00"), "q1", None, 120.5)]
    )
