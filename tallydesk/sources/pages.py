"""Parse raw API responses into typed rows.

``judge_pages`` parses each response once and records its validation status in ``verdict``. The
``*_from_pages`` functions consume its output. Unusable pages produce no rows, even if the body was
truncated after some complete entries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydesk.config import STANDARD_QUEUE_TYPE
from tallydesk.functions.parsing import parse_instant
from tallydesk.operators.picking import latest_per_key
from tallydesk.sources.json_bodies import with_parsed_reply
from tallydesk.sources.schemas import METRIC_KEY, TICKET_COLUMNS

# Issue fields used by the reports. The tracker's three custom fields hold the customer
# organizations (10002), the intake channel (10035) and the first-level transfer date (10300).
ISSUE_FIELDS = {
    "project": "struct<id: string>",
    "created": "string",
    "updated": "string",
    "resolutiondate": "string",
    "status": "struct<name: string>",
    "assignee": "struct<displayName: string>",
    "components": "array<struct<name: string>>",
    "customfield_10002": "array<struct<name: string>>",
    "customfield_10035": "struct<value: string>",
    "customfield_10300": "string",
}

# Sort order for deduplication: the last entry for each key is kept.
FETCH_ORDER = ("fetched_at", "page_id", "entry_no")

_HTTP_OK = 200
_USABLE_VERDICTS = ("ok", "empty")


@dataclass(frozen=True)
class PageSource:
    """A paginated API source: its table, the JSON field holding its entries, and their schema."""

    name: str
    list_member: str
    entry_type: str

    @property
    def reply_type(self) -> StructType:
        """The schema used to parse a response body."""
        return StructType.fromDDL(
            f"{self.list_member} array<{self.entry_type}>, NextToken string, total bigint"
        )


_FIELDS_TYPE = ", ".join(f"{name}: {dtype}" for name, dtype in ISSUE_FIELDS.items())

QUEUE_PAGES = PageSource(
    "queue_pages",
    "QueueSummaryList",
    "struct<Id: string, Name: string, QueueType: string>",
)
AGENT_PAGES = PageSource(
    "agent_pages", "UserSummaryList", "struct<Id: string, Username: string>"
)
METRIC_PAGES = PageSource(
    "metric_pages",
    "MetricResults",
    "struct<Dimensions: struct<QUEUE: string, AGENT: string>, "
    "Collections: array<struct<Value: double>>>",
)
ISSUE_PAGES = PageSource(
    "issue_pages", "issues", f"struct<key: string, fields: struct<{_FIELDS_TYPE}>>"
)
PAGE_SOURCES = (QUEUE_PAGES, AGENT_PAGES, METRIC_PAGES, ISSUE_PAGES)


def judge_pages(pages: DataFrame, source: PageSource) -> DataFrame:
    """Validate pages, adding ``verdict`` and, if usable, ``entries``, ``next_token`` and ``total``.

    The verdict is the first match among ``http_error``, ``no_body``, ``malformed``, ``no_list``
    (valid JSON without the expected array, such as an error object), ``empty`` and ``ok``. Only
    the last two are usable. An invalid body never fails the job.
    """
    is_http_error = (
        F.col("http_status") != _HTTP_OK
        if "http_status" in pages.columns
        else F.lit(False)
    )
    reply = F.col("reply")
    entries = reply[source.list_member]
    verdict = (
        F.when(is_http_error, "http_error")
        .when(F.col("body").isNull() | (F.col("body") == ""), "no_body")
        .when(reply.isNull(), "malformed")
        .when(entries.isNull(), "no_list")
        .when(F.array_size(entries) == 0, "empty")
        .otherwise("ok")
    )
    return with_parsed_reply(pages, source.reply_type, wanted=~is_http_error).select(
        *pages.columns,
        verdict.alias("verdict"),
        entries.alias("entries"),
        F.when(is_usable(verdict), reply["NextToken"]).alias("next_token"),
        F.when(is_usable(verdict), reply["total"]).alias("total"),
    )


def is_usable(verdict: Column) -> Column:
    """Return whether a page with this verdict can be used in reports."""
    return verdict.isin(*_USABLE_VERDICTS)


def drop_usable_bodies(judged: DataFrame) -> DataFrame:
    """Set ``body`` to null for usable pages, keeping it on rejected pages for debugging."""
    return judged.withColumn(
        "body", F.when(~is_usable(F.col("verdict")), F.col("body"))
    )


def rejected_pages(judged: DataFrame) -> DataFrame:
    """Return unusable pages in their raw form, with ``verdict`` as the rejection reason."""
    return judged.filter(~is_usable(F.col("verdict"))).drop(
        "entries", "next_token", "total"
    )


def _entries(judged: DataFrame, *page_columns: str) -> DataFrame:
    return judged.select(
        "page_id",
        "fetched_at",
        *page_columns,
        F.posexplode("entries").alias("entry_no", "entry"),
    ).withColumn("entry_no", F.col("entry_no") + 1)


def _latest_listings(judged: DataFrame) -> DataFrame:
    listings_df = (
        _entries(judged).select(*FETCH_ORDER, "entry.*").filter(F.col("Id").isNotNull())
    )
    return latest_per_key(listings_df, ["Id"], FETCH_ORDER)


def _latest_metrics(judged: DataFrame) -> DataFrame:
    return latest_per_key(results_from_pages(judged), METRIC_KEY, FETCH_ORDER)


def _latest_issues(judged: DataFrame) -> DataFrame:
    issues_df = issues_from_pages(judged).filter(F.col("ticket_key").isNotNull())
    return latest_per_key(issues_df, ["ticket_key"], FETCH_ORDER)


def current_entries(judged: DataFrame, source: PageSource) -> DataFrame:
    """Return ``page_id`` and ``entry_no`` of the most recently fetched entry for each key."""
    if source == METRIC_PAGES:
        latest_df = _latest_metrics(judged)
    else:
        latest_df = (
            _latest_issues(judged)
            if source == ISSUE_PAGES
            else _latest_listings(judged)
        )
    return latest_df.select("page_id", "entry_no")


def queues_from_pages(judged: DataFrame) -> DataFrame:
    """Return ``queue_id`` and ``queue_name`` for queues whose latest type is standard."""
    return (
        _latest_listings(judged)
        .filter(F.col("QueueType") == STANDARD_QUEUE_TYPE)
        .select(F.col("Id").alias("queue_id"), F.col("Name").alias("queue_name"))
    )


def agents_from_pages(judged: DataFrame) -> DataFrame:
    """Return ``agent_id``, ``username`` and ``listed_at`` from each agent's latest record."""
    return _latest_listings(judged).select(
        F.col("Id").alias("agent_id"),
        F.col("Username").alias("username"),
        F.col("fetched_at").alias("listed_at"),
    )


def results_from_pages(judged: DataFrame) -> DataFrame:
    """Return all metric results, including duplicates, with their fetch order columns."""
    return _entries(judged, "hour_start").select(
        *FETCH_ORDER,
        "hour_start",
        F.col("entry.Dimensions.QUEUE").alias("queue_id"),
        F.col("entry.Dimensions.AGENT").alias("agent_id"),
        F.get("entry.Collections", 0)["Value"].alias("contacts_queued"),
    )


def metrics_from_pages(judged: DataFrame) -> DataFrame:
    """Return the latest ``contacts_queued`` for each hour, queue and agent."""
    return _latest_metrics(judged).drop(*FETCH_ORDER)


def issues_from_pages(judged: DataFrame) -> DataFrame:
    """Flatten all issues into ticket columns, including duplicates and issues with a null key."""
    fields = F.col("entry.fields")
    return _entries(judged).select(
        *FETCH_ORDER,
        F.col("entry.key").alias("ticket_key"),
        fields["customfield_10035"]["value"].alias("channel"),
        parse_instant(fields["created"]).alias("created"),
        parse_instant(fields["updated"]).alias("updated"),
        parse_instant(fields["resolutiondate"]).alias("resolved"),
        fields["assignee"]["displayName"].alias("assignee"),
        fields["customfield_10300"].alias("t1_transfer_date"),
        fields["status"]["name"].alias("status_snapshot"),
        F.get(fields["customfield_10002"], 0)["name"].alias("organization"),
        F.get(fields["components"], 0)["name"].alias("component"),
        fields["project"]["id"].alias("project"),
    )


def tickets_from_pages(judged: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each non-null ticket key."""
    return _latest_issues(judged).select(*TICKET_COLUMNS)
