"""Audit page validity and completeness. All but ``field_types`` take ``judge_pages`` output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.config import TIMEZONE, DayRange
from tallydesk.functions.clock import in_day_range, hour_since
from tallydesk.functions.measures import all_not_null
from tallydesk.operators.spines import hour_spine
from tallydesk.sources.pages import (
    ISSUE_FIELDS,
    ISSUE_PAGES,
    PageSource,
    is_usable,
    judge_pages,
)

_UNTYPED_ISSUE_PAGES = replace(
    ISSUE_PAGES, entry_type="struct<fields: map<string, variant>>"
)


def page_verdicts(judged: DataFrame, source: PageSource) -> DataFrame:
    """Return each page's validation verdict and, for usable pages, the entry count."""
    return judged.select(
        F.lit(source.name).alias("source"),
        "page_id",
        "verdict",
        F.array_size("entries").alias("entries"),
    )


def search_completeness(judged: DataFrame) -> DataFrame:
    """Reconcile each search's distinct issue count with its last reported total."""
    issues = judged.select(
        "search_id",
        is_usable(F.col("verdict")).alias("usable"),
        F.struct("fetched_at", "page_id", "total").alias("page"),
        F.posexplode_outer("entries.key").alias("position", "key"),
    )
    # Count each page only on its first exploded row, so page and issue counts need just one parse.
    is_first_entry = F.coalesce("position", F.lit(0)) == 0
    is_usable_first_entry = is_first_entry & F.col("usable")
    counts_per_key = issues.groupBy("search_id", "key").agg(
        F.count_if(is_first_entry).alias("pages"),
        F.count_if(is_usable_first_entry).alias("usable_pages"),
        F.max(F.when(is_usable_first_entry, F.col("page"))).alias("last_page"),
        F.count("key").alias("copies"),
    )
    actual_count = F.col("distinct_issues")
    expected_count = F.col("reported_total")
    verdict = (
        F.when(expected_count.isNull(), "failed")
        .when(actual_count == expected_count, "complete")
        .when(actual_count < expected_count, "short")
        .otherwise("over")
    )
    return (
        counts_per_key.groupBy("search_id")
        .agg(
            F.sum("pages").alias("pages"),
            F.sum("usable_pages").alias("usable_pages"),
            F.max("last_page")["total"].alias("reported_total"),
            F.count("key").alias("distinct_issues"),
            (F.sum("copies") - F.count("key")).alias("repeated_issues"),
        )
        .withColumn("verdict", verdict)
    )


def hour_coverage(judged: DataFrame, days: DayRange, zone: str = TIMEZONE) -> DataFrame:
    """Classify metric pages for each hour of ``days`` as ``missing``, ``partial`` or ``complete``.

    An hour is partial if a usable page returns a continuation token that no usable page consumed.
    """
    usable = is_usable(F.col("verdict"))
    # Explode each page into two rows: the token it returned and the token it consumed.
    tokens = F.array(
        F.struct(F.lit(True).alias("offers"), F.col("next_token").alias("token")),
        F.struct(
            F.lit(False).alias("offers"),
            F.when(usable, F.col("page_token")).alias("token"),
        ),
    )
    hour = hour_since("hour_start", days.bounds(zone)[0])
    hourly_counts = (
        judged.filter(in_day_range("hour_start", days, zone))
        .select(hour.alias("hour_start"), usable.alias("usable"), F.inline(tokens))
        .groupBy("hour_start", "token")
        .agg(
            F.count_if("offers").alias("pages"),
            F.count_if(F.col("offers") & F.col("usable")).alias("usable_pages"),
            F.bool_and("offers").alias("untaken"),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("pages").alias("pages"),
            F.sum("usable_pages").alias("usable_pages"),
            F.count_if(all_not_null("token") & F.col("untaken")).alias("open_tokens"),
        )
    )
    verdict = (
        F.when(F.col("usable_pages") == 0, "missing")
        .when(F.col("open_tokens") > 0, "partial")
        .otherwise("complete")
    )
    hours = hour_spine(judged.sparkSession, days, zone).join(
        hourly_counts, "hour_start", "left"
    )
    return hours.fillna(0).withColumn("verdict", verdict)


def _json_type(variant_schema: Column) -> Column:
    return (
        F.when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .otherwise("number")
    )


def field_types(issue_pages: DataFrame) -> DataFrame:
    """Profile the JSON types of each raw issue field, with first-seen and last-seen timestamps."""
    return (
        judge_pages(issue_pages, _UNTYPED_ISSUE_PAGES)
        .select("fetched_at", F.inline("entries"))
        .select("fetched_at", F.explode("fields").alias("field_name", "value"))
        .withColumn("shape", F.schema_of_variant("value"))
        .groupBy("field_name", _json_type(F.col("shape")).alias("json_type"))
        .agg(
            F.count("*").alias("occurrences"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*ISSUE_FIELDS))
    )
