"""Canonicalize assignee and customer names that would appear in reports under several spellings.

Spellings match if they differ only in case, Unicode form and whitespace. Accents and punctuation
are significant. Tickets are pre-aggregated by spelling, so a high-volume customer is a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.config import DEFAULT_RULES, ReportRules
from tallydesk.functions.measures import close_rate_band, close_rate_pct, all_not_null
from tallydesk.functions.text import normalize_names
from tallydesk.operators.scorecards import close_rates
from tallydesk.sources.scratch import materialize

# Ticket columns that contain names. Each column is canonicalized independently.
NAME_KINDS = ("assignee", "organization")


def _normalize_name(column: str) -> Column:
    return F.trim(
        F.regexp_replace(normalize_names(F.array(column))[0], r"[ \t\r\n]+", " ")
    )


def name_spellings(tickets: DataFrame) -> DataFrame:
    """Map every ``spelling`` of each ``kind`` to its ``canonical`` spelling.

    The most frequent spelling is canonical, with ties broken by lowest code point. ``n_tickets``
    is counted per spelling; ``spellings`` and ``name_tickets`` are per normalized name. Nulls are
    excluded, but the empty string is a valid spelling.
    """
    spelling_counts = (
        tickets.unpivot([], list(NAME_KINDS), "kind", "spelling")
        .filter(all_not_null("spelling"))
        .groupBy("kind", "spelling")
        .agg(F.count("*").alias("n_tickets"))
    )
    spellings = materialize(
        spelling_counts.withColumn("name", _normalize_name("spelling"))
    )
    canonical_names = spellings.groupBy("kind", "name").agg(
        F.min_by("spelling", F.struct(-F.col("n_tickets"), "spelling")).alias(
            "canonical"
        ),
        F.count("*").alias("spellings"),
        F.sum("n_tickets").alias("name_tickets"),
    )
    return spellings.join(canonical_names, ["kind", "name"]).select(
        "kind", "spelling", "canonical", "n_tickets", "spellings", "name_tickets"
    )


def with_canonical_names(tickets: DataFrame, spellings: DataFrame) -> DataFrame:
    """Replace names with their canonical spelling. Only non-canonical spellings are joined."""
    non_canonical = spellings.filter(F.col("spelling") != F.col("canonical"))
    renamed = tickets
    for kind in NAME_KINDS:
        variants = non_canonical.filter(F.col("kind") == kind).select(
            "spelling", "canonical"
        )
        renamed = renamed.join(
            materialize(variants.toDF(kind, "_canonical")), kind, "left"
        )
        renamed = renamed.withColumn(kind, F.coalesce("_canonical", kind)).drop(
            "_canonical"
        )
    return renamed.select(*tickets.columns)


def find_split_scorecard_rows(
    cohort: DataFrame,
    spellings: DataFrame,
    by: Sequence[str] = (),
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return scorecard rows for assignees split across spellings, alongside the merged metrics.

    ``spellings`` is the output of ``name_spellings``; unmapped spellings are treated as canonical.
    Assignees with only one spelling in a scorecard are omitted.
    """
    assignee_lookup = spellings.filter(F.col("kind") == "assignee").select(
        "spelling", "canonical"
    )
    spelling_metrics = materialize(
        close_rates(cohort, by, rules)
        .withColumnRenamed("assignee", "spelling")
        .join(assignee_lookup, "spelling", "left")
        .withColumn(
            "person",
            F.struct(*by, F.coalesce("canonical", "spelling").alias("assignee")),
        )
    )
    rate = close_rate_pct(F.sum("tickets_closed"), F.sum("tickets_created"))
    merged_metrics = spelling_metrics.groupBy("person").agg(
        F.sum("tickets_created").alias("merged_tickets"),
        rate.alias("merged_close_pct"),
        close_rate_band(rate, rules.green_from, rules.amber_from).alias("merged_band"),
    )
    scorecard_columns = ["spelling", "tickets_created", "close_pct", "band"]
    split_rows = spelling_metrics.join(merged_metrics, "person").filter(
        F.col("tickets_created") < F.col("merged_tickets")
    )
    return split_rows.select(
        "person.*", *scorecard_columns, *merged_metrics.drop("person").columns
    )
