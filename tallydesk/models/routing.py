"""Recommend assignees for new tickets based on who handled similar ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.measures import all_not_null
from tallydesk.operators.picking import top_n_per_key

# Fallback levels, from most specific to global. Each pairs the columns to match on with the
# minimum number of matching tickets an assignee must have handled to be suggested.
CONTEXTS = ((("project", "component"), 20), (("component",), 2), ((), 1))


def _context_key(level: int) -> Column:
    """Serialize a ticket's context at ``level`` into a null-safe join key."""
    columns, _ = CONTEXTS[level]
    return F.to_json(F.struct(F.lit(level).alias("level"), *columns))


def fit_shortlists(tickets: DataFrame, top_n: int = 3) -> DataFrame:
    """Build a ``shortlist`` of the ``top_n`` most frequent assignees for each ``context``."""
    context_cols = sorted({name for columns, _ in CONTEXTS for name in columns})
    contexts = [
        F.struct(
            _context_key(level).alias("context"), F.lit(min_tickets).alias("needed")
        )
        for level, (_, min_tickets) in enumerate(CONTEXTS)
    ]
    counts = (
        tickets.filter(all_not_null("assignee"))
        .groupBy("assignee", *context_cols)
        .count()
        .select("assignee", "count", F.inline(F.array(*contexts)))
        .groupBy("context", "needed", "assignee")
        .agg(F.sum("count").alias("handled"))
        .filter(F.col("handled") >= F.col("needed"))
    )
    ranked = top_n_per_key(
        counts, ["context"], [F.desc("handled"), "assignee"], top_n, "place"
    )
    sorted_candidates = F.sort_array(F.collect_list(F.struct("place", "assignee")))
    return ranked.groupBy("context").agg(
        sorted_candidates["assignee"].alias("shortlist")
    )


def with_shortlist(shortlists: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add a deduplicated ``shortlist`` merged from each ticket's contexts, most specific first."""
    joined, arrays = tickets, []
    for level in range(len(CONTEXTS)):
        name = f"_shortlist_{level}"
        lookup = shortlists.withColumnRenamed("shortlist", name)
        joined = joined.withColumn("context", _context_key(level)).join(
            lookup, "context", "left"
        )
        arrays.append(F.coalesce(name, F.array()))
    return joined.select(
        *tickets.columns, F.array_distinct(F.concat(*arrays)).alias("shortlist")
    )


def suggest_assignees(
    shortlists: DataFrame, tickets: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return one row per ticket and ``suggested`` assignee, ranked by ``choice_no`` (1 is best)."""
    ranked = F.posexplode(F.slice("shortlist", 1, top_n)).alias(
        "choice_no", "suggested"
    )
    suggestions = with_shortlist(shortlists, tickets).select(*tickets.columns, ranked)
    return suggestions.withColumn("choice_no", F.col("choice_no") + 1)
