"""Hierarchical mixing of sources to target weights, using only built-in Spark functions.

A token budget is allocated top-down from the corpus to domains, languages and sources. Each node
is capped at the capacity of its leaves. A shortfall is first redistributed among its siblings and
propagates to the level above only when they are all exhausted. Each leaf then samples its
documents in a seeded order, epoch by epoch, until its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.llm.frames import nested_literal, pack_columns, unpack_columns
from tallydesk.llm.texts import WORD_PATTERN
from tallydesk.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")

# The leading bits of the sampling hash range-partition each leaf into 16,384 slices.
_BITS_WITHIN_SLICE = 50


@dataclass(frozen=True)
class MixtureConfig:
    """Source hierarchy, sampling weights and token budget for a mixture.

    ``domains`` maps sources to domains. A node's weight is relative to its siblings. It is looked
    up by path (``web/en/forums``), then by name at its level (``*/*/forums``), and defaults to 1.
    ``total_tokens`` defaults to the size of the corpus. No document is sampled more than
    ``max_epochs`` times, even if that leaves the budget unmet.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=dict)
    other_domain: str = "other"
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if min([self.total_tokens or 0, self.max_epochs, *self.weights.values()]) < 0:
            raise ValueError("weights, budget and epochs must not be negative")


def _lookup_weight(mixture: MixtureConfig, depth: int) -> Column:
    weights = nested_literal(dict(mixture.weights), "map<string, double>")
    path = [F.coalesce(F.col("leaf")[level], F.lit("")) for level in LEVELS[:depth]]
    wildcard_path = F.concat(F.lit("*/" * (depth - 1)), path[-1])
    return F.coalesce(
        weights[F.concat_ws("/", *path)], weights[wildcard_path], F.lit(1.0)
    )


def _node(depth: int) -> Column:
    """Return the path to a leaf's ancestor as an array, whose elements compare null-safely."""
    return F.slice(F.array(*(F.col("leaf")[level] for level in LEVELS)), 1, depth)


def _allocate_tokens(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``offered`` tokens by ``weight``, capping each node at its ``capacity``.

    Uses water-filling: sorted by capacity per weight, a prefix of the nodes is saturated and the
    rest get equal tokens per weight. That level is the maximum over all possible split points.
    """
    siblings = Window.partitionBy("parent")
    fill_window = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    preceding_capacity = F.sum("capacity").over(fill_window) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        siblings.orderBy((F.col("capacity") / F.col("weight")).desc(), F.desc("node"))
    )
    share = F.least("capacity", F.max("level").over(siblings) * F.col("weight"))
    floored = F.floor("share")
    leftover = F.least("offered", F.sum("capacity").over(siblings)) - F.sum(
        floored
    ).over(siblings)
    remainder_rank = F.row_number().over(
        siblings.orderBy(floored - F.col("share"), "node")
    )
    return (
        nodes.withColumn(
            "level", (F.col("offered") - preceding_capacity) / remaining_weight
        )
        .withColumn("share", share)
        .select(
            "node",
            (floored + (remainder_rank <= leftover).cast("long")).alias("budget"),
        )
    )


def _compute_leaf_budgets(token_counts: DataFrame, mixture: MixtureConfig) -> DataFrame:
    leaves = materialize(
        token_counts.groupBy("leaf").agg(F.sum("n_tokens").alias("available"))
    )
    total = F.coalesce(F.lit(mixture.total_tokens), F.sum("available"))
    budgets = leaves.groupBy(_node(0).alias("node")).agg(total.alias("budget"))
    depths = range(1, len(LEVELS) + 1)
    eligible = leaves.filter(
        F.least("available", *(_lookup_weight(mixture, depth) for depth in depths)) > 0
    )
    for depth in depths:
        nodes = eligible.groupBy(
            _node(depth - 1).alias("parent"), _node(depth).alias("node")
        ).agg(
            (F.sum("available") * mixture.max_epochs).alias("capacity"),
            F.min(_lookup_weight(mixture, depth)).alias("weight"),
        )
        budgets = _allocate_tokens(
            nodes.join(budgets.toDF("parent", "offered"), "parent")
        )
    joined = leaves.join(budgets, _node(len(LEVELS)) == F.col("node"), "left")
    return materialize(
        joined.select("leaf", "available", F.zeroifnull("budget").alias("budget"))
    )


def _sampling_hash(mixture: MixtureConfig, epoch: Column | str, id_col: str) -> Column:
    return F.xxhash64(F.lit(mixture.seed), epoch, id_col)


def _find_budget_boundary(hashed_docs: DataFrame, key: str) -> DataFrame:
    """Find each leaf's ``key`` where cumulative tokens reach ``rest``, and the budget left there."""
    totals = hashed_docs.groupBy("leaf", "rest", key).agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(key)
    ) - F.col("tokens")
    remaining = totals.withColumn("rest", F.col("rest") - prior_tokens)
    return remaining.filter(F.col("rest").between(1, F.col("tokens"))).drop("tokens")


def _compute_cutoffs(token_counts: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each leaf's cutoff: the last epoch, last sampling hash and tokens to take there.

    Tokens are pre-aggregated by slice, so only one slice per leaf is sorted, whatever its size.
    """
    last_token = F.col("budget") - 1
    last_epochs = (
        _compute_leaf_budgets(token_counts, mixture)
        .filter(F.col("budget") > 0)
        .select(
            "leaf",
            F.call_function("div", last_token, F.col("available")).alias("last_epoch"),
            (last_token % F.col("available") + 1).alias("rest"),
        )
    )
    hashed_docs = (
        token_counts.filter(F.col("n_tokens") > 0)
        .join(last_epochs, "leaf")
        .withColumn("last_draw", _sampling_hash(mixture, "last_epoch", "doc_id"))
        .withColumn("slice", F.shiftright("last_draw", _BITS_WITHIN_SLICE))
    )
    boundary_slices = materialize(
        _find_budget_boundary(hashed_docs, "slice").drop("rows")
    )
    slice_docs = hashed_docs.drop("rest").join(boundary_slices, ["leaf", "slice"])
    return materialize(
        _find_budget_boundary(slice_docs, "last_draw").join(
            last_epochs.drop("rest"), "leaf"
        )
    )


def _assign_leaves(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column | None
) -> DataFrame:
    domains = nested_literal(dict(mixture.domains), "map<string, string>")
    domain = F.coalesce(domains[F.col("source")], F.lit(mixture.other_domain)).alias(
        "domain"
    )
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    return pack_columns(
        docs,
        leaf=F.struct(domain, "lang", "source"),
        n_tokens=F.greatest(tokens, F.lit(0)).cast("long"),
    )


def compute_token_budgets(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the ``available`` tokens and ``budget`` per ``domain``, ``lang`` and ``source``."""
    budgets = _compute_leaf_budgets(_assign_leaves(docs, mixture, tokens), mixture)
    return budgets.select("leaf.*", "available", "budget")


def mix_sources(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, so that every leaf meets its budget exactly.

    Adds or replaces ``domain``, ``epoch`` (zero-based), ``draw`` (the sort key within an epoch),
    ``n_tokens`` and ``tokens_used``. The last two differ only for a leaf's last document, whose
    text is not truncated. ``tokens`` defaults to the word count. Texts are not shuffled as long as
    the cutoff table (one row per leaf) is small enough for Spark to broadcast.

    Null and empty texts have no tokens and are never sampled. A null language or source is treated
    as a regular node. Rows in a leaf with the same id, including null, have the same sort key. They
    are sampled together and, at the cutoff, split the remaining tokens evenly, rounding up. Texts
    of any length are counted in full, and empty input returns no rows.
    """
    leaf_docs = _assign_leaves(docs, mixture, tokens)
    cutoffs = _compute_cutoffs(
        materialize(leaf_docs.select("leaf", "row.doc_id", "n_tokens")), mixture
    )
    sort_key = F.struct(
        F.col("epoch").alias("last_epoch"), F.col("draw").alias("last_draw")
    )
    cutoff_key = F.struct("last_epoch", "last_draw")
    epochs = F.when(F.col("n_tokens") > 0, F.sequence(F.lit(0), "last_epoch"))
    sampled = (
        leaf_docs.join(cutoffs, "leaf")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", _sampling_hash(mixture, "epoch", "row.doc_id"))
        .filter(sort_key <= cutoff_key)
    )
    token_limit = F.when(sort_key == cutoff_key, F.ceil(F.col("rest") / F.col("rows")))
    return unpack_columns(
        sampled,
        domain=F.col("leaf.domain"),
        epoch=F.col("epoch"),
        draw=F.col("draw"),
        n_tokens=F.col("n_tokens"),
        tokens_used=F.least("n_tokens", token_limit),
    )
