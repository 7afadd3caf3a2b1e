"""Document quality rules with adaptive thresholds per language and source.

An acceptable symbol ratio differs between a novel and a programming forum. Instead of using fixed
cutoffs, a quantile sketch of each ratio is built per language and source over all documents, and
a document is rejected when it falls far beyond the tail quantiles of its own group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm import quantiles
from tallydesk.llm.arrays import GOLDEN_RATIO_64, is_run_start
from tallydesk.llm.frames import pack_columns, unpack_columns
from tallydesk.llm.texts import Texts, Words, chunk_slices
from tallydesk.sources.scratch import materialize

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3

# Per-word ratios: name -> (count field, amount a single occurrence adds to that count).
RATIOS = {
    "word_length": ("word_chars", 0),
    "symbols": ("n_symbols", 1),
    "dup_lines": ("n_dup_lines", 1),
    "repeat_words": ("n_repeat_words", 2 * REPEAT_NGRAM_SIZE),
}
# Low symbol or repetition ratios are fine, but word length needs a lower and an upper bound.
TWO_SIDED_RATIOS = ("word_length",)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two base rules and for deriving thresholds from a group's sketches.

    A group's *tail estimate* is the harmonic mean of the quantiles given by ``tails``. It responds
    to each of them but is robust to outliers that affect only the most extreme ones. A threshold
    lies beyond the tail estimate by ``reach`` times the estimate's distance from the median.

    Each group is smoothed toward its language, and each language toward the corpus, with a prior
    weight of ``prior_documents`` documents. The prior has less influence on larger groups.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tails: tuple[float, ...] = (0.15, 0.1, 0.05, 0.01)
    reach: float = 3.0
    prior_documents: float = 100


def _count_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and duplicate line counts per text, ignoring lines without words."""
    lines = texts.words(texts.data != ord("\n"))
    num_texts = len(words.counts)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_idx = np.repeat(np.arange(num_texts), lines.counts)[has_words]
    _, first_idx = np.unique(
        lines.hashes[has_words] + text_idx.view(np.uint64) * GOLDEN_RATIO_64,
        return_index=True,
    )
    total = np.bincount(text_idx, minlength=num_texts)
    return total, total - np.bincount(text_idx[first_idx], minlength=num_texts)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_idx, ngram_starts, hashes = words.windows(REPEAT_NGRAM_SIZE)
    keys = hashes + text_idx.view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    is_group_start = is_run_start(keys[order])
    repeated_starts = ngram_starts[
        order[~(is_group_start & np.roll(is_group_start, -1))]
    ]
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_covered), words.bounds))


def _count_chunk(column: pa.Array) -> pa.StructArray:
    texts = Texts.of(column)
    in_word = texts.not_blank()
    words = texts.words(in_word)
    is_continuation_byte = texts.data >> 6 == 0b10
    n_lines, n_dup_lines = _count_lines(texts, words)
    counts = [
        words.counts,
        np.diff(texts.bounds) - texts.count(~in_word | is_continuation_byte),
        texts.count(np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])),
        n_dup_lines,
        _count_repeated_words(words),
        n_lines,
    ]
    return pa.StructArray.from_arrays(counts, COUNT_FIELDS)


def _count_batch(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_count_chunk(texts[row_slice]) for row_slice in chunk_slices(texts)]
    )


def compute_text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for the full text; all are 0 for null or empty text."""
    count_udf = F.arrow_udf(
        _count_batch, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )
    # If the UDF is deterministic, Spark inlines it into filters and evaluates it twice per text.
    return count_udf.asNondeterministic()(text)


def _compute_ratios() -> dict[str, Column]:
    counts = F.col("counts")
    return {
        name: F.try_divide(counts[field], counts["n_words"])
        for name, (field, _) in RATIOS.items()
    }


def _compute_smoothed_ratios(rules: QualityRules) -> list[Column]:
    """Return the ratios with add-one smoothing, so that mostly-zero ratios have a nonzero scale.

    The added occurrence would dominate in very short texts, so its denominator is at least
    ``min_words``.
    """
    denominator = F.greatest("counts.n_words", F.lit(max(rules.min_words, 1)))
    return [
        (ratio + RATIOS[name][1] / denominator).alias(name)
        for name, ratio in _compute_ratios().items()
    ]


def _with_text_counts(docs: DataFrame) -> DataFrame:
    # Struct equality is null-safe per field, so rows with a null language or source still join.
    return pack_columns(
        docs, origin=F.struct("lang", "source"), counts=compute_text_counts("text")
    )


def _compute_limits(doc_counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the ``low`` and ``high`` limits per ``ratio``, ``lang`` and ``source``."""
    keys = ["ratio", "lang", "source"]
    ratios = doc_counts.select("origin.*", *_compute_smoothed_ratios(rules))
    values = ratios.unpivot(keys[1:], list(RATIOS), "ratio", "value")
    group_sketches = materialize(quantiles.build_sketches(values, keys, "value"))
    corpus_sketches, lang_sketches = (
        quantiles.merge(group_sketches, keys[:depth]) for depth in (1, 2)
    )
    lang_sketches = quantiles.blend_with_parents(
        lang_sketches, corpus_sketches, rules.prior_documents
    )
    blended_sketches = quantiles.blend_with_parents(
        group_sketches, lang_sketches, rules.prior_documents
    )

    lower = {f"lower_{i}": tail for i, tail in enumerate(rules.tails)}
    upper = {f"upper_{i}": 1 - tail for i, tail in enumerate(rules.tails)}

    def compute_limit(levels: dict[str, float]) -> Column:
        tail_estimate = len(levels) / sum(1 / F.col(name) for name in levels)
        return tail_estimate + rules.reach * (tail_estimate - F.col("median"))

    # Widen the limits by the sketch error so that a value shared by all documents passes.
    low = F.when(
        F.col("ratio").isin(*TWO_SIDED_RATIOS),
        compute_limit(lower) / (1 + quantiles.RELATIVE_ERROR),
    )
    high = compute_limit(upper) / (1 - quantiles.RELATIVE_ERROR)
    estimates = quantiles.estimate_quantiles(
        blended_sketches, keys, median=0.5, **lower, **upper
    )
    return estimates.select(*keys, low.otherwise(0.0).alias("low"), high.alias("high"))


def _build_threshold_lookup(doc_counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Build a lookup table with one row per ``origin`` and a ``limits`` map keyed by ratio."""
    limits_by_ratio = F.map_from_entries(
        F.collect_list(F.struct("ratio", F.struct("low", "high")))
    )
    by_origin = _compute_limits(doc_counts, rules).groupBy(
        F.struct("lang", "source").alias("origin")
    )
    return materialize(by_origin.agg(limits_by_ratio.alias("limits")))


def _judged(doc_counts: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("counts.n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("counts.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    limits = F.col("limits")
    violations = [
        F.when(~ratio.between(limits[name]["low"], limits[name]["high"]), name)
        for name, ratio in _compute_ratios().items()
    ]
    return (
        doc_counts.join(_build_threshold_lookup(doc_counts, rules), "origin", "left")
        .withColumns(
            {"base_failed": base_failed, "outliers": F.concat_ws(",", *violations)}
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("outliers") == ""))
    )


def compute_adaptive_limits(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``low`` and ``high`` limits per ``ratio``, ``lang`` and ``source`` for inspection."""
    return _compute_limits(_with_text_counts(docs), rules)


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_FIELDS``, ``base_failed``, ``kept`` and ``outliers`` per row.

    Null and empty texts have no words and fail the base rules. A null ``lang`` or ``source`` is
    treated as a regular value. Each row is evaluated separately, so duplicate rows and null ids
    are preserved. Thresholds are inclusive. Texts are never truncated. Other columns are ignored,
    and empty input returns no rows.
    """
    doc_counts = materialize(
        _with_text_counts(docs).select("row.doc_id", "origin", "counts")
    )
    *base_cols, n_lines_col = (f"counts.{name}" for name in COUNT_FIELDS)
    return _judged(doc_counts, rules).select(
        "doc_id", *base_cols, "base_failed", "kept", n_lines_col, "outliers"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_document_quality``, with all their columns.

    Text counts are computed twice, once for the sketches and once for the filter. This avoids
    shuffling the texts, provided the materialized thresholds are small enough to auto-broadcast.
    """
    return unpack_columns(_judged(_with_text_counts(docs), rules).filter("kept"))
