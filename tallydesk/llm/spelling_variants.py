"""Group rare spelling variants under frequent words at edit distance 1.

Texts are aggregated into word counts before anything else is shuffled. Each word's pivots are
then joined with the prefixes of the other words (see ``pivotal_grams``), and candidate pairs are
verified inside the join.

Bigrams have low cardinality, so each bigram's posting list grows with the vocabulary. Skewed lists
are therefore split: the edit lies in one half of the text around an unedited pivot, so the other
half can be added to the join key. This repeats until no list is skewed, and loses no matching pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.frames import let
from tallydesk.llm.pivotal_grams import (
    NUM_BUCKETS,
    GRAM_SIZE,
    NUM_PIVOTS,
    GramFrequencyOrder,
    Bigrams,
)
from tallydesk.llm.texts import chunk_slices
from tallydesk.operators.graphs import find_roots
from tallydesk.operators.picking import top_n_per_key
from tallydesk.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]

LETTER = r"[A-Za-zÀ-ÿ]"

_WORD_COLUMNS = ("word", "n", "last")
_GRAMS_TYPE = "array<struct<gram: int, position: int>>"
_SIGNATURE_SCHEMA = (
    f"word string, n long, pivots {_GRAMS_TYPE}, prefix {_GRAMS_TYPE}, last int"
)
# Spark's levenshtein is fast on typical words, but takes quadratic time on very long ones.
_SHORT_BYTES = 200


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for filtering the vocabulary and choosing canonical forms.

    ``dominance`` is the minimum ratio of a canonical form's count to its variant's count.
    Posting lists with more than ``crowd`` words are split, which does not change the result.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10
    crowd: int = 64

    def __post_init__(self) -> None:
        if self.min_length < GRAM_SIZE * NUM_PIVOTS or self.dominance < 2:
            raise ValueError("min_length must be at least 4, and dominance at least 2")


def extract_words(
    docs: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each sequence of at least ``min_length`` letters.

    Only A-Z are lowercased. Texts are never truncated; null and empty texts yield no words.
    Duplicate rows and rows with a null id are included. Other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"{LETTER}{{{config.min_length},}}+"), 0
    )
    is_ascii = F.octet_length("run") == F.length("run")
    word = F.when(is_ascii, F.lower("run")).otherwise(
        F.translate("run", ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def _count_grams(batches: Batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for batch in batches:
        for chunk in chunk_slices(batch["word"]):
            counts += np.bincount(
                Bigrams.of(batch["word"][chunk]).bucket, minlength=NUM_BUCKETS
            )
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def _build_gram_order(vocabulary: DataFrame) -> GramFrequencyOrder:
    counts = vocabulary.select("word").mapInArrow(_count_grams, "bucket long, n long")
    buckets, totals = counts.groupBy("bucket").sum("n").toArrow().columns
    return GramFrequencyOrder(
        np.bincount(buckets.to_numpy(), totals.to_numpy(), NUM_BUCKETS)
    )


def _compute_signatures(
    order: GramFrequencyOrder, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["word"]):
            pivots, prefix, last = order.signatures(batch["word"][chunk])
            columns = [*batch[chunk].columns, pivots.lists(), prefix.lists(), last]
            yield pa.record_batch(columns, ["word", "n", "pivots", "prefix", "last"])


def _build_postings(
    signatures: DataFrame, grams_col: str, offsets: list[tuple[int, int]]
) -> DataFrame:
    """Build a posting for each gram in ``grams_col`` and each (length, position) offset.

    The join key is the one the gram would have as a pivot of a target word with those offsets.
    ``free`` is the part of the word that may contain the edit, and ``size`` is its length in the
    target word.
    """
    position = F.col("position")

    def build_posting(length_offset: int, position_offset: int) -> Column:
        size = F.length("free") + length_offset
        key = F.xxhash64("gram", position + position_offset, size)
        return F.struct(key.alias("key"), size.alias("size"))

    remainder = F.concat(
        F.left("word", position), F.substr("word", position + GRAM_SIZE + 1)
    )
    return (
        signatures.select(*_WORD_COLUMNS, F.inline(grams_col))
        .withColumn("free", remainder)
        .select(
            *_WORD_COLUMNS,
            "free",
            F.inline(F.array(*(build_posting(*offset) for offset in offsets))),
        )
    )


def _find_skewed_posting_lists(pivots: DataFrame, crowd: int) -> DataFrame:
    posting_lists = pivots.filter(F.col("size") > 1).groupBy("key")
    return materialize(
        posting_lists.agg((F.count("*") > crowd).alias("split")).filter("split")
    )


def _split_posting_lists(postings: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    def extend_key(
        side: int, fixed_half: Column, remainder: Column, size: Column
    ) -> Column:
        key = F.xxhash64("key", F.lit(side), fixed_half)
        return F.struct(key.alias("key"), remainder.alias("free"), size.alias("size"))

    left_size = F.shiftright("size", 1)
    right_size = F.col("size") - left_size
    split_postings = F.array(
        extend_key(
            0, F.left("free", left_size), F.substr("free", left_size + 1), right_size
        ),
        extend_key(
            1,
            F.right("free", right_size),
            F.left("free", F.length("free") - right_size),
            left_size,
        ),
    )
    new_postings = F.when(F.col("split"), split_postings).otherwise(
        F.array(F.struct("key", "free", "size"))
    )
    flagged_postings = postings.drop("split").join(skewed_keys, "key", "left")
    return flagged_postings.select(*_WORD_COLUMNS, "split", F.inline(new_postings))


def _is_one_edit_apart(a: Column, b: Column) -> Column:
    """Check whether two words are at edit distance 1. Assumes the words differ."""

    def suffixes_match(mismatch_pos: Column) -> Column:
        def match_at_offsets(a_offset: int, b_offset: int) -> Column:
            return F.substr(a, mismatch_pos + a_offset) == F.substr(
                b, mismatch_pos + b_offset
            )

        return match_at_offsets(1, 1) | match_at_offsets(1, 0) | match_at_offsets(0, 1)

    char_arrays = (F.regexp_extract_all(word, F.lit("(?s)."), 0) for word in (a, b))
    first_mismatch = F.array_position(
        F.zip_with(*char_arrays, lambda x, y: x.eqNullSafe(y)), False
    )
    return F.when(
        F.octet_length(a) <= _SHORT_BYTES, F.levenshtein(a, b, 1) == 1
    ).otherwise(let(first_mismatch.cast("int"), suffixes_match))


def find_candidate_pairs(vocabulary: DataFrame, crowd: int) -> DataFrame:
    """Return (``word``, ``other``) pairs that pass the pivotal prefix filter, without deduplicating."""
    compute_signatures = partial(_compute_signatures, _build_gram_order(vocabulary))
    signatures = materialize(
        vocabulary.select("word", "n").mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)
    )
    pivots = _build_postings(signatures, "pivots", [(0, 0)])
    # A substitution preserves positions. An insertion or deletion shifts only the bigrams after it.
    probes = _build_postings(
        signatures, "prefix", [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]
    )
    unchecked_pivots = pivots
    while not (
        skewed_keys := _find_skewed_posting_lists(unchecked_pivots, crowd)
    ).isEmpty():
        pivots = _split_posting_lists(pivots, skewed_keys)
        probes = _split_posting_lists(probes, skewed_keys)
        unchecked_pivots = pivots.filter("split")
    return (
        pivots.select("key", *_WORD_COLUMNS)
        .join(
            probes.select("key", *_WORD_COLUMNS).toDF(
                "key", "other", "other_n", "other_last"
            ),
            "key",
        )
        .filter(
            (F.col("last") <= F.col("other_last")) & (F.col("word") != F.col("other"))
        )
        .select("word", "n", "other", "other_n")
    )


def find_similar_words(
    vocabulary: DataFrame, crowd: int = SpellingConfig.crowd
) -> DataFrame:
    """Return all (``word``, ``other``) pairs at edit distance 1, in both directions, with counts.

    ``vocabulary`` must contain distinct words of at least four code points, each with its count ``n``.
    """
    candidates = find_candidate_pairs(vocabulary, crowd)
    matches = candidates.filter(_is_one_edit_apart(F.col("word"), F.col("other")))
    pair_cols = matches.columns
    swapped_cols = matches.columns[2:] + matches.columns[:2]
    return matches.select(
        F.stack(F.lit(2), *pair_cols, *swapped_cols).alias(*pair_cols)
    ).distinct()


def group_spellings(
    words: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return ``form``, ``root``, count ``n``, ``n_near`` and ``form_n`` for each distinct ``word``.

    ``words`` has one row per occurrence, as returned by ``extract_words``. Null, short and rare
    words are filtered out; there is no maximum length. Two words are neighbors if they differ by
    the insertion, deletion or substitution of one code point.

    A word's canonical ``form`` is its most frequent neighbor, with ties broken in ascending code
    point order, or null if no neighbor is at least ``dominance`` times as frequent as the word.
    ``root`` is found by following forms transitively. Other columns are ignored, and empty input
    yields no rows.
    """
    long_words = words.filter(F.length("word") >= config.min_length)
    word_counts = long_words.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(word_counts.filter(F.col("n") >= config.min_count))
    neighbors = materialize(find_similar_words(vocabulary, config.crowd))
    dominant_neighbors = neighbors.filter(
        F.col("other_n") >= config.dominance * F.col("n")
    )
    top_neighbors = top_n_per_key(
        dominant_neighbors, ["word"], [F.desc("other_n"), "other"], 1, "place"
    )
    forms = materialize(
        top_neighbors.select("word", "other", "other_n").toDF("word", "form", "form_n")
    )
    roots = find_roots(forms.select("word", "form").toDF("node", "parent"))
    return (
        vocabulary.join(neighbors.groupBy("word").count(), "word", "left")
        .join(forms, "word", "left")
        .join(roots.select(F.col("node").alias("word"), "root"), "word", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.zeroifnull("count").alias("n_near"),
            "form_n",
        )
    )
