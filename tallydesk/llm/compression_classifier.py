"""A text quality classifier based on two Zstandard dictionaries.

A text compresses better with a dictionary trained on similar texts. Its *margin* is the difference
between its compressed sizes under the bad-text and good-text dictionaries, divided by its length
in bytes. Platt scaling converts margins to probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.frames import pack_columns, unpack_columns
from tallydesk.sources.scratch import materialize

_MAX_NEWTON_ITERATIONS = 100
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Dictionary training parameters and sample size limits.

    At most ``max_rows`` labelled rows are sampled by a hash of their id. From these, at most
    ``max_pieces`` chunks per class are collected to train the dictionaries. Texts are compressed
    in chunks of ``piece_bytes``, because a long text would act as its own dictionary.
    """

    max_rows: int = 6_000
    max_pieces: int = 3_000
    piece_bytes: int = 1024
    dictionary_bytes: int = 32 << 10
    level: int = 3
    folds: int = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    """The trained Zstandard dictionary for each class."""

    bad: bytes
    good: bytes
    training: TrainingConfig

    def margin(self, text: Column | str) -> Column:
        """Return the bytes the good dictionary saves over the bad one, per byte of text."""

        def compute_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = [
                self._compressor(dictionary) for dictionary in (self.bad, self.good)
            ]
            for texts in batches:
                margins = (
                    self._margin_of(text.as_py() or b"", compressors) for text in texts
                )
                yield pa.array(margins, pa.float64())

        text = F.col(text) if isinstance(text, str) else text
        return F.arrow_udf(compute_margins, "double")(text.cast("binary"))

    def _compressor(self, dictionary: bytes) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(
            level=self.training.level,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
            write_content_size=False,
        )

    def _margin_of(
        self, text: bytes, compressors: list[zstandard.ZstdCompressor]
    ) -> float:
        if not text:
            return 0.0
        size = math.ceil(len(text) / math.ceil(len(text) / self.training.piece_bytes))
        chunks = [text[start : start + size] for start in range(0, len(text), size)]
        bad_size, good_size = (
            sum(map(len, map(c.compress, chunks))) for c in compressors
        )
        return (bad_size - good_size) / len(text)


@dataclass(frozen=True)
class CompressionClassifier:
    """Fitted dictionaries and the logistic curve that calibrates their margin."""

    dictionaries: CompressionDictionaries
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``margin``, ``score`` (the probability of label 1) and ``predicted`` to every row.

        Only ``text`` is read, without truncation. Null and empty texts are scored with margin 0. A
        score of exactly 0.5 predicts 1. Existing columns with these three names are replaced. Rows
        are scored independently, and empty input returns no rows.
        """
        with_margin = pack_columns(docs, margin=self.dictionaries.margin("text"))
        score = 1 / (1 + F.exp(-(self.slope * F.col("margin") + self.intercept)))
        return unpack_columns(
            with_margin,
            score=score,
            predicted=(score >= 0.5).cast("int"),
            margin=F.col("margin"),
        )


def _train_dictionary(chunks: list[bytes], config: TrainingConfig) -> bytes:
    try:
        return zstandard.train_dictionary(
            config.dictionary_bytes, chunks, k=200, d=8, level=config.level
        ).as_bytes()
    except zstandard.ZstdError:
        # With too little training data, fall back to using the raw text as the dictionary.
        return b"".join(chunks)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept to smoothed labels using damped Newton steps."""
    n_good, n_bad = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = inputs @ candidate
        return (np.logaddexp(0, logits) - targets * logits).sum()

    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -inputs @ weights))
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return float(weights[0]), float(weights[1])


def _sample_chunks(
    sample: DataFrame, label: int, config: TrainingConfig
) -> list[tuple[int, bytes]]:
    """Return a bounded, deterministic sample of one class's chunks as (fold, bytes) pairs."""
    texts = sample.filter((F.col("label") == label) & (F.length("text") > 0))
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(config.piece_bytes))
    chunks = texts.withColumn("start", F.explode(starts)).select(
        F.xxhash64("doc_id", "start").alias("draw"),
        "fold",
        F.substring("text", F.col("start"), config.piece_bytes).alias("piece"),
    )
    # Collecting the limit directly would fetch that many chunks from every partition.
    sampled_chunks = materialize(
        chunks.orderBy("draw", "piece").limit(config.max_pieces)
    )
    return [(row.fold, bytes(row.piece)) for row in sorted(sampled_chunks.collect())]


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> CompressionClassifier:
    """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Calibration uses out-of-fold margins. Null and other labels are ignored, and duplicate rows
    count once per occurrence. With no labels, every score is 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(config.max_rows)
    )
    # Assign folds by content hash so that duplicate texts cannot leak across folds.
    sample = materialize(
        docs.select("doc_id", F.col("text").cast("binary"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("fold", F.pmod(F.xxhash64("text"), config.folds))
    )
    class_chunks = [_sample_chunks(sample, label, config) for label in (0, 1)]

    def train_excluding(held_out: int | None) -> CompressionDictionaries:
        train_sets = (
            [chunk for fold, chunk in chunks if fold != held_out]
            for chunks in class_chunks
        )
        return CompressionDictionaries(
            *(_train_dictionary(chunks, config) for chunks in train_sets), config
        )

    out_of_fold_rows = [
        row
        for fold in range(config.folds)
        for row in sample.filter(F.col("fold") == fold)
        .select(train_excluding(fold).margin("text"), "label")
        .collect()
    ]
    margins, true_labels = np.array(sorted(out_of_fold_rows), float).reshape(-1, 2).T
    return CompressionClassifier(
        train_excluding(None), *_fit_platt_scaling(margins, true_labels)
    )
