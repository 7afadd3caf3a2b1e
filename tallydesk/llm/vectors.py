"""Shared utilities for the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.operators.picking import latest_per_key


def deduplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per non-null ``vec_id``, keeping the greatest ``(label, embedding)``."""
    df = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    return latest_per_key(
        df.filter(F.col("vec_id").isNotNull()), ["vec_id"], ["label", "embedding"]
    )


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(lists), dtype)
    return values.reshape(len(lists), len(values) // len(lists))


def directions(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow in the norm. Zero rows stay zero."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, initial=0, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)
