"""Find the largest cliques of nearly parallel vectors, whose pairs need no similarity search.

Any two vectors within half the threshold angle of the same centre meet the similarity threshold.
Centres are estimated from a bounded sample of each ``kind``, and every vector is then tested
against them. A poor centre only leaves more pairs for the search.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.frames import let
from tallydesk.llm.tiles import map_tiles
from tallydesk.llm.vectors import directions, to_matrix
from tallydesk.operators.picking import top_n_per_key
from tallydesk.sources.scratch import materialize

_SAMPLE_SIZE = 512
_MIN_SAMPLED_MEMBERS = 8
_MAX_CENTRES = 8
_EPSILON = 1e-9


def _select_centres(threshold: float, drawn: pa.Table) -> pa.Table:
    unit_vectors = directions(to_matrix(drawn.sort_by("place")["embedding"]))
    centres = []
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    while (
        len(centres) < _MAX_CENTRES
        and adjacency.sum(axis=1).max() >= _MIN_SAMPLED_MEMBERS
    ):
        members = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
        centres.extend(
            directions(unit_vectors[members].sum(axis=0, keepdims=True)).tolist()
        )
        adjacency[:, members] = False
    centres_array = pa.array([centres], pa.list_(pa.list_(pa.float64())))
    return pa.table({"tile": drawn["tile"][:1], "centres": centres_array})


def _find_first_matching_centre(
    centres: Column, vector: Column, min_cosine: float
) -> Column:
    def find_position(norm: Column) -> Column:
        def is_close(centre: Column) -> Column:
            products = F.zip_with(vector, centre, lambda x, y: x / norm * y)
            return (
                F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x) >= min_cosine
            )

        return F.array_position(F.transform(centres, is_close), True)

    norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return F.when(F.size(centres) > 0, let(norm, find_position)).otherwise(0)


def with_cliques(df: DataFrame, is_eligible: Column, threshold: float) -> DataFrame:
    """Add each row's ``clique`` ID (0 for none) and the number of ``cliques`` in its ``kind``.

    Only kinds whose rows satisfy ``is_eligible`` are considered.
    """
    keyed_df = df.withColumn("tile", F.xxhash64("kind"))
    sample_df = top_n_per_key(
        keyed_df.filter(is_eligible),
        ["tile"],
        [F.xxhash64("vec_id")],
        _SAMPLE_SIZE,
        "place",
    )
    schema = "tile long, centres array<array<double>>"
    centres = materialize(
        map_tiles(sample_df, partial(_select_centres, threshold), schema)
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _EPSILON
    return keyed_df.join(centres, "tile", "left").select(
        *df.columns,
        _find_first_matching_centre(
            F.col("centres"), F.col("embedding"), half_angle_cosine
        ).alias("clique"),
        F.zeroifnull(F.array_size("centres")).alias("cliques"),
    )
