"""Tiled joins that split arbitrarily large groups into task-sized pairs of blocks."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.sources.scratch import materialize


def assign_tiles(
    df: DataFrame, id_col: str, capacity: int, weight: Column | None = None
) -> DataFrame:
    """Assign rows to tiles so each ``left``/``right`` pair in a ``group`` shares exactly one tile.

    A row may be on both sides. Each side is hash-partitioned on ``id_col`` into blocks of about
    ``capacity`` rows, or that much total ``weight``. A ``tile`` holds one block from each side, and
    the output ``left`` and ``right`` flags give a row's sides within that tile. A small group
    produces a single tile, and a group with an empty side is dropped.
    """
    weight = F.lit(1) if weight is None else weight

    def count_blocks(side: str) -> Column:
        return F.ceil(F.sum(F.when(F.col(side), weight)) / capacity)

    shapes = df.groupBy("group").agg(
        count_blocks("left").alias("high"), count_blocks("right").alias("wide")
    )
    left, right, height, width, tile_idx = map(
        F.col, ("left", "right", "high", "wide", "place")
    )
    row, column = (F.pmod(F.xxhash64(id_col), count) for count in (height, width))
    tile_indices = F.array_union(
        F.when(left, F.sequence(row * width, (row + 1) * width - 1)).otherwise(
            F.array()
        ),
        F.when(right, F.sequence(column, height * width - 1, width)).otherwise(
            F.array()
        ),
    )
    return (
        df.join(materialize(shapes.dropna(subset=["high", "wide"])), "group")
        .withColumn("place", F.explode(tile_indices))
        .withColumns(
            {
                "tile": F.xxhash64("group", tile_idx),
                "left": left & (tile_idx - tile_idx % width == row * width),
                "right": right & (tile_idx % width == column),
            }
        )
        .drop("group", "high", "wide", "place")
    )


def map_tiles(
    tiles: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group rows by tile and apply ``work`` to each group, returning rows of ``schema``."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return work(tile)

    return tiles.groupBy("tile").applyInArrow(process_tile, schema)
