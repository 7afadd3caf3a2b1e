"""Top-N selection and deduplication without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_number(keys: Sequence[str], *order_by: Column | str) -> Column:
    """Return the 1-based row number per key. Groups must be small unless a limit is applied."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies a limit on ``row_number`` before the shuffle (a partial
    ``WindowGroupLimit``), so each task shuffles at most ``n`` rows per key.
    """
    return df.withColumn(rank_col, row_number(keys, *order_by)).filter(
        F.col(rank_col) <= n
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Nulls sort lowest, and null keys match."""
    descending_order = [F.desc_nulls_last(column) for column in order_by]
    return top_n_per_key(df, keys, descending_order, 1, "_age").drop("_age")


def with_group_size(
    df: DataFrame, population: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Add each key's row count in ``population`` as ``size_col``, using a null-safe join."""
    join_key = F.struct(*keys).alias("_group")
    sizes = (
        population.groupBy(*keys)
        .agg(F.count("*").alias(size_col))
        .select(join_key, size_col)
    )
    return df.select("*", join_key).join(sizes, "_group").drop("_group")
