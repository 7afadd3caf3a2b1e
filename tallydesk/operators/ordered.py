"""Window functions over skewed groups that may be too large for one task.

A standard window sends a whole group to one task. Here a large group is range-partitioned into
evenly sized slices, which are processed in parallel. Only one or two rows per slice are regrouped
to propagate values across slice boundaries. The result is identical to that of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.sources.scratch import materialize

# Groups above this row count are considered skewed and justify the extra shuffles of slicing.
CROWDED_ROWS = 50_000
# With more skewed groups than this, slice all groups instead of listing the skewed ones.
MAX_LISTED_GROUPS = 1_000

_SLICE = "_slice"

Aggregate = Callable[[Column | str], Column]
# Maps each output column name to the source column for its lag or lead.
Copies = Mapping[str, str] | None


@dataclass(frozen=True, eq=False)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order``, which must have no ties."""

    keys: Sequence[Column | str]
    order: Sequence[Column | str]

    def neighbours(
        self, rows: DataFrame, before: Copies = None, after: Copies = None
    ) -> DataFrame:
        """Add lag (``before``) and lead (``after``) columns, which are null at group boundaries."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return rows.withColumns(
            {
                name: F.lag(source).over(window)
                for name, source in (before or {}).items()
            }
            | {
                name: F.lead(source).over(window)
                for name, source in (after or {}).items()
            }
        )

    def running(
        self, rows: DataFrame, aggregate: Aggregate, **values: Column
    ) -> DataFrame:
        """Add each value's running ``F.sum``, ``F.min`` or ``F.max``, including the current row."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return rows.withColumns(
            {
                name: aggregate(value).over(running_window)
                for name, value in values.items()
            }
        )


class _SlicedOrdering(Ordering):
    """An ``Ordering`` for sliced rows; ``_slice`` must be non-decreasing in sort order."""

    def neighbours(
        self, rows: DataFrame, before: Copies = None, after: Copies = None
    ) -> DataFrame:
        before, after = before or {}, after or {}
        with_neighbours = Ordering([*self.keys, _SLICE], self.order).neighbours(
            rows, {**before, "_has_before": _SLICE}, {**after, "_has_after": _SLICE}
        )
        is_slice_start = F.col("_has_before").isNull()
        is_slice_end = F.col("_has_after").isNull()
        # A group's slice boundary rows share one window partition; other rows stay in their slice.
        inner_slice = F.when(~is_slice_start & ~is_slice_end, F.col(_SLICE))
        boundary_window = Window.partitionBy(*self.keys, inner_slice).orderBy(
            *self.order
        )
        corrected_columns = {
            name: F.when(
                is_boundary, offset_fn(source).over(boundary_window)
            ).otherwise(F.col(name))
            for is_boundary, offset_fn, column_map in (
                (is_slice_start, F.lag, before),
                (is_slice_end, F.lead, after),
            )
            for name, source in column_map.items()
        }
        return with_neighbours.withColumns(corrected_columns).drop(
            "_has_before", "_has_after"
        )

    def running(
        self, rows: DataFrame, aggregate: Aggregate, **values: Column
    ) -> DataFrame:
        rows = rows.withColumns({**values, "_real": F.lit(True)})
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        # Seed each slice with a synthetic row holding the aggregate of all preceding slices.
        seed_rows = (
            rows.groupBy(*self.keys, _SLICE)
            .agg(*(aggregate(name).alias(name) for name in values))
            .withColumns(
                {name: aggregate(name).over(preceding_window) for name in values}
            )
            .withColumn("_real", F.lit(False))
        )
        with_seeds = rows.unionByName(seed_rows, allowMissingColumns=True)
        slice_ordering = Ordering([*self.keys, _SLICE], ["_real", *self.order])
        accumulated = slice_ordering.running(
            with_seeds, aggregate, **{name: F.col(name) for name in values}
        )
        return accumulated.filter("_real").drop("_real")


Step = Callable[[DataFrame, Ordering], DataFrame]


def apply_in_slices(rows: DataFrame, ordering: Ordering, transform: Step) -> DataFrame:
    """Slice every group and apply ``transform``, which must keep extra columns while windowing.

    Range partitioning gives evenly sized slices regardless of skew. They are materialized before
    use, because recomputation could produce different partition boundaries.
    """
    partitioned = rows.repartitionByRange(*ordering.keys, *ordering.order)
    sliced = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
    return transform(sliced, _SlicedOrdering(ordering.keys, ordering.order)).drop(
        _SLICE
    )


def running_sums(rows: DataFrame, ordering: Ordering, **values: Column) -> DataFrame:
    """Add running sums over groups of any size. Summing a literal 1 gives row numbers."""
    return apply_in_slices(
        rows,
        ordering,
        lambda df, sliced_ordering: sliced_ordering.running(df, F.sum, **values),
    )


def apply_with_skew_handling(
    rows: DataFrame, ordering: Ordering, transform: Step
) -> DataFrame:
    """Deduplicate rows and apply ``transform``, slicing only the skewed groups.

    This suits keys such as tickets, where nearly every group is tiny but one may be huge. The
    groups are counted first, which runs one narrow Spark job. Non-skewed groups then need a single
    shuffle for both deduplication and all windows.
    """

    def apply_unsliced(df: DataFrame) -> DataFrame:
        return transform(df.repartition(*ordering.keys).distinct(), ordering)

    def apply_sliced(df: DataFrame) -> DataFrame:
        return apply_in_slices(df.distinct(), ordering, transform)

    group_hash = F.xxhash64(*ordering.keys)
    group_sizes = rows.groupBy(group_hash.alias("group")).count()
    skewed_groups = group_sizes.filter(F.col("count") > CROWDED_ROWS).take(
        MAX_LISTED_GROUPS + 1
    )
    if not skewed_groups:
        return apply_unsliced(rows)
    if len(skewed_groups) > MAX_LISTED_GROUPS:
        return apply_sliced(rows)
    is_skewed = group_hash.isin([row["group"] for row in skewed_groups])
    return apply_unsliced(rows.filter(~is_skewed)).unionByName(
        apply_sliced(rows.filter(is_skewed))
    )
