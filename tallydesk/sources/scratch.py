"""Temporary storage under the cluster's shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallydesk.session import is_local
from tallydesk.sources.folder import hadoop_location
from tallydesk.sources.formats import build_reader, build_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Thread-local Spark property, which ``run_concurrently`` propagates to its worker threads.
_SCOPE_PROPERTY = "tallydesk.scratch.scope"


def _checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then works in Spark's warehouse folder.
    """
    return f"{_checkpoint_root(spark)}/{prefix}-{uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory that is deleted when the application exits.

    Inside a ``scratch_scope``, it is deleted when the scope exits instead.
    """
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    path = (
        f"{scope_dir}/{prefix}-{uuid4().hex}"
        if scope_dir
        else scratch_folder(spark, prefix)
    )
    fs, hadoop_path = hadoop_location(spark, path)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path) and not scope_dir:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scope's temporary files on exit so long-running jobs do not accumulate them."""
    sc = spark.sparkContext
    path = scratch_folder(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        fs, hadoop_path = hadoop_location(spark, path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. Downstream steps can prune
    columns, and the planner chooses broadcast joins from the actual size instead of an estimate.
    """
    spark = rows.sparkSession
    path = f"{temporary_folder(spark, 'step')}/rows"
    build_writer(rows, "parquet").save(path)
    return build_reader(spark, rows.schema, "parquet").load(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, leaving no files behind.

    The lineage is preserved, so Spark can recompute partitions after executor loss.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
