"""Run a sequence of corpus stages as a resumable pipeline.

Each stage is published as a table with lineage metadata identifying its input. A rerun resumes
from the first stage whose metadata is missing or stale, so only the failed stage's work is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.frames import read_table
from tallydesk.sources.tables import Warehouse

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes whenever a table file is added, removed or rewritten."""
    file_hash = F.xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    file_hashes = (
        read_table(spark, data_dir, name).select(file_hash.alias("file")).distinct()
    )
    return f"{name}:{file_hashes.agg(F.bit_xor('file')).first()[0]}"


def _size(step: int, name: str, docs: DataFrame) -> DataFrame:
    return docs.agg(
        F.lit(step).alias("step"),
        F.lit(name).alias("stage"),
        F.count("*").alias("n_rows"),
        F.zeroifnull(F.sum(F.octet_length("text"))).alias("n_bytes"),
    )


def publish_stages(
    warehouse: Warehouse,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    side_tables: Sequence[str] = (),
) -> DataFrame:
    """Publish each stage's output under its name, and return the published ``funnel`` table.

    The funnel reports row counts and text bytes for the input documents (step 0) and each stage;
    both are 0 for an empty table. All stages rerun if the files of the documents or of the
    ``side_tables`` have changed. Changes to a stage's code or config are not detected and require
    a new warehouse.
    """
    spark = warehouse.spark
    docs = read_table(spark, data_dir, "documents")
    input_version = " ".join(
        _table_fingerprint(spark, data_dir, name)
        for name in ("documents", *side_tables)
    )
    metrics = [_size(0, "documents", docs)]
    for name, stage in stages:
        table = warehouse.table(name)
        if table.notes.get("source") != input_version:
            table.replace(
                stage(spark, docs, data_dir), source=input_version, edition=uuid4().hex
            )
        docs = table.read()
        input_version = table.notes["edition"]
        metrics.append(_size(len(metrics), name, docs))
    return warehouse.publish("funnel", reduce(DataFrame.unionByName, metrics)).orderBy(
        "step"
    )
