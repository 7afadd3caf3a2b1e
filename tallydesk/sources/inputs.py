"""Read and write the input tables in a data directory.

An input resolves to the table ``<name>`` if a load job has published it, and otherwise to a file
or directory named ``<name>.<format>``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydesk.sources.folder import Folder
from tallydesk.sources.formats import READ_OPTIONS, build_reader, build_writer
from tallydesk.sources.schemas import SCHEMAS
from tallydesk.sources.tables import Table


def _input_path(data_dir: str, name: str, file_format: str) -> str:
    return f"{data_dir}/{name}.{file_format}"


def read_input(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an input table with its declared schema."""
    table = Table(spark, f"{data_dir}/{name}")
    if table.exists:
        return table.read().to(StructType.fromDDL(SCHEMAS[name]))
    return build_reader(spark, SCHEMAS[name], file_format).load(
        _input_path(data_dir, name, file_format)
    )


def has_input(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> bool:
    """Return whether the input exists as raw files or as a published table."""
    has_raw_files = Folder(spark, data_dir).exists(f"{name}.{file_format}")
    return has_raw_files or Table(spark, f"{data_dir}/{name}").exists


def spread(df: DataFrame) -> DataFrame:
    """Repartition raw pages by ``page_id`` if there are fewer partitions than cores.

    JSON compresses well and parses slowly, so file sizes understate the work in a split.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, "page_id")
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def read_pages(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table of raw API pages, repartitioning it for parsing if needed."""
    return spread(read_input(spark, data_dir, name, file_format))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input directory as a streaming file source."""
    reader = spark.readStream.format(file_format).schema(SCHEMAS[name])
    reader = reader.option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.options(**READ_OPTIONS[file_format]).load(
        _input_path(data_dir, name, file_format)
    )


def append_input(
    rows: DataFrame, data_dir: str, name: str, file_format: str = "parquet"
) -> None:
    """Append ``rows`` to an input directory. The ``json`` format writes splittable JSON Lines."""
    build_writer(rows, file_format).mode("append").save(
        _input_path(data_dir, name, file_format)
    )


def prepare_delivery(rows: DataFrame, data_dir: str, name: str) -> Callable[[], None]:
    """Stage ``rows`` and return a callback that publishes them to the stream in one rename."""
    batch_id = uuid4().hex
    build_writer(rows, "parquet").save(f"{data_dir}/prepared/{batch_id}")
    data_folder = Folder(rows.sparkSession, data_dir)
    return partial(
        data_folder.move, f"prepared/{batch_id}", f"{name}.parquet/{batch_id}"
    )
