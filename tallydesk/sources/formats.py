"""Supported file formats and their read/write options for lossless round trips."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}
_CSV_DIALECT = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    # Without a limit, millions of narrow rows would fit in one row group, read by a single task.
    "parquet": {"parquet.block.row.count.limit": "200000"},
    "json": _TIMESTAMP_OPTIONS,
    "csv": _CSV_DIALECT,
}
READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    # Nulls are written as empty fields and empty strings as "". Spark reads both as null by
    # default, so set nullValue to a random sentinel that no file contains.
    "csv": {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "multiLine": "true",
        "nullValue": uuid4().hex,
    },
}
FORMATS = tuple(WRITE_OPTIONS)


def build_reader(
    spark: SparkSession, schema: StructType | str, file_format: str
) -> DataFrameReader:
    """Build a reader that uses an explicit schema and fails on malformed records."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**READ_OPTIONS[file_format])
    )


def build_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Build a writer whose output ``build_reader`` reads back losslessly."""
    return df.write.format(file_format).options(**WRITE_OPTIONS[file_format])
