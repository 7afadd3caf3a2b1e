"""DataFrame and Column helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from Parquet in ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )


def pack_columns(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with new columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(new_columns[name].alias(name) for name in new_columns),
    )


def unpack_columns(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct and add new columns, replacing any with the same name."""
    names = rows.schema["row"].dataType.names
    original = {
        name.lower() if name.lower() in new_columns else name: F.col("row")[name]
        for name in names
    }
    return rows.select(
        *(column.alias(name) for name, column in (original | new_columns).items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` references it repeatedly or in several lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a large nested literal by passing it to the JVM as JSON in a single call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
