"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne su tra pé ßo ñu vi do re 語 ban gul".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "é" * 3000,
    "a " * 400,
    "\x00 \u00a0x\r\ny",
]

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMN_NAMES = """
    row key check position positions pieces start strings salt found class_id bucket band tile
    signature fingerprint origin counts limits kept leaf rest rows last_epoch new margin chance
    label fold removed is_copy n best item_id part rendered end left right group place kind copies
    windows score rank run gram last other
""".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}at{position}"
    return " ".join(tokens)


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        if name not in df.columns
    ]
    return df.withColumns({name: F.lit("mine") for name in names})


def make_embeddings(spark: SparkSession, rows) -> DataFrame:
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>, label string")
    )
