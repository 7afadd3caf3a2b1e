"""Build a training data mixture from raw documents in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, regardless of their names. Every stage processes
full texts of any length and returns no rows for empty input. Run as a script to publish all
stages::

    spark-submit --properties-file secrets.conf corpus_pipeline.py --data raw --out corpus
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm.decontamination import drop_contaminated
from tallydesk.llm.frames import read_table
from tallydesk.llm.mixing import mix_sources
from tallydesk.llm.near_duplicates import drop_near_duplicates
from tallydesk.llm.pseudonyms import pseudonymize
from tallydesk.llm.quality_rules import drop_low_quality
from tallydesk.llm.recipe import PSEUDONYM_KEY_CONF, MIXTURE, get_pseudonym_key
from tallydesk.llm.stages import publish_stages
from tallydesk.session import build_session
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import Warehouse


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive and outlier documents. Null and empty texts count as short.

    Values equal to a threshold pass. A null language or source forms its own group. Rows are
    evaluated individually, so duplicates and rows with a null id are kept if their text passes.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster.

    The similarity threshold is inclusive. All null and empty texts form one cluster. Only one row
    is kept per id, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, and rows with a null id.

    The similarity threshold is inclusive. Null and empty texts are kept, and nothing is dropped if
    the benchmark is empty. Rows that share an id are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars``. No rows are dropped.

    Null and empty texts are unchanged, and a null text has a null length. Duplicate rows get the
    same pseudonyms.
    """
    pseudonymized_df = pseudonymize(docs, get_pseudonym_key(spark), kinds_column=None)
    return pseudonymized_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target weights, returning one row per document and epoch.

    Null and empty texts are never sampled. A null language or source forms its own node in the
    mixture. Rows with the same id, including null, rank equally and are sampled together. Added
    columns overwrite existing columns of the same name.
    """
    return mix_sources(docs, MIXTURE)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", protect_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared Parquet files."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publish the stages missing from ``out_dir`` and return the corpus size after each stage.

    Requires a configured pseudonym key, since a production corpus must not use the public test key.
    """
    if not spark.conf.get(PSEUDONYM_KEY_CONF, None):
        raise ValueError(f"set {PSEUDONYM_KEY_CONF} to the key of the pseudonyms")
    return publish_stages(
        Warehouse(spark, out_dir), data_dir, STAGES, side_tables=["benchmark"]
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``publish`` from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the stages; reuse it to resume"
    )
    args = parser.parse_args(argv)
    publish(build_session("corpus pipeline"), args.data, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
