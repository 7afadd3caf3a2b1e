"""Queries that run the corpus operators on a data directory's full tables with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.llm import compression_classifier
from tallydesk.llm.decontamination import flag_contaminated
from tallydesk.llm.embedding_duplicates import find_embedding_components
from tallydesk.llm.frames import read_table
from tallydesk.llm.mixing import mix_sources
from tallydesk.llm.near_duplicates import find_duplicate_clusters
from tallydesk.llm.pseudonyms import pseudonymize
from tallydesk.llm.quality_rules import evaluate_document_quality
from tallydesk.llm.recipe import MIXTURE, get_pseudonym_key
from tallydesk.llm.repeated_bytes import remove_repeated_bytes
from tallydesk.llm.repeated_passages import remove_repeated_passages
from tallydesk.llm.repeats import total_length


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = compression_classifier.fit(
        docs, labels.withColumnRenamed("quality", "label")
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "margin"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every document with format-preserving pseudonyms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark)).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_replaced"),
        F.array_join("pii_kinds", ",").alias("kinds"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag all but the first per cluster."""
    clusters = find_duplicate_clusters(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages seen in earlier documents, and hash the rest."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        total_length("removed").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def byte_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in substrings seen earlier in the corpus, and hash the rest."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents and epochs that make up the standard mixture."""
    return mix_sources(read_table(spark, data_dir, "documents"), MIXTURE).drop(
        "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality metrics against thresholds for its language and source."""
    return evaluate_document_quality(read_table(spark, data_dir, "documents"))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each label's vectors by cosine similarity and keep the first per connected component."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))
