"""Tests for the corpus pipeline and queries on synthetic cases, empty tables and sample data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallydesk.llm import queries
from tallydesk.llm.chat import format_conversations, audit_conversations
from tallydesk.llm.frames import SCHEMAS, read_table
from tallydesk.llm.url_filter import UrlModel, classify_urls
from tallydesk.sources.scratch import materialize
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.corpora import apply_random_edits, prose, table, with_conflicting_columns

# Dummy credit card number.
CARD_NUMBER = "4111111111111111"


def write_data_folder(spark, data_dir: Path, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        table(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory) -> str:
    return write_data_folder(spark, tmp_path_factory.mktemp("no-corpus"))


def test_each_stage_drops_or_transforms_expected_documents(spark, tmp_path):
    benchmark_text = prose(99, 30)
    texts = {n: prose(n, 150) for n in range(20)} | {
        20: prose(20, 60_000),
        None: prose(21, 150),
    }
    texts |= {
        30: None,
        31: "",
        32: "buy now " * 80,
        33: prose(33, 150).replace(" ", " | "),
    }
    texts |= {
        40: texts[1],
        41: apply_random_edits(texts[2], 1, 1),
        50: f"{prose(50, 100)} {benchmark_text}",
    }
    texts |= {n: f"{prose(n, 100)} {CARD_NUMBER}" for n in (60, 61)}
    rows = [
        (n, text, None, "src1", None) for n, text in [*texts.items(), (3, texts[3])]
    ]
    data_dir = write_data_folder(
        spark, tmp_path, documents=rows, benchmark=[(1, benchmark_text)]
    )
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))

    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    dropped_ids = []
    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, data_dir))
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        assert docs.dtypes == input_dtypes
        dropped_ids.append(remaining_ids - set(rows_by_id))
        remaining_ids = set(rows_by_id)
    assert dropped_ids == [{30, 31, 32, 33}, {40, 41, None}, {50}, set()]
    assert docs.count() == len(rows_by_id) and rows_by_id[0].text == texts[0]
    assert rows_by_id[60].text[-16:] == rows_by_id[61].text[-16:] != CARD_NUMBER
    assert rows_by_id[60].n_chars == len(texts[60])
    total_tokens = sum(len(row.text.split()) for row in rows_by_id.values())
    assert (
        mix_stage(spark, docs, data_dir).agg(F.sum("tokens_used")).first()[0]
        == total_tokens
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.pseudonymized_documents,
        queries.near_duplicate_classes,
        queries.benchmark_contamination,
        queries.passage_removals,
        queries.byte_removals,
        queries.source_mixture,
        queries.quality_verdicts,
        queries.embedding_classes,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []


def test_publish_requires_pseudonymization_secret(spark, tmp_path):
    with pytest.raises(ValueError, match="pseudonyms.secret"):
        corpus_pipeline.publish(spark, f"{tmp_path}/raw", f"{tmp_path}/corpus")
    assert not any(tmp_path.iterdir())


def test_empty_pages_and_conversations_return_no_rows(spark, no_corpus):
    assert (
        classify_urls(
            read_table(spark, no_corpus, "pages"), UrlModel((0.0, 0.0))
        ).collect()
        == []
    )
    turns = read_table(spark, no_corpus, "conversations")
    assert audit_conversations(format_conversations(turns)).collect() == []


@pytest.mark.parametrize("query", [queries.passage_removals, queries.embedding_classes])
def test_queries_match_reference_sql(spark, sample_dir, query):
    sql = Path(queries.__file__).with_name(f"{query.__name__}.sql").read_text()
    with connect_duckdb(sample_dir) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).fetchall()
    assert_same_rows(query(spark, sample_dir), expected)


def test_quality_scores_predict_held_out_labels(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.95 * len(rows) > 0
