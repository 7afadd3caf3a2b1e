"""Tests that a pipeline resumes from the failed stage and reruns fully when its input changes."""

import pytest
from pyspark.sql import functions as F

from tallydesk.llm.stages import publish_stages
from tests.compare import collect_rows
from tests.llm.corpora import make_documents


def test_runs_only_incomplete_or_stale_stages(spark, warehouse, tmp_path):
    stage_calls = []

    def append_documents(*rows):
        make_documents(spark, rows).write.mode("append").parquet(
            f"{tmp_path}/documents.parquet"
        )

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            stage_calls.append(doc_id)
            return docs.filter(F.col("doc_id") != doc_id)

        return stage

    def failing_stage(spark, docs, data_dir):
        raise ConnectionError

    def run_pipeline(second_stage):
        stages = [("first", make_drop_stage(1)), ("second", second_stage)]
        return collect_rows(publish_stages(warehouse, str(tmp_path), stages))

    append_documents((1, "né"), (2, None))
    with pytest.raises(ConnectionError):
        run_pipeline(failing_stage)
    assert run_pipeline(make_drop_stage(2)) == [
        (0, "documents", 2, 3),
        (1, "first", 1, 0),
        (2, "second", 0, 0),
    ]
    assert stage_calls == [1, 2]

    append_documents((3, "late"))
    assert run_pipeline(make_drop_stage(2))[-1] == (2, "second", 1, 4)
    assert stage_calls == [1, 2, 1, 2]
    assert collect_rows(
        spark.read.parquet(f"{warehouse.path}/second").select("text")
    ) == [("late",)]
