"""Tests for published tables, their file formats and the shared checkpoint directory."""

from __future__ import annotations

import csv
from datetime import date, datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallydesk.sources.folder import Folder, hadoop_location
from tallydesk.sources.keyed import with_key_block
from tallydesk.sources.scratch import materialize, scratch_folder, temporary_folder
from tallydesk.sources.tables import Table
from tests.compare import assert_same_rows, collect_rows
from tests.rows import make_dataframe

MON, TUE, WED = (date(2023, 8, day) for day in (21, 22, 23))
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "\n",
    "\\",
    '\\"',
]
EDGE_CASE_TEXTS += [
    "null",
    "\\N",
    "#a",
    "\x00",
    "﻿a",
    " 商会 ",
    "\U0001f600",
    "x" * 100_000,
]


def days(spark, *rows):
    return make_dataframe(spark, "day date, n int", list(rows))


@pytest.mark.parametrize("file_format", ["csv", "json"])
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.none() | st.text() | st.text(alphabet=' ,"\\\r\n#a'),
            st.none()
            | st.datetimes(datetime(1800, 1, 1), timezones=st.just(timezone.utc)),
            st.none() | st.floats(),
        ),
        min_size=25,
    )
)
@example(rows=[(text, None, None) for text in EDGE_CASE_TEXTS])
def test_text_formats_round_trip_losslessly(spark, tmp_path_factory, file_format, rows):
    table = Table(
        spark, str(tmp_path_factory.mktemp("export")), file_format=file_format
    )
    rows = [(*row, row[0]) for row in rows]
    table.replace(
        make_dataframe(spark, "first string, at timestamp, x double, last string", rows)
    )
    assert_same_rows(table.read(), rows)


def test_csv_output_is_readable_by_standard_parser(spark, warehouse):
    texts = [
        'say "hi", twice',
        "two\nlines",
        "carriage\rreturn",
        "both\r\nkinds",
        " padded ",
    ]
    table = warehouse.table("export", file_format="csv")
    table.replace(
        make_dataframe(spark, "n int, text string", list(enumerate(texts))).coalesce(1)
    )
    (path,) = Path(table.path).glob("*.csv")
    with path.open(newline="") as csv_file:
        assert [record["text"] for record in csv.DictReader(csv_file)] == texts


def test_replace_partitions_preserves_other_partitions_and_drops_empty_ones(
    spark, warehouse
):
    table = warehouse.table("t", partition_by="day")
    table.replace(days(spark, (MON, 1), (TUE, 2), (WED, 3), (None, 4)))
    monday_files = table.read([MON]).inputFiles()
    table.replace_partitions(days(spark, (TUE, 20)), [TUE, WED, None])

    assert_same_rows(warehouse.table("t").read(), [(MON, 1), (TUE, 20)])
    assert table.read([MON]).inputFiles() == monday_files
    assert_same_rows(spark.read.parquet(table.path), [(1, MON), (20, TUE)])


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_writer_deletes_only_its_own_superseded_files(spark, warehouse, partition_by):
    def read_stored_values():
        files = Path(warehouse.path).rglob("*.parquet")
        return sorted(
            n for file in files for n in pq.ParquetFile(file).read()["n"].to_pylist()
        )

    warehouse.table("t", partition_by=partition_by).replace(days(spark, (MON, 0)))
    table = warehouse.table("t", partition_by=partition_by)
    table.append(days(spark, (MON, 1)))
    for value in (2, 3, 4):
        table.replace(days(spark, (MON, value)))
    assert collect_rows(spark.read.parquet(table.path).select("n")) == [(4,)]
    assert read_stored_values() == [0, 1, 4]
    assert [Path(path).parent.name for path in table.superseded()] == [
        "changes",
        "receipts",
    ]


def test_replace_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="not published"):
        Table(spark, str(tmp_path)).replace(days(spark, (MON, 1)))


@pytest.mark.parametrize("renames", range(1, 6))
def test_writer_recovers_commit_interrupted_between_renames(
    spark, warehouse, monkeypatch, renames
):
    table = warehouse.table("t", partition_by="day")
    table.replace(days(spark, (MON, 1), (TUE, 2)))
    original_move = Folder.move
    allowed_renames = iter(range(renames))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder, "move", lambda *args: (next(allowed_renames), original_move(*args))
        )
        table.replace(days(spark, (TUE, 20), (WED, 30)))
    with pytest.raises(BlockingIOError, match="run it again"):
        Table(spark, table.path).read()
    assert_same_rows(warehouse.table("t").read(), [(TUE, 20), (WED, 30)])
    assert_same_rows(spark.read.parquet(table.path), [(20, TUE), (30, WED)])


def test_failed_write_leaves_data_and_metadata_unchanged(spark, warehouse):
    warehouse.table("t").replace(days(spark, (MON, 1)), batch=1)
    failing_df = (
        days(spark, (TUE, 2))
        .repartition(1)
        .withColumn("n", F.raise_error("lost").cast("int"))
    )
    with pytest.raises(PySparkException):
        warehouse.table("t").replace(failing_df, batch=2)

    table = warehouse.table("t")
    assert (collect_rows(table.read()), table.notes) == ([(MON, 1)], {"batch": 1})
    assert table.superseded() == [], "an unpublished write could still be under way"
    table.append(days(spark, (WED, 3)))
    assert_same_rows(table.read(), [(MON, 1), (WED, 3)])


def test_table_can_be_overwritten_from_its_own_data(spark, warehouse):
    original_df = warehouse.publish("t", days(spark, (MON, 1)))
    updated_df = warehouse.publish("t", original_df.withColumn("n", F.col("n") + 1))
    assert collect_rows(updated_df) == [(MON, 2)]


def test_empty_table_preserves_schema_and_missing_table_raises(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()
    warehouse.publish("t", days(spark), partition_by="day")
    assert warehouse.table("t").read().dtypes == [("day", "date"), ("n", "int")]


def test_concurrent_writer_is_rejected(spark, warehouse):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    first_writer.replace(days(spark, (MON, 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(days(spark, (MON, 2)))


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_many_appends_are_compacted(spark, warehouse, partition_by):
    table = warehouse.table("t", partition_by=partition_by)
    for value in range(4):
        table.append(days(spark, (MON, value)))
        table.compact(min_writes=3, condense=lambda df: df.coalesce(1))
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(table.read(), [(MON, value) for value in range(4)])


def test_recent_tickets_map_to_few_key_blocks_at_any_scale(spark):
    def get_key_blocks(*keys):
        tickets_df = make_dataframe(
            spark, "ticket_key string", [(key,) for key in keys]
        )
        return [block for _, block in collect_rows(with_key_block(tickets_df))]

    assert get_key_blocks("HD-1", "BIL-999999", "HD-1500000") == [0, 0, 1]
    non_numeric_key_blocks = set(get_key_blocks("", *"abcdefghijklmnopqrstuvwxyz"))
    assert len(non_numeric_key_blocks) > 10 and max(non_numeric_key_blocks) < 0
    older_block, newest_block, huge_key_block = get_key_blocks(
        f"HD-{99 * 10**10}", f"HD-{10**12}", "HD-" + "9" * 40
    )
    assert (
        newest_block - older_block <= 6
        and newest_block < 4_000
        and huge_key_block < 8_000
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_only_new_temporary_folder_is_marked_delete_on_exit(spark):
    fs, temp_path = hadoop_location(spark, temporary_folder(spark, "step"))
    assert fs.cancelDeleteOnExit(temp_path)
    assert not fs.cancelDeleteOnExit(temp_path.getParent())


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "/tables"}, sparkContext=context
        )

    assert scratch_folder(make_stub_session("local[2]"), "step").startswith(
        "/tables/checkpoints/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn"), "step")
