"""Output tables stored as plain Parquet, JSON Lines or CSV directories of current rows only.

Overwriting a directory in place deletes the old data before the new data is durable. Each write is
therefore staged next to the table, logged in a commit record, and only then renamed into place::

    agent_scorecard/report_day=2023-08-31/part-....parquet
    _agent_scorecard/receipts/00000002.json
    _agent_scorecard/changes/00000002-b41d77c3/old/agent_scorecard/report_day=2023-08-31/...

If a run stops before writing the commit record, the table is unchanged. If it stops afterwards, the
pending renames are completed when a job next opens the table. Replaced files are deleted if the
same run wrote them, and are otherwise retained under ``changes``. Each table supports one writer
at a time.
"""

from __future__ import annotations

import json
import posixpath
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydesk.sources.folder import Folder
from tallydesk.sources.formats import build_reader, build_writer
from tallydesk.sources.scratch import scratch_folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _CommitRecord:
    """A table's latest commit. ``writes`` counts the writes with files in each directory."""

    number: int = 0
    staged_in: str = ""
    replaced: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    writes: dict[str, int] = field(default_factory=dict)
    file_format: str = "parquet"
    schema: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


def _partition_values(folders: Iterable[str]) -> list[str]:
    return sorted(folder.rpartition("=")[2] for folder in folders)


class Table:
    """A published table, optionally partitioned by one date or integer column.

    Writes accept ``notes``: JSON-serializable commit metadata, such as the last applied batch.
    The metadata is committed atomically with the data, so the two are always consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[Column | str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.file_format = file_format
        parent, self._name = posixpath.split(self.path)
        self._parent = Folder(spark, parent or ".")
        self._receipt = _CommitRecord()
        self._made_here: set[str] = set()
        if commit_files := self._parent.children(f"_{self._name}/receipts"):
            self._receipt = _CommitRecord(
                **json.loads(self._parent.read_text(commit_files[-1]))
            )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self._receipt.number > 0

    @property
    def notes(self) -> dict[str, Any]:
        """The accumulated commit metadata, with the latest value for each key."""
        return dict(self._receipt.notes)

    @property
    def partitions(self) -> list[str]:
        """The values of all non-empty partitions, as strings."""
        return _partition_values(self._receipt.writes)

    @property
    def last_written(self) -> list[str]:
        """The partitions written by the latest commit."""
        return _partition_values(self._receipt.written)

    def superseded(self) -> list[str]:
        """List obsolete staging directories and commit records for a retention job."""
        staging_dirs, commit_files = (
            self._parent.children(f"_{self._name}/{subdir}")
            for subdir in ("changes", "receipts")
        )
        self._require_complete()
        obsolete_dirs = [
            name for name in staging_dirs if name <= self._receipt.staged_in
        ]
        return [
            f"{self._parent.path}/{name}" for name in obsolete_dirs + commit_files[:-1]
        ]

    def partitions_of(self, rows: DataFrame) -> list[Any]:
        """Return the partition values in ``rows``, collecting only one value per partition."""
        if self.partition_by is None:
            return self.partitions
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def read(
        self, partitions: Iterable[Any] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows. The result is valid until its partitions are overwritten.

        If the table does not exist and ``like`` is given, return an empty DataFrame with its schema.
        """
        if not self.exists:
            if like is None:
                raise FileNotFoundError(f"Nothing has been published at {self.path}")
            return like.limit(0)
        self._require_complete()
        schema = StructType.fromJson(self._receipt.schema)
        paths = [
            f"{self._parent.path}/{folder}" for folder in self._folders(partitions)
        ]
        if not paths:
            null_cols = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = build_reader(self.spark, schema, self._receipt.file_format).option(
            "basePath", self.path
        )
        return reader.load(paths).select(*schema.names)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self._publish(rows, self._folders(None), notes)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[Any], **notes: Any
    ) -> None:
        """Drop ``partitions`` and append ``rows`` in one commit. Rows may target any partition."""
        self._publish(rows, self._folders(partitions), notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` to the table."""
        self._publish(rows, [], notes)

    def compact(
        self,
        min_writes: int,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Rewrite partitions with files from ``min_writes`` or more writes, applying ``condense``."""
        write_counts = self._receipt.writes
        if fragmented := _partition_values(
            folder for folder in write_counts if write_counts[folder] >= min_writes
        ):
            self.replace_partitions(condense(self.read(fragmented)), fragmented)

    def complete(self) -> None:
        """Finish any pending renames from the latest commit. Only the writer may call this."""
        if not self._is_changing():
            return
        staging_dir = self._receipt.staged_in
        for folder in self._receipt.replaced:
            if not self._parent.exists(f"{staging_dir}/old/{folder}"):
                self._parent.move(folder, f"{staging_dir}/old/{folder}")
        self._parent.move_contents(f"{staging_dir}/new", self._name)
        self._parent.move(f"{staging_dir}/new", f"{staging_dir}/emptied")

    def _is_changing(self) -> bool:
        return self.exists and self._parent.exists(f"{self._receipt.staged_in}/new")

    def _require_complete(self) -> None:
        if self._is_changing():
            raise BlockingIOError(
                f"{self.path} is being changed; if its job stopped, run it again"
            )

    def _folders(self, partitions: Iterable[Any] | None) -> list[str]:
        folders = list(self._receipt.writes)
        if partitions is None:
            return folders
        requested = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [folder for folder in folders if folder.rpartition("=")[2] in requested]

    def _write(self, rows: DataFrame, staging_dir: str) -> list[str]:
        """Write ``rows`` to ``staging_dir`` and return their target directories in the table."""
        output_path = f"{self._parent.path}/{staging_dir}"
        if self.partition_by is None:
            sorted_df = rows.orderBy(*self.sort_by) if self.sort_by else rows
            build_writer(sorted_df, self.file_format).save(output_path)
            return [self._name]
        # Rebalance to write one file per small partition and split large ones across tasks.
        rebalanced_df = rows.hint("rebalance", self.partition_by)
        sorted_df = rebalanced_df.sortWithinPartitions(self.partition_by, *self.sort_by)
        build_writer(sorted_df, self.file_format).partitionBy(self.partition_by).save(
            output_path
        )
        return [
            self._name + child.removeprefix(staging_dir)
            for child in self._parent.children(staging_dir)
        ]

    def _receipt_name(self, version: int) -> str:
        return f"_{self._name}/receipts/{version:08d}.json"

    def _publish(
        self, rows: DataFrame, replaced_dirs: list[str], notes: dict[str, Any]
    ) -> None:
        if not self.exists and self._parent.children(self._name):
            raise FileExistsError(
                f"{self.path} holds files that were not published as this table"
            )
        self.complete()
        version = self._receipt.number + 1
        staging_dir = f"_{self._name}/changes/{version:08d}-{uuid4().hex[:8]}"
        written_dirs = self._write(rows, f"{staging_dir}/new")
        retained_counts = {
            name: n
            for name, n in self._receipt.writes.items()
            if name not in replaced_dirs
        }
        write_counts = dict(Counter(retained_counts) + Counter(written_dirs))
        metadata = self.file_format, rows.schema.jsonValue(), self.notes | notes
        commit = _CommitRecord(
            version, staging_dir, replaced_dirs, written_dirs, write_counts, *metadata
        )
        self._parent.create_text(
            self._receipt_name(version), json.dumps(asdict(commit))
        )
        self._receipt = commit
        self.complete()
        self._remove_own_leftovers()
        self._made_here |= {
            *written_dirs,
            self._receipt_name(version),
        } - retained_counts.keys()

    def _remove_own_leftovers(self) -> None:
        staging_dir = self._receipt.staged_in
        replaced_dirs = set(self._receipt.replaced)
        previous_commit = {self._receipt_name(self._receipt.number - 1)}
        if replaced_dirs <= self._made_here:
            owned_dirs = {staging_dir}
        else:
            owned_dirs = {
                f"{staging_dir}/old/{folder}"
                for folder in replaced_dirs & self._made_here
            }
        for name in owned_dirs | (previous_commit & self._made_here):
            self._parent.remove(name)
        self._made_here -= replaced_dirs | previous_commit


@dataclass(frozen=True)
class Warehouse:
    """The root directory for a job's tables."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse under the shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, name: str, **table_options: Any) -> Table:
        """Open the table ``name`` for writing, passing ``table_options`` to ``Table``."""
        table = Table(self.spark, f"{self.path}/{name}", **table_options)
        table.complete()
        return table

    def publish(self, name: str, rows: DataFrame, **table_options: Any) -> DataFrame:
        """Overwrite the table ``name`` with ``rows`` and read it back from storage."""
        table = self.table(name, **table_options)
        table.replace(rows)
        return table.read()
