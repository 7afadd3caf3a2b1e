"""Parse and validate landed API pages for downstream jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.session import run_concurrently
from tallydesk.sources import pages
from tallydesk.sources.inputs import read_input, spread
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import Warehouse


class InvalidPagesError(RuntimeError):
    """Raised when invalid pages are found in strict mode."""


def _parse_pages(raw_pages: DataFrame, source: pages.PageSource) -> DataFrame:
    return pages.drop_usable_bodies(pages.judge_pages(spread(raw_pages), source))


class PageIngestor:
    """Ingest the pages in one folder. Each source is parsed once, on first access.

    Invalid pages are written to ``quarantine/<source>`` in the warehouse with their validation
    status and raw body. In ``strict`` mode, the ingestor then raises ``InvalidPagesError`` instead
    of skipping them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        pages_dir: str,
        file_format: str = "parquet",
        strict: bool = False,
    ) -> None:
        self.warehouse = warehouse
        self.pages_dir = pages_dir
        self.file_format = file_format
        self.strict = strict
        self._judged: dict[pages.PageSource, DataFrame] = {}

    def judged(self, source: pages.PageSource) -> DataFrame:
        """Return every page of ``source`` with its validation status and typed entries."""
        if source not in self._judged:
            raw_pages = read_input(
                self.warehouse.spark, self.pages_dir, source.name, self.file_format
            )
            parsed_pages = self._judge(raw_pages, source)
            self._quarantine(pages.rejected_pages(parsed_pages), source)
            self._judged[source] = parsed_pages
        return self._judged[source]

    def judge_all(self, *sources: pages.PageSource) -> list[DataFrame]:
        """Parse and validate several sources concurrently."""
        return run_concurrently(
            self.warehouse.spark, [partial(self.judged, source) for source in sources]
        )

    def queues(self) -> DataFrame:
        """Return the latest listing of standard queues."""
        return pages.queues_from_pages(self.judged(pages.QUEUE_PAGES))

    def agents(self) -> DataFrame:
        """Return the latest listing of phone agents."""
        return pages.agents_from_pages(self.judged(pages.AGENT_PAGES))

    def metrics(self) -> DataFrame:
        """Return the most recently reported hourly phone metrics."""
        return pages.metrics_from_pages(self.judged(pages.METRIC_PAGES))

    def tickets(self) -> DataFrame:
        """Return the latest fetched snapshot of each ticket."""
        return pages.tickets_from_pages(self.judged(pages.ISSUE_PAGES))

    def _judge(self, raw_pages: DataFrame, source: pages.PageSource) -> DataFrame:
        return materialize(_parse_pages(raw_pages, source))

    def _quarantine(self, invalid_pages: DataFrame, source: pages.PageSource) -> None:
        table = self.warehouse.table(f"quarantine/{source.name}")
        table.replace(invalid_pages)
        if self.strict and (count := table.read().count()):
            raise InvalidPagesError(
                f"{count} of the {source.name} are unusable; see {table.path}"
            )


class IncrementalPageIngestor(PageIngestor):
    """Incrementally ingest an append-only folder in which a ``page_id`` is never reused.

    Parsed pages are stored in ``pages/<source>`` in the warehouse, so a run parses only new pages.
    """

    def _judge(self, raw_pages: DataFrame, source: pages.PageSource) -> DataFrame:
        table = self.warehouse.table(f"pages/{source.name}")
        if table.exists:
            processed_ids = table.read().select("page_id")
            new_pages = raw_pages.join(processed_ids, "page_id", "left_anti")
            min_new_id = new_pages.agg(F.min("page_id")).first()[0]
            if min_new_id is None:
                return table.read()
            # IDs increase as pages land, so this lower bound lets the scan skip old page bodies.
            raw_pages = new_pages.filter(F.col("page_id") >= min_new_id)
        table.append(_parse_pages(raw_pages, source))
        return table.read()
