"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tallydesk.sources.tables import Table


class SimulatedFailure(RuntimeError):
    """The job was stopped by the test."""


@contextmanager
def stopped_while_writing(table_name: str) -> Iterator[None]:
    """Inject a failure between the table's write and commit, and assert that the block raises."""
    original_write = Table._write

    def write_then_fail(table: Table, *args):
        result = original_write(table, *args)
        if table.path.endswith(table_name):
            raise SimulatedFailure("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_then_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
