"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query passes the tables in a data directory to operators and jobs, using the default rules and
the dates in ``schedule``. Queries that publish tables write to a new directory in the shared
scratch space. If a query can be expressed in SQL, a ``.sql`` file of the same name sits next to it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallydesk.plans import (
    assignees,
    audits,
    backlog,
    estimates,
    history,
    live,
    loads,
    phone,
    predictions,
    reports,
    tickets,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    reports,
    loads,
    audits,
    backlog,
    tickets,
    assignees,
    history,
    phone,
    live,
    estimates,
    predictions,
    upkeep,
)


def catalog() -> dict[str, Query]:
    """Return all queries (the public functions defined in the topic modules), keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
