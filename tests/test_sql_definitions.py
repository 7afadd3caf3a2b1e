"""Tests that every query with a SQL definition returns exactly the same rows as DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallydesk.plans import catalog
from tallydesk.plans.definitions import load_sql_definition, has_sql_definition
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name in catalog() if has_sql_definition(name)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run a dataset's selected comparisons concurrently, as serial runs leave most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def compare(name: str) -> None:
        assert_matches_sql(
            catalog()[name](spark, data_dir), load_sql_definition(name), data_dir
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
        and item.callspec.params[request.fixturename] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    # Submit in reverse order because the streaming jobs are listed last and take the longest.
    yield {name: pool.submit(compare, name) for name in reversed(selected_queries)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
