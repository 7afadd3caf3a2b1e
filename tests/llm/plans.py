"""Assertions on physical plans."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))


def assert_no_shuffle(df: DataFrame) -> None:
    assert not re.search(r"\bExchange", get_physical_plan(df))
