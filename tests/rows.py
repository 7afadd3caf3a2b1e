"""Helpers for building test input data."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallydesk.config import PROJECT_ID, TIMEZONE
from tallydesk.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_local_time(local_time: str | None, fold: int = 0) -> datetime | None:
    """Parse a time in the report time zone to UTC; ``fold=1`` picks the later ambiguous time."""
    if local_time is None:
        return None
    local_dt = datetime.fromisoformat(local_time).replace(
        tzinfo=ZoneInfo(TIMEZONE), fold=fold
    )
    return local_dt.astimezone(timezone.utc)


def _arrow_table(schema: str, rows: list) -> pa.Table:
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_dataframe(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts, filling missing fields with null.

    ``schema`` is a flat DDL string or the name of an input table.
    """
    return spark.createDataFrame(_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write each named input table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_ticket(key: str, **values) -> dict:
    """Build a ticket or ticket update in the default project; timestamps are local time strings."""
    timestamp_cols = {"created", "updated", "resolved", "received_at"}
    parsed = {
        name: parse_local_time(value) if name in timestamp_cols else value
        for name, value in values.items()
    }
    return {"ticket_key": key, "project": PROJECT_ID, **parsed}


def make_issue(key: str | None, **fields) -> dict:
    """Build a tracker API payload for an issue in the default project."""
    return {"key": key, "fields": {"project": {"id": PROJECT_ID}, **fields}}


def make_page(
    page_id: int,
    body: dict | str | None,
    fetched: str = "2023-09-01 07:00",
    **overrides,
) -> dict:
    """Build a raw API response row with the columns of all four page tables."""
    return {
        "page_id": page_id,
        "search_id": 1,
        "search_field": "created",
        "start_at": 0,
        "http_status": 200,
        "hour_start": parse_local_time("2023-08-31 09:00"),
        "fetched_at": parse_local_time(fetched),
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **overrides,
    }
