"""DuckDB SQL reference implementations of the queries, used to cross-check the Spark code.

Each ``.sql`` file is named after the result it computes and references the input tables by name.
A ``${name}`` placeholder expands to the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition."""
    return name in _FILES


def load_sql_definition(name: str) -> str:
    """Load the SQL for ``name``, expanding placeholders recursively."""
    sql = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql_definition(match[1]), sql)
