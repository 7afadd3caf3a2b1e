"""Unicode name normalization and JSON array entry removal.

Spark has no built-in function for either, so both run as Python UDFs on Arrow batches.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Collection
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so it ships with each job and executors only need PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TOKEN_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{},]')


def fold(name: str) -> str:
    """Normalize a name to Unicode NFC and lowercase it using locale-independent rules."""
    return unicodedata.normalize("NFC", name).lower()


def normalize_names(names: Column) -> Column:
    """Apply ``fold`` to each name in an array column, once per distinct name in each batch."""

    def normalize_batch(name_lists: pa.Array) -> pa.Array:
        encoded = name_lists.values.dictionary_encode()
        normalized = pa.array(
            [fold(name) for name in encoded.dictionary.to_pylist()], pa.string()
        )
        return pa.ListArray.from_arrays(
            name_lists.offsets, normalized.take(encoded.indices)
        )

    utf8_names = F.transform(names, lambda name: F.make_valid_utf8(name))
    return F.arrow_udf(normalize_batch, "array<string>")(utf8_names)


def _find_array_delimiters(body: str, array_key: str) -> list[int]:
    """Return the bracket and comma offsets of the last top-level array named ``array_key``."""
    depth = 0
    current_key = ""
    in_target_array = False
    offsets = []
    for token in _JSON_TOKEN_PATTERN.finditer(body):
        char = body[token.start()]
        if char == '"':
            current_key = token[0] if depth == 1 else current_key
        elif char in "[{":
            depth += 1
            if depth == 2 and (in_target_array := json.loads(current_key) == array_key):
                offsets = [token.start()]
        else:
            if depth == 2 and in_target_array:
                offsets.append(token.start())
            depth -= char != ","
    return offsets


def remove_json_entries(body: str, array_key: str, positions: Collection[int]) -> str:
    """Remove the entries at the 1-based ``positions`` from an array in a valid JSON object.

    Slices the string instead of parsing and reserializing it, so all other values are preserved
    verbatim.
    """
    offsets = _find_array_delimiters(body, array_key)
    entry_spans = enumerate(pairwise(offsets), start=1)
    retained = (
        body[start + 1 : end]
        for pos, (start, end) in entry_spans
        if pos not in positions
    )
    return body[: offsets[0] + 1] + ",".join(retained) + body[offsets[-1] :]


def remove_json_entries_column(
    body: Column, array_key: str, positions: Column
) -> Column:
    """Apply ``remove_json_entries`` to columns. Bodies with null ``positions`` stay in the JVM."""

    def remove_entries_batch(bodies: pa.Array, position_lists: pa.Array) -> pa.Array:
        rows = zip(bodies.to_pylist(), position_lists.to_pylist(), strict=True)
        return pa.array(
            [
                text and remove_json_entries(text, array_key, set(pos))
                for text, pos in rows
            ],
            "string",
        )

    udf_input = F.when(positions.isNotNull(), F.make_valid_utf8(body))
    return F.coalesce(
        F.arrow_udf(remove_entries_batch, "string")(udf_input, positions), body
    )
