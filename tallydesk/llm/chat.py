"""Render conversations as round-trip-validated training text, using only built-in functions.

The grammar is::

    conversation = { "<|im_start|>" role newline content "<|im_end|>" newline }

where neither role nor content contains ``<|``. Each turn is rendered, parsed back and compared with
its source. On a mismatch, it is rendered again at the next escape level until the two match. This
leaves ordinary text unchanged and prevents content from injecting another turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.llm.frames import let

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# The parser always reverses these three escapes, in this order.
_CONTROL_ESCAPE = ("<|", "&lt;|")
_NEWLINE_ESCAPE = ("\n", "&#10;")
_AMPERSAND_ESCAPE = ("&", "&amp;")

# The (role, content) escapes for each attempt. The last level always round-trips.
_ESCAPE_LEVELS = (
    ((), ()),
    ((_CONTROL_ESCAPE, _NEWLINE_ESCAPE), (_CONTROL_ESCAPE,)),
    (
        (_AMPERSAND_ESCAPE, _CONTROL_ESCAPE, _NEWLINE_ESCAPE),
        (_AMPERSAND_ESCAPE, _CONTROL_ESCAPE),
    ),
)

# Each match is anchored to the end of the previous one, and the atomic group prevents backtracking.
_TURN_PATTERN = rf"(?s)\G{re.escape(TURN_START)}(?>(.*?)(?=<\|)){re.escape(TURN_END)}"


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for literal, entity in escapes:
        text = F.replace(text, F.lit(literal), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    """Restore the original text of a rendered role or content."""
    for literal, entity in (_CONTROL_ESCAPE, _NEWLINE_ESCAPE, _AMPERSAND_ESCAPE):
        text = F.replace(text, F.lit(entity), F.lit(literal))
    return text


def parse_turns(rendered: Column) -> Column:
    """Parse the ``role`` and ``text`` of each turn, stopping at the first grammar violation."""

    def parse_turn(fields: Column) -> Column:
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(F.get(fields, 1)).alias("text")
        )

    bodies = F.regexp_extract_all(rendered, F.lit(_TURN_PATTERN), 1)
    return F.transform(bodies, lambda body: let(F.split(body, "\n", 2), parse_turn))


def _validate_round_trip(turns: Column, rendered: Column) -> Column:
    return let(rendered, lambda text: F.when(parse_turns(text) == turns, text))


def _render_turn(turn: Column) -> Column:
    attempts = (
        F.concat(
            F.lit(TURN_START),
            _escape(turn["role"], role_escapes),
            F.lit("\n"),
            _escape(turn["text"], text_escapes),
            F.lit(TURN_END),
        )
        for role_escapes, text_escapes in _ESCAPE_LEVELS
    )
    return F.coalesce(
        *(_validate_round_trip(F.array(turn), attempt) for attempt in attempts)
    )


def extract_loss_span_texts(rendered: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in a loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        span_bytes = F.substring(data, span["start"] + 1, span["end"] - span["start"])
        return unescape(span_bytes.cast("string"))

    encoded = rendered.cast("binary")
    return let(
        encoded,
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Render conversations as rows of ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    The spans are the half-open UTF-8 byte ranges of the content of ``trained_role`` turns. Part
    ``n`` starts at turn number ``n * turns_per_part``, so no conversation has to fit in a single
    task. Concatenating the parts in order gives the full text.

    Every input row is a turn, including duplicates. Ties in ``turn`` are broken by role and text.
    Rows with a null ``turn`` come last, in a null ``part``. A null role or text is treated as
    empty, invalid UTF-8 is replaced, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored. Text is never truncated, and empty input produces no rows.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(x, F.lit(""))).alias(x) for x in ("role", "text")
    )
    rendered = turns.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        F.struct(role, text).alias("source"),
    ).withColumn("rendered", _render_turn(F.col("source")))

    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "source")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn_size = F.octet_length("rendered")
    end = F.col("end")
    header_size = F.octet_length(F.substring_index("rendered", "\n", 1)) + 1
    content_span = F.struct(
        (end - turn_size + header_size).alias("start"),
        (end - len(TURN_END)).alias("end"),
    )
    loss_span = F.when(F.col("source.role") == trained_role, content_span).alias("loss")
    parts = (
        rendered.withColumn("end", F.sum(turn_size).over(cumulative_window).cast("int"))
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(end, "source", "rendered", loss_span))
            ).alias("turns")
        )
    )
    validated_text = _validate_round_trip(
        F.col("turns.source"), F.array_join("turns.rendered", "")
    )
    round_trip_error = F.raise_error(
        F.format_string("conversation %s does not parse back", "conv_id")
    )
    return parts.select(
        "conv_id",
        "part",
        F.coalesce(validated_text, round_trip_error).alias("text"),
        F.array_compact("turns.loss").alias("loss_spans"),
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's parsed turns and loss text.

    Hashing is sequential, so unlike formatting, this audit needs each conversation in one task.
    """
    part = F.struct(
        F.col("part").isNull(),
        "part",
        parse_turns(F.col("text")).alias("turns"),
        F.array_join(
            extract_loss_span_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("trained"),
    )
    conversations = formatted.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = F.flatten("parts.turns")
    loss_text = F.array_join("parts.trained", "")
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return conversations.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
