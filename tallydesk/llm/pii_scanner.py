"""Split text into PII and non-PII segments using only built-in Spark functions.

A candidate is extracted at every position where a pattern matches, even inside another candidate.
All candidates are validated first, and invalid ones are retried with trailing words removed.
Overlaps then resolve to the leftmost valid match, so an invalid candidate never hides a valid one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.frames import let
from tallydesk.llm.pii_formats import UNVALIDATED, PiiFormat

# A match must not be part of a longer word or decimal number, but a time may follow a date.
_LEFT_BOUNDARY_PATTERN = r"(?<![0-9A-Za-z])(?:(?<!\d\.)|(?!\d))"
_RIGHT_BOUNDARY_PATTERN = r"(?:(?![0-9A-Za-z]|(?<=\d)\.\d)|(?=T\d\d:))"
_TAKEN, _PASSED = "x", "-"


def _build_segment(text: Column, format_idx: Column | None = None) -> Column:
    return F.struct(text.alias("text"), F.lit(format_idx).cast("int").alias("format"))


def _match_first_format(text: Column, formats: Mapping[int, PiiFormat]) -> Column:
    """Return ``text`` as a segment tagged with the first format it is valid in, if any."""
    matching_indices = (
        F.when(
            text.rlike(rf"^(?:{fmt.pattern})\z"), F.when(fmt.is_valid(text), format_idx)
        )
        for format_idx, fmt in formats.items()
    )
    return _build_segment(text, F.coalesce(*matching_indices))


def _find_longest_match(candidate: Column, formats: Mapping[int, PiiFormat]) -> Column:
    def keep_first_valid(best: Column, text: Column) -> Column:
        return F.when(
            best["format"].isNull(), _match_first_format(text, formats)
        ).otherwise(best)

    words = F.split(candidate, " ")
    prefixes = F.transform(
        F.sequence(F.size(words), F.lit(1)),
        lambda n: F.array_join(F.slice(words, 1, n), " "),
    )
    return F.aggregate(prefixes, _build_segment(candidate), keep_first_valid)


def _select_non_overlapping_matches(matches: Column, spans: Column) -> Column:
    """Return the indices of valid, non-overlapping matches, selected greedily from the left."""

    def build_state(covered: Column, marks: Column) -> Column:
        return F.struct(covered.alias("covered"), marks.alias("marks"))

    def update_state(acc: Column, i: Column) -> Column:
        is_selected = (acc["covered"] <= 0) & matches[i]["format"].isNotNull()
        covered = F.when(is_selected, F.length(matches[i]["text"])).otherwise(
            acc["covered"]
        )
        mark = F.when(is_selected, _TAKEN).otherwise(_PASSED)
        return build_state(covered - F.length(spans[i]), F.concat(acc["marks"], mark))

    indices = F.sequence(F.lit(0), F.size(matches) - 1)
    marks = F.aggregate(indices, build_state(F.lit(0), F.lit("")), update_state)[
        "marks"
    ]
    return F.array_compact(
        F.transform(F.split(marks, ""), lambda x, i: F.when(x == _TAKEN, i))
    )


def _split_into_segments(
    leading_text: Column, matches: Column, spans: Column
) -> Column:
    """Return the selected matches and surrounding text. A span runs from one candidate to the next."""

    def split_at_matches(selected_indices: Column) -> Column:
        def concat_spans(start: Column, next_rank: Column | int) -> Column:
            end = F.coalesce(F.get(selected_indices, next_rank), F.size(spans))
            parts = F.transform(F.sequence(start, end - 1), lambda i: spans[i])
            return F.when(start < end, F.array_join(parts, "")).otherwise("")

        def build_segment_pair(match_idx: Column, rank: Column) -> Column:
            trailing_text = F.substr(
                concat_spans(match_idx, rank + 1),
                F.length(matches[match_idx]["text"]) + 1,
            )
            return F.array(matches[match_idx], _build_segment(trailing_text))

        leading_segment = _build_segment(
            F.concat(leading_text, concat_spans(F.lit(0), 0))
        )
        return F.concat(
            F.array(leading_segment),
            F.flatten(F.transform(selected_indices, build_segment_pair)),
        )

    return let(_select_non_overlapping_matches(matches, spans), split_at_matches)


def _scan(text: Column, formats: Mapping[int, PiiFormat], validated: bool) -> Column:
    alternation = "|".join(fmt.pattern for fmt in formats.values())
    # If a candidate can fail validation, consume only its first character so others can start in it.
    consumed = "." if validated else r"\1"
    pattern = f"{_LEFT_BOUNDARY_PATTERN}(?=({alternation}){_RIGHT_BOUNDARY_PATTERN}){consumed}"
    match_fn = _find_longest_match if validated else _match_first_format

    def build_span(candidate: Column, gap: Column) -> Column:
        return F.concat(F.substring(candidate, 1, 1) if validated else candidate, gap)

    def segment_text(candidates: Column) -> Column:
        def assemble_segments(gaps: Column) -> Column:
            scan_result = F.struct(
                F.transform(candidates, lambda x: match_fn(x, formats)).alias("values"),
                F.transform(candidates, lambda x, i: build_span(x, gaps[i + 1])).alias(
                    "pieces"
                ),
            )
            return let(
                scan_result,
                lambda result: _split_into_segments(
                    gaps[0], result["values"], result["pieces"]
                ),
            )

        unsplit = F.array(_build_segment(text))
        return F.when(
            F.size(candidates) > 0, let(F.split(text, pattern), assemble_segments)
        ).otherwise(unsplit)

    return let(F.regexp_extract_all(text, F.lit(pattern), 1), segment_text)


def _refine_segments(
    segments: Column, formats: Sequence[PiiFormat], tier: int
) -> Column:
    tier_formats = {
        format_idx: fmt for format_idx, fmt in enumerate(formats) if fmt.tier == tier
    }

    def split_segment(segment: Column) -> Column:
        scanned = _scan(segment["text"], tier_formats, validated=tier != UNVALIDATED)
        return F.when(segment["format"].isNull(), scanned).otherwise(F.array(segment))

    return F.flatten(F.transform(segments, split_segment))


def with_segments(
    df: DataFrame, text: Column, formats: Sequence[PiiFormat]
) -> DataFrame:
    """Add a ``segments`` column covering the full text, with each PII match's ``format`` index."""
    df = df.withColumn(
        "segments", F.when(text.isNotNull(), F.array(_build_segment(text)))
    )
    # Apply one tier at a time: a single expression would be nested too deeply for Spark's analyzer.
    for tier in sorted({fmt.tier for fmt in formats}):
        df = df.withColumn(
            "segments", _refine_segments(F.col("segments"), formats, tier)
        )
    return df
