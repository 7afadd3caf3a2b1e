"""Replace PII with keyed, format-preserving pseudonyms using only built-in Spark functions.

A pseudonym depends only on the value and the key. Equal values therefore map consistently across
documents and runs, and distinct values stay distinct, without a lookup table or a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.feistel import permute
from tallydesk.llm.frames import nested_literal, let, pack_columns, unpack_columns
from tallydesk.llm.pii_formats import FORMATS, PiiFormat
from tallydesk.llm.pii_scanner import with_segments


def _substitute_segments(
    segments: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    def substitute(segment: Column) -> Column:
        value = segment["text"]
        format_idx = segment["format"]

        def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_idx == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        permuted = permute(
            dispatch_by_format(lambda fmt: fmt.fields(value)), key, inverse
        )
        replacement = let(
            permuted,
            lambda numbers: dispatch_by_format(lambda fmt: fmt.written(value, numbers)),
        )
        return F.when(format_idx.isNull(), value).otherwise(replacement)

    return F.array_join(F.transform(segments, substitute), "")


def _transform_documents(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat],
    inverse: bool,
    kinds_column: str | None,
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    text = F.col("row.text")
    segments = F.col("segments")
    # Prefilter: every default format contains one of these markers, and many texts have none.
    may_contain_pii = text.rlike("[0-9@=:]") | text.contains("AKIA")
    text_to_scan = F.when(may_contain_pii | (set(formats) != set(FORMATS)), text)
    kind_names = nested_literal([fmt.kind for fmt in formats], "array<string>")
    detected_kinds = F.transform(
        F.array_compact(segments["format"]), lambda format_idx: kind_names[format_idx]
    )
    extra_columns = (
        {kinds_column: F.coalesce(detected_kinds, F.array())} if kinds_column else {}
    )
    new_text = F.coalesce(_substitute_segments(segments, key, formats, inverse), text)
    return unpack_columns(
        with_segments(pack_columns(docs), text_to_scan, formats),
        text=new_text,
        **extra_columns,
    )


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    kinds_column: str | None = "pii_kinds",
) -> DataFrame:
    """Pseudonymize valid PII values in ``text`` and list their kinds in ``kinds_column``, if set.

    Matches that fail validation, such as a card number with a wrong check digit, are unchanged. Null
    and empty texts are also unchanged and get an empty list of kinds. Rows are processed
    independently and other columns are preserved, but an existing ``kinds_column`` is overwritten.
    As with any random permutation, about one value per format maps to itself. Texts, email addresses
    and credentials may have any length, and an empty input returns no rows.

    Anyone with the key, or with Spark plans or event logs containing its digest, can reverse this.
    """
    return _transform_documents(
        docs, key, formats, inverse=False, kinds_column=kinds_column
    )


def reidentify(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize`` to restore the original ``text``, given the same key and formats.

    Some dates, such as 11/23/1950 and 2 May 1971, match both a short and a long layout. Such a
    pseudonym is restored to the correct date in the long layout. A space-separated card number
    adjacent to other four-digit groups is restored unless its pseudonym happens to combine with
    them into another valid number that is matched first.
    """
    return _transform_documents(docs, key, formats, inverse=True, kinds_column=None)
