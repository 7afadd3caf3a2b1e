"""A keyed permutation of mixed-radix numbers, as a Column expression.

A value is an array of *fields*, each a ``number`` below its ``radix``. The fields at even and at
odd positions form the two halves of a Feistel network. Each round adds a keyed hash of one half to
every field of the other, modulo the field's radix, so every field stays within its range.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.llm.frames import let

ROUNDS = 10


def field(number: Column, radix: Column | int) -> Column:
    """Build the struct for one digit of a mixed-radix value."""
    return F.struct(
        number.cast("long").alias("number"), F.lit(radix).cast("long").alias("radix")
    )


def permute(fields: Column, key: str, inverse: bool = False) -> Column:
    """Apply the permutation for ``key``, or its inverse, to ``fields`` and return the numbers."""
    round_key = hashlib.sha256(key.encode()).hexdigest()
    first, last, sign = (ROUNDS - 1, 0, -1) if inverse else (0, ROUNDS - 1, 1)

    def apply_network(value: Column) -> Column:
        def apply_round(numbers: Column, round_no: Column) -> Column:
            def is_active(position: Column) -> Column:
                return (position + round_no) % 2 == 0

            def shift_field(digest: Column, number: Column, position: Column) -> Column:
                field_hash = F.sha2(
                    F.concat_ws("/", digest, position.cast("string")), 256
                )
                shift = F.conv(F.substring(field_hash, 1, 15), 16, 10).cast("long")
                shifted = F.pmod(number + sign * shift, value[position]["radix"])
                return F.when(is_active(position), shifted).otherwise(number)

            other_half = F.filter(numbers, lambda _, position: ~is_active(position))
            parts = (
                part.cast("string") for part in (value["radix"], round_no, other_half)
            )
            # Hash the other half once per round to keep the cost linear in the number of fields.
            return let(
                F.sha2(F.concat_ws("/", F.lit(round_key), *parts), 256),
                lambda digest: F.transform(
                    numbers, lambda x, i: shift_field(digest, x, i)
                ),
            )

        return F.aggregate(
            F.sequence(F.lit(first), F.lit(last)), value["number"], apply_round
        )

    return let(fields, apply_network)
