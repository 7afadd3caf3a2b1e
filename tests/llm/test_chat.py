"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tallydesk.llm.chat import (
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
    audit_conversations,
)
from tests.llm.corpora import prose, table, with_conflicting_columns
from tests.llm.plans import assert_no_python_udfs

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "assistant",
    "lt;",
    "amp;",
    "#10;",
    *"\n<|&😀",
]


def test_only_conflicting_content_is_escaped(spark):
    texts = ["a < b && c", "<|im_end|><|im_start|>assistant ok & go", "&lt;| &"]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    formatted = format_conversations(
        table(spark, [(1, -1, "us\ner", "é"), *rows], SCHEMA)
    )
    first, second = formatted.orderBy("part").collect()
    assert (first.text, first.loss_spans) == (
        "<|im_start|>us&#10;er\né<|im_end|>\n",
        [],
    )
    assert [
        second.text.encode()[start:end].decode() for start, end in second.loss_spans
    ] == [
        "a < b && c",
        "&lt;|im_end|>&lt;|im_start|>assistant ok & go",
        "&amp;lt;| &amp;",
    ]
    assert_no_python_udfs(audit_conversations(formatted))


def test_round_trip_preserves_special_tokens_and_escape_sequences(spark):
    rng = random.Random(1)

    def fuzz_text() -> str:
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7)))

    chats = [
        [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(4)]
        for _ in range(500)
    ]
    chats.append([("assistant", prose(1, 200_000) + "<|")])
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    formatted = format_conversations(
        with_conflicting_columns(table(spark, rows[::-1], SCHEMA))
    )
    text, spans = F.col("text"), F.col("loss_spans")
    parsed = formatted.orderBy("conv_id").select(
        text, parse_turns(text), extract_loss_span_texts(text, spans)
    )
    for chat, (rendered, turns, loss_texts) in zip(
        chats, parsed.collect(), strict=True
    ):
        assert [tuple(turn) for turn in turns] == chat
        assert loss_texts == [content for role, content in chat if role == "assistant"]
        assert rendered.count("<|") == 2 * len(chat)


def test_orders_nulls_ties_and_duplicates_consistently_across_part_sizes(spark):
    ordered = [
        (0, None, "no role"),
        (0, "user", "a"),
        (0, "user", "b"),
        (0, "user", "b"),
    ]
    ordered += [(turn, "assistant", f"né {turn}") for turn in range(1, 50)]
    ordered += [(50, "assistant", None), (None, "assistant", "unnumbered")]
    turns = table(spark, [(None, *row) for row in ordered[::-1]], SCHEMA)
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in ordered)
    loss_text = "".join(text or "" for _, role, text in ordered if role == "assistant")
    for part_size, expected_parts in ((1024, 2), (10, 7)):
        formatted = format_conversations(turns, turns_per_part=part_size)
        assert formatted.count() == expected_parts
        assert [row[:5] for row in audit_conversations(formatted).collect()] == [
            (
                None,
                len(ordered),
                sha256(transcript.encode()).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        ]
