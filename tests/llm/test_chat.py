"""Example-based and round-trip tests for chat formatting. All turns here are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql.functions import lit

from hopspan.llm import jobs
from hopspan.llm.chat import (
    PART_FIELDS,
    PART_TYPE,
    PartVisitor,
    format_conversations,
    attachment_placeholder,
)
from tests.llm import support
from tests.llm.support import assert_same_multiset, sha256

PLAIN_TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_TURN_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{PART_TYPE}>"
)


def part(part_type, **fields):
    return tuple({"type": part_type, **fields}.get(name) for name in PART_FIELDS)


def expected_digests(turns):
    """Yield the expected digest row per conversation. ``turns`` must be in conversation order."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in turns:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, messages in conversations.items():
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def test_formats_parts_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        part("text", text="Was 😀 ist <"),
        part("text", text="|image|>?"),
        part("image", uri="cat.png", width=100, height=56),
        None,
        part("audio", uri="purr.wav", seconds=2.5),
    ]
    answer = [
        part("document", uri="cats.pdf", pages=3),
        part(None, text="A cat."),
        part("video"),
    ]
    turns = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
    ]
    turns_df = support.with_conflicting_columns(
        spark.createDataFrame(turns, TYPED_TURN_SCHEMA)
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == (
        "<|im_start|>user\nWas 😀 ist <\\|image|>?<|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|>A cat.<|attachment|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [(a.kind, a.uri, a.tokens) for a in row.attachments] == [
        ("image", "cat.png", 8),
        ("audio", "purr.wav", 75),
        ("document", "cats.pdf", 768),
        ("attachment", None, 1),
    ]
    assert row.attachment_tokens == 852
    assert all(row.text.startswith(f"<|{a.kind}|>", a.start) for a in row.attachments)
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "<|document|>A cat.<|attachment|>"
    ]


def test_supports_custom_visitor_and_paginates_long_conversations(spark):
    class FixedImageTokensVisitor(PartVisitor):
        def image(self, part):
            return attachment_placeholder("picture", part, lit(576))

    turns_df = spark.createDataFrame(
        [(1, n, "user", [part("image")]) for n in range(5)], TYPED_TURN_SCHEMA
    )
    pages = format_conversations(
        turns_df, FixedImageTokensVisitor(), page_turns=2
    ).collect()
    actual = [
        (row.page, row.text.count("<|picture|>"), row.attachment_tokens)
        for row in pages
    ]
    assert sorted(actual) == [(0, 2, 1152), (1, 2, 1152), (2, 1, 576)]


def test_round_trips_adversarial_edge_case_and_long_turns(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|newline|>",
        "assistant",
        *"<|\\>\n $😀",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (n % 7, n, rng.choice(["assistant", fuzz_text()]), fuzz_text())
        for n in range(-300, 900)
    ]
    turns += [
        (8, n, "assistant", text)
        for n, text in enumerate([*support.EDGE_CASE_TEXTS, "é" * 10**6])
    ]
    turns += [
        (None, None, None, None),
        (None, 0, "assistant", "b"),
        (None, 0, "assistant", "b"),
    ]
    turns += [(None, 0, "assistant", "c"), (None, 0, "user", "a")]
    shuffled_df = spark.createDataFrame(
        rng.sample(turns, len(turns)), PLAIN_TURN_SCHEMA
    )
    result = jobs.chat_digests(support.with_conflicting_columns(shuffled_df)).collect()
    assert_same_multiset([row[:5] for row in result], expected_digests(turns))


def test_job_round_trips_sample_conversations(spark, small_tables):
    turns = sorted(jobs.load_table(spark, small_tables, "conversations").collect())
    result = jobs.chat_formatting(spark, small_tables).collect()
    assert_same_multiset([row[:5] for row in result], expected_digests(turns))
    expected_chars = sum(
        len(f"<|im_start|>{turn.role}\n{turn.text}<|im_end|>\n") for turn in turns
    )
    assert sum(row.formatted_chars for row in result) == expected_chars
