"""Test secret scanning: rules against brute force, and learned formats on held-out strings.

All credentials here are synthetic, and most come from a seeded random generator.
"""

from __future__ import annotations

import itertools
import random
import re
import string

import pytest

from hopspan.llm import jobs
from hopspan.llm.kernels.grammars import Automaton
from hopspan.llm.secrets import scan_secrets
from tests.llm import support
from tests.llm.support import assert_same_multiset, documents, generate_text, sha256

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected_secret_spans(text):
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


def test_state_merging_recovers_the_generating_automaton():
    rng = random.Random(0)
    examples = [
        "ab" * next(n for n in itertools.count() if rng.random() < 0.3)
        for _ in range(2000)
    ]
    automaton = Automaton.infer(examples, "ab")
    assert len(automaton.moves) == 2
    assert 2 ** automaton.log_likelihood("abab") == pytest.approx(
        0.7 * 0.7 * 0.3, rel=0.1
    )
    assert automaton.log_likelihood("ab" * 30) > automaton.log_likelihood("abba")
    assert all(
        sum(2**log_prob for _, log_prob in s.values()) == pytest.approx(1)
        for s in automaton.moves
    )


def test_detects_held_out_credentials_without_a_keyword(spark, small_tables):
    rng = random.Random(0)

    def generate_api_key():
        return "".join(rng.choices(string.ascii_letters + string.digits, k=32))

    def generate_serial():
        return "-".join("".join(rng.choices("ABCDEF0123456789", k=5)) for _ in range(5))

    clean_rows = support.load_sample_texts(spark, small_tables)
    examples = [(1000 + n, f"api_key: {generate_api_key()}") for n in range(200)]
    held_out = [
        (2000 + n, f"é😀 {(generate_api_key, generate_serial)[n % 2]()}.")
        for n in range(20)
    ]
    labeled_df = spark.createDataFrame(
        [("serial", generate_serial()) for _ in range(200)],
        "format string, value string",
    )
    secrets_by_doc = dict(
        scan_secrets(
            documents(spark, clean_rows + examples + held_out), labeled_df
        ).collect()
    )

    expected = [[("format", 3, 35, "assign")], [("format", 3, 32, "serial")]]
    actual = [
        [(s.kind, s.start, s.end, s.format) for s in secrets_by_doc[doc_id]]
        for doc_id, _ in held_out
    ]
    assert sum(spans == expected[n % 2] for n, spans in enumerate(actual)) >= 18
    assert not [
        s
        for doc_id, _ in clean_rows
        for s in secrets_by_doc[doc_id]
        if s.kind == "format"
    ]


def test_job_matches_regex_rules_on_sample_edge_case_and_long_texts(
    spark, small_tables, tmp_path
):
    fragments = [
        *"Token api_key ſecret passwd AKIA 0123456789 abcdef".split(),
        ": ",
        *'=" 😀Q',
    ]
    choices = random.Random(0).choices
    rows = [(3000 + n, "".join(choices(fragments, k=150))) for n in range(200)]
    rows += [(5000, f"{generate_text(1, 100_000)} secret={'ab12' * 30_000}")]
    rows = support.with_edge_case_rows(
        rows + support.load_sample_texts(spark, small_tables)
    )
    docs = support.with_conflicting_columns(documents(spark, rows))
    result = jobs.secret_scan(
        spark, support.save_tables(tmp_path, documents=docs)
    ).collect()

    def summarize_spans(spans):
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, sha256(",".join(spans)), tuple(spans)

    assert_same_multiset(
        [
            (*row[:5], tuple(re.findall(r"(?:assign|access|hex):[\d:]+", row.spans)))
            for row in result
        ],
        [
            (doc_id, *summarize_spans(expected_secret_spans(text or "")))
            for doc_id, text in rows
        ],
    )
    assert all(sum(row[column] for row in result) > 20 for column in (1, 2, 3))
