"""Tests for substring deduplication and its FM-index against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopspan.llm import jobs, substrings
from hopspan.llm.kernels.fm_index import FMIndex, WaveletTree
from hopspan.llm.substrings import remove_repeated_passages
from tests.llm import support
from tests.llm.support import (
    assert_same_multiset,
    covered_positions,
    documents,
    generate_text,
    split_on_whitespace,
    word_ngrams,
)

PASSAGES = st.lists(
    st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=14), st.integers(0, 4)),
    min_size=1,
    max_size=6,
)


def expected_removed_positions(rows, window):
    """Return each row's word positions covered by an n-gram also found under a smaller doc ID."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in (
            word_ngrams(split_on_whitespace(text), window) if doc_id is not None else []
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    return [
        {
            start + offset
            for start, ngram in enumerate(
                word_ngrams(split_on_whitespace(text), window)
            )
            if doc_id is not None and min_doc_ids[ngram] < doc_id
            for offset in range(window)
        }
        for doc_id, text in rows
    ]


def expected_kept_text(text, removed):
    return " ".join(
        word for pos, word in enumerate(split_on_whitespace(text)) if pos not in removed
    )


def assert_matches_reference(docs, rows, window):
    result = remove_repeated_passages(docs, window).collect()
    assert_same_multiset(
        [
            (
                r.doc_id,
                frozenset(covered_positions(r.removed_spans)),
                expected_kept_text(r.kept_text, ()),
            )
            for r in result
        ],
        [
            (doc_id, frozenset(removed), expected_kept_text(text, removed))
            for (doc_id, text), removed in zip(
                rows, expected_removed_positions(rows, window)
            )
        ],
    )
    return result


def passages_to_arrays(passages):
    words = np.array([word for passage, _ in passages for word in passage], np.int32)
    return (
        words,
        np.array([len(p) for p, _ in passages]),
        np.array([n for _, n in passages]),
    )


@given(st.lists(st.integers(0, 9), min_size=1, max_size=200), st.data())
@settings(deadline=None)
def test_wavelet_tree_rank_matches_linear_scan(symbols, data):
    symbol = data.draw(st.integers(0, max(symbols)))
    pos = data.draw(st.integers(0, len(symbols)))
    rank = WaveletTree(np.array(symbols)).sorted_rank(
        np.array([symbol]), np.array([pos])
    )
    assert rank[0] == sum(other < symbol for other in symbols) + symbols[:pos].count(
        symbol
    )


@given(PASSAGES, PASSAGES)
@settings(deadline=None, max_examples=300)
def test_matching_statistics_return_longest_match_in_earlier_passages(indexed, queries):
    def longest_match_length(suffix, limit):
        earlier = [bytes(passage) for passage, doc_id in indexed if doc_id < limit]
        return sum(
            any(bytes(suffix[: n + 1]) in text for text in earlier)
            for n in range(len(suffix))
        )

    expected = [
        longest_match_length(words[pos:], limit)
        for words, limit in queries
        for pos in range(len(words))
    ]
    index = FMIndex(*passages_to_arrays(indexed))
    assert index.matching_statistics(*passages_to_arrays(queries)).tolist() == expected


def test_removes_repeats_of_at_least_fifty_words_and_preserves_whitespace(spark):
    at_threshold = generate_text(1, 50)
    below_threshold = generate_text(2, 49)
    rows = [
        (1, f"{at_threshold} and {below_threshold} {at_threshold}"),
        (2, f"  Before\n\n{at_threshold.replace(' ', chr(10), 3)}\tafter  it\n"),
        (3, f"but {below_threshold} stays"),
        (4, at_threshold.upper()),
    ]
    kept_texts = {
        row.doc_id: row.kept_text
        for row in assert_matches_reference(documents(spark, rows), rows, 50)
    }
    assert kept_texts == dict(rows) | {2: "  Before\n\nafter  it\n"}


@pytest.mark.parametrize("window, anchor_words", [(1, 1 << 16), (6, 1 << 16), (6, 40)])
def test_dense_repeats_match_reference_with_and_without_anchor_skew(
    spark, monkeypatch, window, anchor_words
):
    monkeypatch.setattr(substrings, "ANCHOR_WORDS", anchor_words)
    ids = random.Random(0).sample(range(1000), 60)
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 70, vocabulary=4)) for doc_id in ids
    ]
    rows = support.with_edge_case_rows(
        [*rows, (2000, "la " * 300), (2001, "la " * 200 + "di la " * 90)]
    )
    result = assert_matches_reference(
        support.with_conflicting_columns(documents(spark, rows)), rows, window
    )
    assert {(row.doc, row.words, row["odd.name"]) for row in result} == {("mine",) * 3}


def test_job_matches_brute_force_on_sample_edge_case_and_long_texts(
    spark, small_tables, tmp_path
):
    long_text = generate_text(7, 150_000)
    rows = [
        *support.load_sample_texts(spark, small_tables),
        (5000, long_text),
        (5001, f"new {long_text[999:]}"),
    ]
    rows = support.with_edge_case_rows(rows)
    result = jobs.substring_dedup(
        spark, support.save_tables(tmp_path, documents=documents(spark, rows))
    )
    assert result.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert_same_multiset(
        result.collect(),
        [
            (
                doc_id,
                len(split_on_whitespace(text)),
                len(removed),
                support.sha256(expected_kept_text(text, removed)),
            )
            for (doc_id, text), removed in zip(
                rows, expected_removed_positions(rows, 50)
            )
        ],
    )
