"""Test benchmark decontamination against a brute-force reference implementation."""

from __future__ import annotations

from collections import defaultdict

import pytest

from hopspan.llm import decontamination, jobs
from hopspan.llm.decontamination import find_benchmark_overlaps
from tests.llm import support
from tests.llm.support import (
    assert_same_multiset,
    normalized_words,
    covered_positions,
    documents,
    generate_text,
    sha256,
    word_ngrams,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def expected_contamination(rows, items, window):
    """Yield each row's word positions covered by a benchmark n-gram, and the matching item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = normalized_words(text)
        for ngram in word_ngrams(words, min(window, len(words))) if words else []:
            ngram_index[ngram].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for _, text in rows:
        words = normalized_words(text)
        matches = [
            (start, ngram)
            for n in lengths
            for start, ngram in enumerate(word_ngrams(words, n))
            if ngram in ngram_index
        ]
        positions = frozenset(
            start + offset for start, ngram in matches for offset in range(len(ngram))
        )
        yield positions, tuple(
            sorted(
                {
                    str(i)
                    for _, ngram in matches
                    for i in ngram_index[ngram]
                    if i is not None
                }
            )
        )


@pytest.mark.parametrize(
    "window, gram, filter_words", [(7, 3, 1 << 22), (7, 7, 1 << 22), (6, 1, 1)]
)
def test_finds_all_overlapping_windows_with_ties_and_short_items(
    spark, monkeypatch, window, gram, filter_words
):
    monkeypatch.setattr(decontamination, "FILTER_WORDS", filter_words)
    items = [(n, generate_text(100 + n, 3 + n, vocabulary=4)) for n in range(14)]
    items += [
        items[9],
        (9, "école"),
        (None, "Two, words!"),
        (20, None),
        (21, "?!"),
        (22, "la " * 9),
    ]
    rows = [(n, generate_text(n, 3 * n, vocabulary=4).upper()) for n in range(1, 60)]
    rows = support.with_edge_case_rows(
        [*rows, (70, "la " * 30), (71, "la " * 5), *items]
    )
    result = find_benchmark_overlaps(
        support.with_conflicting_columns(documents(spark, rows)),
        support.with_conflicting_columns(
            spark.createDataFrame(items, BENCHMARK_SCHEMA)
        ),
        window,
        gram,
    ).collect()
    assert_same_multiset(
        [
            (
                r.doc_id,
                frozenset(covered_positions(r.leaked_spans)),
                tuple(r.leaked_items),
            )
            for r in result
        ],
        [
            (doc_id, *expected)
            for (doc_id, _), expected in zip(
                rows, expected_contamination(rows, items, window)
            )
        ],
    )


def test_empty_benchmark_produces_no_overlaps(spark):
    docs = documents(spark, [(1, generate_text(1, 30))])
    row = find_benchmark_overlaps(
        docs, spark.createDataFrame([], BENCHMARK_SCHEMA)
    ).first()
    assert (row.leaked_spans, row.leaked_items) == ([], [])


def test_job_matches_brute_force_on_sample_edge_case_and_long_texts(
    spark, small_tables, tmp_path
):
    benchmark = jobs.load_table(spark, small_tables, "benchmark")
    items = [tuple(item) for item in benchmark.collect()]
    rows = [
        (3000 + n, " ".join(normalized_words(text)[2 : 11 + n % 2]))
        for n, (_, text) in enumerate(items)
    ]
    rows += [(5000, f"{items[10][1]} {generate_text(1, 100_000)} {items[2][1]}")]
    rows = support.with_edge_case_rows(
        rows[1:] + support.load_sample_texts(spark, small_tables)
    )
    tables_dir = support.save_tables(
        tmp_path, documents=documents(spark, rows), benchmark=benchmark
    )
    assert_same_multiset(
        jobs.benchmark_decontamination(spark, tables_dir).collect(),
        [
            (
                doc_id,
                len(normalized_words(text)),
                len(positions),
                len(ids),
                sha256(",".join(ids)),
                bool(positions),
            )
            for (doc_id, text), (positions, ids) in zip(
                rows, expected_contamination(rows, items, 10)
            )
        ],
    )
