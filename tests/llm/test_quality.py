"""Test quality rules: counts against brute force, and filter decisions against labels."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from hopspan.llm import jobs
from hopspan.llm.quality import (
    fit_reference_distributions,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm import support
from tests.llm.support import (
    assert_same_multiset,
    documents,
    generate_text,
    split_on_whitespace,
    word_ngrams,
)


def expected_rows(rows):
    for doc_id, text in rows:
        words, lines = split_on_whitespace(text), [
            line for line in (text or "").split("\n") if split_on_whitespace(line)
        ]
        trigram_counts = Counter(word_ngrams(words, 3))
        starts = [
            start
            for start, trigram in enumerate(word_ngrams(words, 3))
            if trigram_counts[trigram] > 1
        ]
        n_repeated_words = len(
            {start + offset for start in starts for offset in range(3)}
        )
        yield (
            doc_id,
            len(words),
            sum(map(len, words)),
            sum(character in "#*$%&|<>" for character in text or ""),
            len(lines) - len(set(lines)),
            n_repeated_words,
            len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
        )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([2, 2], [5, 5]), ([1, 0], [0, 3]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = [jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs]
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert list(spark.range(1).select(distances).first()) == [
        0,
        1,
        pytest.approx(partial_overlap_distance),
        None,
    ]


def test_counts_match_brute_force_on_sample_edge_case_and_long_texts(
    spark, small_tables, tmp_path
):
    rows = [(3000 + n, generate_text(n, 45 + n, vocabulary=5)) for n in range(30)]
    rows += [
        (4000, "a\n \n \na\na \nb#|<\n\nb#|<"),
        (4001, generate_text(1, 100_000, vocabulary=60)),
    ]
    rows = support.with_edge_case_rows(
        rows + support.load_sample_texts(spark, small_tables)
    )
    docs = support.with_conflicting_columns(documents(spark, rows))
    result = jobs.quality_rules(
        spark, support.save_tables(tmp_path, documents=docs)
    ).collect()
    assert_same_multiset([row[:7] for row in result], expected_rows(rows))
    assert {(row.base_failed, row.kept) for row in result} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_filter_decisions_match_labels(spark, medium_tables):
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    quality_df = jobs.quality_rules(spark, medium_tables)
    labeled_df = quality_df.where("NOT base_failed").join(labels_df, "doc_id")
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_each_histogram_check_rejects_independently_and_requires_a_reference(
    spark, small_tables
):
    corpus = jobs.load_table(spark, small_tables, "documents")
    references = fit_reference_distributions(corpus)
    passing_df = evaluate_quality(corpus, references).where(
        "kept AND lang = 'en' AND n_words > 400"
    )
    text = passing_df.orderBy("doc_id").first().text
    # Synthetic cases: a passing text converted to uppercase or tagged with the wrong language.
    cases = {
        (text, "en"): True,
        (text, "de"): False,
        (text, "xx"): True,
        (text, None): True,
        (text.upper(), "xx"): False,
        (text.upper(), None): False,
    }
    docs = spark.createDataFrame(
        [(None, *case) for case in cases], "doc_id long, text string, lang string"
    )
    result = evaluate_quality(
        support.with_conflicting_columns(docs), references
    ).collect()
    assert {(row.text, row.lang): row.kept for row in result} == cases
    assert all(
        (row.word_distance is None) == (row.lang in ("xx", None)) for row in result
    )
    assert {(row.given, row.class_shares, row["odd.name"]) for row in result} == {
        ("mine",) * 3
    }


def test_falls_back_to_base_rules_when_corpus_is_too_small_for_a_reference(spark):
    result = evaluate_quality(
        documents(spark, [(1, generate_text(1, 50)), (2, generate_text(2, 49))])
    ).collect()
    assert sorted((row.doc_id, row.kept, row.class_distance) for row in result) == [
        (1, True, None),
        (2, False, None),
    ]
