"""Test license scanning: exact matches against brute force, fuzzy matches on handwritten cases."""

from __future__ import annotations

import random

import pytest

from hopspan.llm import jobs
from hopspan.llm.license_notices import KEY_PHRASES, NOTICES
from hopspan.llm.licenses import scan_licenses
from tests.llm import support
from tests.llm.support import (
    assert_same_multiset,
    normalized_words,
    documents,
    generate_text,
    word_ngrams,
)

BSD_NOTICE = dict(NOTICES)["bsd"]


def expected_rows(rows):
    for doc_id, text in rows:
        words = normalized_words(text)
        matches = [
            (start, label)
            for label, phrase in KEY_PHRASES
            for phrase_words in [tuple(normalized_words(phrase))]
            for start, ngram in enumerate(word_ngrams(words, len(phrase_words)))
            if ngram == phrase_words
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        yield doc_id, len(words), len(matches), first_start, last_start, labels


def test_merges_neighboring_diagonals_into_one_verified_span(spark):
    # Synthetic notices with inserted, deleted or reordered words.
    edited_notice = BSD_NOTICE.replace("binary forms", "binary or other forms").replace(
        " provided", ""
    )
    words = BSD_NOTICE.split()
    rows = [
        (1, f"{generate_text(1, 5)} {BSD_NOTICE} {generate_text(2, 5)}"),
        (2, f"{generate_text(1, 5)} {edited_notice} {generate_text(2, 5)}"),
        (3, f"{BSD_NOTICE}\n{BSD_NOTICE}"),
        (4, " ".join(words[10:] + words[:10])),
        (5, " ".join([*words[:6], generate_text(3, 9), *words[15:]])),
        (6, "under the old MIT license, and CC BY ours NC"),
    ]
    result = scan_licenses(
        support.with_conflicting_columns(documents(spark, rows))
    ).collect()
    matches_by_doc = {
        row.doc_id: [(m.label, m.start, m.end, m.similarity == 1) for m in row.licenses]
        for row in result
    }
    assert matches_by_doc == {
        1: [("bsd", 5, 26, True)],
        2: [("bsd", 5, 27, False)],
        3: [("bsd", 0, 21, True), ("bsd", 21, 42, True)],
        4: [],
        5: [],
        6: [],
    }
    unmerged = scan_licenses(documents(spark, rows[1:2]), max_drift=0).first()
    assert unmerged.licenses == []


def test_batching_templates_across_scans_preserves_matches(spark, monkeypatch):
    templates = [template for _, template in KEY_PHRASES + NOTICES]
    docs = documents(spark, [*enumerate(templates), (-1, " ".join(templates))])
    single_scan_matches = {
        row.doc_id: row.licenses for row in scan_licenses(docs).collect()
    }
    assert {match.template for match in single_scan_matches[-1]} == set(
        range(len(templates))
    )
    monkeypatch.setattr(
        "hopspan.llm.licenses.TEMPLATES_PER_SCAN", len(templates) // 2 + 1
    )
    assert {
        row.doc_id: row.licenses for row in scan_licenses(docs).collect()
    } == single_scan_matches


def test_rejects_template_shorter_than_three_words(spark):
    with pytest.raises(ValueError, match="3 to 300 words"):
        scan_licenses(documents(spark, []), [("mit", "MIT license")])


def test_job_finds_all_key_phrases_and_adds_notice_labels(
    spark, small_tables, tmp_path
):
    fragments = [
        "under the",
        "MIT",
        "license",
        "Apache",
        "version 2",
        "CC-BY",
        "nc",
        "cc by nc",
        "2",
    ]
    choices = random.Random(0).choices
    rows = [(3000 + n, " ".join(choices(fragments, k=300))) for n in range(40)]
    rows += [
        (4000 + n, template) for n, (_, template) in enumerate(KEY_PHRASES + NOTICES)
    ]
    rows += [(5000, f"{generate_text(1, 100_000)} {'cc by nc ' * 3000}")]
    rows = support.with_edge_case_rows(
        rows + support.load_sample_texts(spark, small_tables)
    )
    tables_dir = support.save_tables(tmp_path, documents=documents(spark, rows))
    result = jobs.license_scan(spark, tables_dir).collect()
    assert_same_multiset([row[:6] for row in result], expected_rows(rows))
    for row in result:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.75 <= row.score <= 1 if row.labels else row.score == 0
    labels = {row.doc_id: row.labels.split(",") for row in result}
    assert all(
        label in labels[4000 + n] for n, (label, _) in enumerate(KEY_PHRASES + NOTICES)
    )
