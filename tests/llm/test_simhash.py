"""Tests for SimHash grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from hopspan.llm import jobs, simhash
from hopspan.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.llm import support
from tests.llm.support import (
    ASCII_LOWERCASE_MAP,
    assert_same_multiset,
    documents,
    generate_text,
    split_on_whitespace,
    word_ngrams,
)


def fingerprint(text):
    words = split_on_whitespace((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = word_ngrams(words, min(3, len(words))) if words else []
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_groups(values, links):
    groups = {value: frozenset([value]) for value in values}
    for a, b in links:
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return groups


def pairs_within_hamming_distance(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "max_distance, bucket_rows", [(0, 4096), (2, 4096), (2, 25), (3, 60), (5, 4096)]
)
def test_linked_groups_match_brute_force_hamming_groups(
    spark, monkeypatch, max_distance, bucket_rows
):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(max_distance)

    def flip_random_bits(value, positions, count):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    center = rng.getrandbits(64)
    unsigned = {
        flip_random_bits(center, range(0, 64, 3), rng.randint(2, 6)) for _ in range(400)
    }
    for value in [rng.getrandbits(64) for _ in range(400)]:
        unsigned |= {
            value,
            flip_random_bits(value, range(64), max_distance + rng.randint(0, 1)),
        }
    values = [value - (value >> 63 << 64) for value in unsigned]
    df = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    links = link_fingerprints(df, max_distance).collect()
    assert expected_groups(values, links) == expected_groups(
        values, pairs_within_hamming_distance(values, max_distance)
    )


def test_job_matches_brute_force_on_sample_edge_case_and_long_texts(
    spark, small_tables, tmp_path
):
    words = generate_text(1, 1000).split()
    rows = [(3000 - n, " ".join(words[n : n + 700])) for n in range(0, 300, 2)]
    rows += [(5000, generate_text(2, 100_000)), (5001, "ONE"), (5002, "two words")]
    rows = support.with_edge_case_rows(
        rows + support.load_sample_texts(spark, small_tables)
    )
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = expected_groups(
        fingerprints, pairs_within_hamming_distance(set(fingerprints), 2)
    )
    assert max(map(len, groups.values())) > 5

    def min_doc_id_in_group(fp):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in groups[fp]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    docs = support.with_conflicting_columns(documents(spark, rows))
    assert_same_multiset(
        jobs.simhash_groups(
            spark, support.save_tables(tmp_path, documents=docs)
        ).collect(),
        [
            (doc_id, f"{fp:016x}", min_doc_id_in_group(fp))
            for (doc_id, _), fp in zip(rows, fingerprints)
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, a),
        (3, a),
        (3, a),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        (8, ""),
        (7, None),
    ]
    docs = support.with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_multiset(
        [row[:2] for row in deduped_df.collect()],
        [(3, a), (3, b), (None, c), (7, None)],
    )
