"""Tests for token files: rANS codec round trips and parity with the reference tokenizer."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hopspan.llm import jobs, token_files
from hopspan.llm.kernels.byte_pairs import ByteLevelBPETokenizer
from hopspan.llm.kernels.rans import RansCodec, CorruptBlockError, scale_frequencies
from hopspan.llm.kernels.word_cache import WordCache
from hopspan.llm.token_files import read_token_files, write_token_files
from hopspan.llm.tokenizer_files import BPE_TOKENIZER_FILE, read_tokenizer
from tests.llm import support
from tests.llm.support import assert_same_multiset, documents, generate_text

FRAGMENTS = [
    *"aZ1.|я' \n\t\r  　\x85\x1cé“日",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(read_tokenizer(None, BPE_TOKENIZER_FILE))


@pytest.fixture(scope="module", params=[BPE_TOKENIZER_FILE, "word_bpe_49k.json"])
def by_words(request):
    return ByteLevelBPETokenizer(read_tokenizer(None, request.param))


@pytest.fixture(scope="module")
def coded():
    ids = np.random.default_rng(0).zipf(1.3, 1_200_001) % 70_000
    codec = RansCodec(scale_frequencies(np.bincount(ids)))
    return ids, codec, codec.encode(ids)


def expected_stream(tokenizer, rows):
    """Yield the expected ``(doc_id, start, n_tokens, ids)`` tuples in file order."""

    def sort_key(row):
        text_hash = xxhash.xxh64_intdigest((row[1] or "").encode(), 42)
        return row[0] is not None, row[0] or 0, text_hash ^ 1 << 63

    start = 0
    for doc_id, text in sorted(rows, key=sort_key):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
@settings(deadline=None, max_examples=400)
def test_word_splitting_does_not_change_token_ids(by_words, texts):
    encoded = WordCache(by_words).encode(pa.array(texts, pa.string()))
    expected = [
        by_words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [row for batch in encoded for row in batch.to_pylist()] == expected


@given(st.lists(st.integers(0, 6), max_size=1500))
@settings(deadline=None, max_examples=40)
def test_small_blocks_round_trip(ids):
    ids = np.array(ids, np.int64)
    codec = RansCodec(scale_frequencies(np.bincount(ids, minlength=1)))
    assert codec.decode(codec.encode(ids)).tolist() == ids.tolist()


def test_large_block_compresses_near_entropy_and_supports_random_access(coded):
    ids, codec, block = coded
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert len(block) < 1.03 * entropy_bytes
    for start, end in [
        (0, None),
        (600_000, 600_010),
        (524_287, 524_289),
        (1_200_000, None),
    ]:
        assert np.array_equal(codec.decode(block, start, end), ids[start:end])


def test_corruption_is_detected_and_isolated_between_checkpoints(coded):
    ids, codec, block = coded
    # Simulate corruption by flipping one bit early in the stream.
    corrupted = block[:40_000] + bytes([block[40_000] ^ 1]) + block[40_001:]
    with pytest.raises(CorruptBlockError):
        codec.decode(corrupted)
    assert np.array_equal(codec.decode(corrupted, 700_000), ids[700_000:])
    with pytest.raises(CorruptBlockError, match="frequency table"):
        RansCodec(scale_frequencies(np.ones(5, np.int64))).decode(block)


def test_files_are_sorted_by_doc_id_and_support_range_reads(
    spark, monkeypatch, tmp_path, library
):
    monkeypatch.setattr(token_files, "SHARD_IDS", 3000)
    rows = support.with_edge_case_rows(
        [(n * 37 % 101, generate_text(n, n)) for n in range(1, 101)]
    )
    path = str(tmp_path / "tokens")
    write_token_files(
        support.with_conflicting_columns(documents(spark, rows)), path, block_ids=500
    )
    expected = list(expected_stream(library, rows))
    assert_same_multiset(read_token_files(spark, path).collect(), expected)
    expected_in_range = [
        row for row in expected if row[1] + row[2] > 4000 and row[1] < 7000
    ]
    assert_same_multiset(
        read_token_files(spark, path, 4000, 7000).collect(), expected_in_range
    )

    files = sorted((tmp_path / "tokens" / "blocks").glob("*.parquet"))
    written_doc_ids = [
        i
        for file in files
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
        for i in ids
    ]
    assert len(files) > 2 and written_doc_ids == [row[0] for row in expected]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), path)


def test_job_round_trips_sample_and_long_texts(spark, small_tables, tmp_path, library):
    rows = [
        *support.load_sample_texts(spark, small_tables),
        (-5, generate_text(1, 100_000)),
    ]
    data_dir = support.save_tables(tmp_path, documents=documents(spark, rows))
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_stream(library, rows)
    ]
    assert_same_multiset(jobs.token_file_export(spark, data_dir).collect(), expected)
