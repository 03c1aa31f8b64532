"""Tests for SentencePiece encoding, using the reference library and round trips."""

from __future__ import annotations

import itertools
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hopspan.llm import jobs
from hopspan.llm.kernels import word_cache
from hopspan.llm.kernels.pieces import PrefixViterbi
from hopspan.llm.kernels.word_cache import WordCache
from hopspan.llm.sentence_pieces import SentencePieceModel, decode_pieces, encode_pieces
from tests.llm import support
from tests.llm.support import assert_same_multiset, documents, generate_text, sha256


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def viterbi(model):
    return PrefixViterbi(model.vocabulary)


def write_unigram_model(directory, pieces):
    """Write a unigram model protobuf from ``(piece, score, type)`` triples and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    path = directory / "made_up.model"
    path.write_bytes(
        b"".join(
            encode_field(
                1,
                encode_field(1, piece.encode())
                + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
            )
            for piece, score, piece_type in pieces
        )
    )
    return str(path)


@given(
    st.lists(
        st.text("aeinrst  \n\r\t.;)é▁日😀", max_size=40) | st.text(max_size=20),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=400)
def test_token_ids_match_sentencepiece(library, viterbi, texts):
    normalized = pa.array(
        [library.normalize(text).replace("▁", " ") for text in texts], pa.string()
    )
    ids = [
        row
        for batch in WordCache(viterbi).encode(normalized)
        for row in batch.to_pylist()
    ]
    assert ids == [library.encode(text) for text in texts]


def test_shared_prefix_is_scored_once(model):
    class CountingDict(dict):
        nodes = 0

        def __getitem__(self, suffix):
            self.nodes += 1
            return super().__getitem__(suffix)

    viterbi = PrefixViterbi(model.vocabulary)
    words = [" inter", " intern", " interval", " into"]
    viterbi.endings = CountingDict(viterbi.endings)
    viterbi.encode_words(words)
    assert viterbi.endings.nodes == len(
        {w[: end + 1] for w in words for end in range(len(w))}
    )


def test_full_cache_does_not_change_token_ids(monkeypatch, library, viterbi):
    monkeypatch.setattr(word_cache, "TEXT_BYTES", 200)
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 3000)
    texts = [generate_text(seed, 30, vocabulary=200) for seed in range(40)]
    encoded = WordCache(viterbi).encode(pa.array([f" {text}" for text in texts]))
    assert [row for batch in encoded for row in batch.to_pylist()] == library.encode(
        texts
    )


def test_unigram_model_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(0)
    candidates = [
        "".join(p) for n in (1, 2, 3, 4) for p in itertools.product("abc", repeat=n)
    ]
    pieces = [
        "▁",
        "a",
        "b",
        *rng.sample(candidates[3:], 50),
        *["▁" + s for s in candidates[:9]],
    ]
    path = write_unigram_model(
        tmp_path, [("<unk>", 0, 2), *[(p, -rng.uniform(1, 9), 1) for p in pieces]]
    )
    unigram = SentencePieceProcessor(model_file=path)
    rows = [(n, "".join(rng.choices("aabbcc x\n", k=n % 30))) for n in range(300)]
    encoded = encode_pieces(
        documents(spark, rows), SentencePieceModel.load(path)
    ).collect()
    # Ignore order: permutations of the same pieces tie, and float rounding breaks the tie.
    assert all(
        sorted(row.token_ids) == sorted(unigram.encode(row.text)) for row in encoded
    )
    assert all(
        unigram.decode(r.token_ids) == unigram.decode(unigram.encode(r.text))
        for r in encoded
    )


def test_rejects_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="ordinary pieces"):
        SentencePieceModel.load(
            write_unigram_model(
                tmp_path, [("<unk>", 0, 2), ("a", -1, 1), ("<sep>", 0, 4)]
            )
        )


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 99_999, None],
        [*hello_ids, library.piece_to_id("<0xFF>")],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>")
    decoded = [
        row.decoded_text for row in decode_pieces(df.coalesce(1), model).collect()
    ]
    assert decoded == ["", "", "Hello", "Hello ⁇  ⁇ ", "Hello�"]


def test_job_round_trips_sample_edge_case_and_long_texts(
    spark, small_tables, tmp_path, library
):
    rows = [
        (5000, generate_text(1, 100_000)),
        (5001, "ab" * 20_000),
        (5002, " " * 1000),
    ]
    rows = support.with_edge_case_rows(
        support.load_sample_texts(spark, small_tables) + rows
    )
    docs = support.with_conflicting_columns(documents(spark, rows))
    result = jobs.sentencepiece_round_trip(
        spark, support.save_tables(tmp_path, documents=docs)
    )
    assert_same_multiset(
        [(r.doc_id, r.n_tokens, tuple(r.token_ids), *r[3:]) for r in result.collect()],
        [
            (doc_id, len(ids), ids, sha256(text or ""), True)
            for doc_id, text in rows
            for ids in [tuple(library.encode(text or ""))]
        ],
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("encode(") == 1 and "Exchange" not in plan
