"""Split texts into minimizer-anchored segments and find duplicate spans within each shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hopspan.functions.task_kernels import list_offsets_and_lengths
from hopspan.llm.kernels.arrays import (
    lengths_to_offsets,
    bounded_slices,
    byte_lengths,
    concat_ranges,
)
from hopspan.llm.kernels.fm_index import FMIndex

TEXT_BYTES = 2 << 20
SHARD_WORDS = 1 << 18
HASH_BASE = 0x9E3779B97F4A7C15


def cut_segments(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc, start, n_words, anchor, digest)`` for each run of windows sharing an anchor.

    A window's anchor is its minimum n-gram hash (minimizer). The digest hashes the segment's words.
    """
    ngrams_per_window = window - gram + 1
    for batch in batches:
        for rows in bounded_slices(byte_lengths(batch["text"]), TEXT_BYTES):
            words, lengths = _split_words(batch["text"][rows])
            doc_offsets = lengths_to_offsets(lengths)[:-1]
            n_windows = np.maximum(lengths - window + 1, 0)
            if not n_windows.any():
                continue
            rolling_hash = _RollingHash(words)
            ngram_hashes = rolling_hash.of(np.arange(len(words) - gram + 1), gram)
            starts = concat_ranges(doc_offsets, n_windows)
            doc_idx = np.repeat(np.arange(len(lengths)), n_windows)
            anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[starts]

            is_run_start = np.append(
                True, (anchors[1:] != anchors[:-1]) | (doc_idx[1:] != doc_idx[:-1])
            )
            # Periodic text keeps the same anchor indefinitely, so long runs are also split.
            offset_in_run = starts - np.maximum.accumulate(starts * is_run_start)
            first_windows = np.flatnonzero(offset_in_run % ngrams_per_window == 0)
            sizes = np.diff(first_windows, append=len(starts)) + window - 1
            starts = starts[first_windows]
            doc_idx = doc_idx[first_windows]
            yield pa.record_batch(
                {
                    "doc": batch["doc"][rows].take(doc_idx),
                    "start": (starts - doc_offsets[doc_idx]).astype(np.int32),
                    "n_words": sizes.astype(np.int32),
                    "anchor": anchors[first_windows],
                    "digest": rolling_hash.of(starts, sizes),
                }
            )


def find_repeats(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of at least ``window`` words that a segment shares with earlier documents.

    Each row holds all ``segments`` for one anchor, and consecutive rows are grouped into shards.
    Each segment is queried against the shard's index once for the first document that contains it,
    and once more for all later ones. ``in_first`` distinguishes the two results.
    """
    for batch in batches:
        for rows in bounded_slices(batch["n_words"].to_numpy(), SHARD_WORDS):
            segments = batch["segments"][rows].flatten()
            words, lengths = _split_words(segments.field("passage"))
            codes = words.indices.to_numpy()
            first_id, last_id = (
                segments.field(name).to_numpy() for name in ("first_id", "last_id")
            )
            owner_ids, owners = np.unique(first_id, return_inverse=True)
            index = FMIndex(codes, lengths, owners)

            duplicated = np.flatnonzero(last_id > first_id)
            query_segments = np.append(np.arange(len(segments)), duplicated)
            owner_limits = np.append(
                owners, np.searchsorted(owner_ids, last_id[duplicated])
            )
            query_codes = codes[
                concat_ranges(
                    lengths_to_offsets(lengths)[query_segments], lengths[query_segments]
                )
            ]
            match_lengths = index.matching_statistics(
                query_codes, lengths[query_segments], owner_limits
            )

            # A match is maximal unless the match starting at the previous word is longer.
            match_starts = np.flatnonzero(
                (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
            )
            query_offsets = lengths_to_offsets(lengths[query_segments])
            query_idx = np.searchsorted(query_offsets, match_starts, side="right") - 1
            offset_in_segment = (match_starts - query_offsets[query_idx]).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "anchor": segments.field("anchor").take(query_segments[query_idx]),
                    "digest": segments.field("digest").take(query_segments[query_idx]),
                    "first_id": first_id[query_segments[query_idx]],
                    "in_first": query_idx < len(segments),
                    "offset": offset_in_segment,
                    "length": match_lengths[match_starts],
                }
            )


class _RollingHash:
    """A polynomial rolling hash over word hashes, using prefix sums to hash any span of words."""

    def __init__(self, words: pa.DictionaryArray) -> None:
        distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        powers, self.inverses = (
            np.cumprod(np.full(len(words), base, np.uint64))
            for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
        )
        self.sums = np.pad(
            np.cumsum(word_hashes[words.indices.to_numpy()] * powers), (1, 0)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        range_sums = self.sums[starts + lengths] - self.sums[starts]
        return (range_sums * self.inverses[starts]).view(np.int64)


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded words of ``texts`` and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    lengths = np.diff(
        lengths_to_offsets(non_empty)[
            lengths_to_offsets(list_offsets_and_lengths(word_lists)[1])
        ]
    )
    return words.dictionary_encode().filter(non_empty), lengths


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
