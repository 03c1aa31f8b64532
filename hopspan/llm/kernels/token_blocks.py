"""Tokenize texts, and encode and decode documents' token ids as rANS-compressed blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from hopspan.functions.task_kernels import list_offsets_and_lengths
from hopspan.llm.kernels.arrays import (
    lengths_to_offsets,
    bounded_slices,
    byte_lengths,
    to_byte_buffers,
    from_byte_buffers,
)
from hopspan.llm.kernels.byte_pairs import ByteLevelBPETokenizer
from hopspan.llm.kernels.rans import RansCodec, CorruptBlockError
from hopspan.llm.kernels.word_cache import WordCache

Batches = Iterable[pa.RecordBatch]


def tokenize(
    batches: Batches,
    definition: Broadcast,
    special_as_text: bool,
    end_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc, ids)``, with the ids packed as ``id_type`` and terminated by ``end_id``."""
    cache = WordCache(ByteLevelBPETokenizer(definition.value, special_as_text))
    for batch in batches:
        row_offset = 0
        for id_lists in cache.encode(batch["text"]):
            starts, lengths = list_offsets_and_lengths(id_lists)
            ids = np.insert(
                id_lists.flatten().to_numpy().astype(id_type), starts + lengths, end_id
            )
            packed = from_byte_buffers(
                lengths_to_offsets(lengths + 1) * id_type.itemsize, ids
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc": batch["doc"][row_offset : row_offset + len(id_lists)],
                    "ids": packed,
                }
            )
            row_offset += len(id_lists)


def count_ids(
    batches: Batches, id_type: np.dtype, n_ids: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, count)`` aggregated over all of a task's rows."""
    counts = np.zeros(n_ids, np.int64)
    for batch in batches:
        np.add.at(counts, to_byte_buffers(batch["ids"])[1].view(id_type), 1)
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})


def encode_blocks(
    batches: Batches, frequencies: Broadcast, id_type: np.dtype, block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Encode one shard's sorted documents into blocks, never splitting a document across blocks."""
    codec, offset = RansCodec(frequencies.value), 0
    for batch in batches:
        lengths = byte_lengths(batch["ids"]) // id_type.itemsize
        for rows in bounded_slices(lengths, block_ids):
            docs = batch[rows]
            ids = to_byte_buffers(docs["ids"])[1].view(id_type)
            yield pa.record_batch(
                {
                    "shard": docs["shard"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                    "lengths": pa.array([lengths[rows]], pa.list_(pa.int32())),
                    "block": [codec.encode(ids)],
                }
            )
            offset += len(ids)


def decode_blocks(
    batches: Batches, index: Broadcast, first: int, end: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc_id, start, n_tokens, ids)`` for documents overlapping tokens ``[first, end)``."""
    frequencies, shard_starts = index.value
    codec = RansCodec(frequencies)
    for batch in batches:
        for row in range(len(batch)):
            block = {name: batch[name][row] for name in batch.column_names}
            start = shard_starts[block["shard"].as_py()] + block["offset"].as_py()
            offsets = lengths_to_offsets(block["lengths"].values.to_numpy())
            overlapping = np.flatnonzero(
                (start + offsets[1:] > first) & (start + offsets[:-1] < end)
            )
            if not len(overlapping):
                continue
            offsets = offsets[overlapping[0] : overlapping[-1] + 2]
            ids = codec.decode(block["block"].as_py(), offsets[0], offsets[-1])
            if len(ids) != offsets[-1] - offsets[0]:
                raise CorruptBlockError("the block is shorter than its documents")
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values.take(overlapping),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": from_byte_buffers(
                        (offsets - offsets[0]) * ids.itemsize, ids
                    ).cast(pa.binary()),
                }
            )
