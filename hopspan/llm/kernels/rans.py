"""A static, interleaved rANS (range asymmetric numeral system) codec for blocks of ids.

Id ``i`` of a block belongs to lane ``i % lanes``, and all lanes advance in lockstep. Each lane has
a 64-bit state and emits 32-bit words to a shared stream. The little-endian block layout is:

- a header: the magic bytes, the lane count, the id count, and the CRC-32 of the frequency table;
- a checkpoint every ``CHECKPOINT_STEPS`` steps: its stream offset, the CRC-32 of its ids
  as 32-bit integers, and the state of each lane. Decoding can start from any checkpoint;
- the stream.
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

MAGIC = b"rANS"
HEADER_FORMAT = "<4sIII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
PRECISION_BITS = 20
MAX_LANES = 1024
CHECKPOINT_STEPS = 512
STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the ids that were written."""


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to sum to ``2 ** PRECISION_BITS``, keeping every nonzero count nonzero."""
    seen = counts > 0
    free_slots = (1 << PRECISION_BITS) - int(seen.sum())
    if free_slots < 0:
        raise ValueError(f"at most {1 << PRECISION_BITS} different ids can be coded")
    frequencies = seen + (counts / max(counts.sum(), 1) * free_slots).astype(np.int64)
    frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a fixed frequency table from ``scale_frequencies``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )
        self.table_checksum = zlib.crc32(self.id_of_slot)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as one block, processing them in reverse so that they decode in order."""
        ids = ids.astype("<u4")
        frequencies = self.frequencies[ids]
        starts = self.starts[ids]
        if not frequencies.all():
            raise ValueError("an id is missing from the frequency table")
        lanes = min(MAX_LANES, len(ids) // CHECKPOINT_STEPS + 1)
        chunk_size = lanes * CHECKPOINT_STEPS
        checkpoints = np.zeros(
            math.ceil(len(ids) / chunk_size), _checkpoint_type(lanes)
        )
        states = np.full(lanes, STATE_LOWER_BOUND, np.uint64)
        emitted = []
        n_emitted = 0
        for pos in reversed(range(0, len(ids), lanes)):
            frequency = frequencies[pos : pos + lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION_BITS) >= frequency)
            emitted.append(state[renorm_lanes].astype("<u4"))
            n_emitted += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            state += (
                state // frequency * ((1 << PRECISION_BITS) - frequency)
                + starts[pos : pos + lanes]
            )
            if pos % chunk_size == 0:
                checkpoints[pos // chunk_size] = (
                    n_emitted,
                    zlib.crc32(ids[pos : pos + chunk_size]),
                    states,
                )
        checkpoints["word"] = n_emitted - checkpoints["word"]
        header = struct.pack(HEADER_FORMAT, MAGIC, lanes, len(ids), self.table_checksum)
        return b"".join([header, checkpoints.tobytes(), *reversed(emitted)])

    def decode(
        self, block: bytes, first: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Decode the ids in ``[first, end)`` from the checkpoints that cover that range."""
        magic, lanes, n_ids, table_checksum = struct.unpack_from(HEADER_FORMAT, block)
        if magic != MAGIC or table_checksum != self.table_checksum:
            raise CorruptBlockError(
                "the block was not written with this frequency table"
            )
        end = n_ids if end is None else min(end, n_ids)
        chunk_size = lanes * CHECKPOINT_STEPS
        n_checkpoints = math.ceil(n_ids / chunk_size)
        checkpoints = np.frombuffer(
            block, _checkpoint_type(lanes), n_checkpoints, HEADER_BYTES
        )
        stream = np.frombuffer(block, "<u4", offset=HEADER_BYTES + checkpoints.nbytes)
        ids = np.empty(n_ids, "<u4")
        for pos in range(first - first % chunk_size, end, chunk_size):
            self._decode_stretch(
                checkpoints[pos // chunk_size], stream, ids[pos : pos + chunk_size]
            )
        return ids[first:end]

    def _decode_stretch(
        self, checkpoint: np.void, stream: np.ndarray, ids: np.ndarray
    ) -> None:
        states = checkpoint["states"].copy()
        stream_pos = int(checkpoint["word"])
        for pos in range(0, len(ids), len(states)):
            state = states[: len(ids) - pos]
            slot = state & ((1 << PRECISION_BITS) - 1)
            ids[pos : pos + len(state)] = decoded = self.id_of_slot.take(
                slot.view(np.int64)
            )
            state >>= PRECISION_BITS
            state *= self.frequencies.take(decoded)
            state += slot - self.starts.take(decoded)
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            if stream_pos + len(renorm_lanes) > len(stream):
                raise CorruptBlockError("the block ends too early")
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | stream[stream_pos : stream_pos + len(renorm_lanes)]
            )
            stream_pos += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint["checksum"]:
            raise CorruptBlockError("the decoded ids fail their checksum")


def _checkpoint_type(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))])
