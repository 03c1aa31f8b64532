"""Link near-duplicate fingerprints within size-bounded buckets using pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from hopspan.functions.task_kernels import (
    list_offsets_and_lengths,
    min_component_labels,
)
from hopspan.llm.kernels.arrays import bounded_slices

MAX_CHUNK_MEMBERS = 1 << 15


def link_buckets(
    batches: Iterable[pa.RecordBatch],
    chains: Sequence[tuple[int, int]],
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Yield ``(src, dst)`` edges of a spanning forest over each bucket's near-duplicate members.

    Each entry in ``chains`` gives the number of low ``ring`` bits to ignore and the maximum number
    of remaining bits that may differ. Only pairs that pass every chain filter get the full Hamming
    distance check.
    """
    for batch in batches:
        for rows in bounded_slices(
            list_offsets_and_lengths(batch["members"])[1], MAX_CHUNK_MEMBERS
        ):
            buckets = batch["members"][rows]
            members, (starts, sizes) = buckets.flatten(), list_offsets_and_lengths(
                buckets
            )
            fingerprints = members.field("fingerprint").to_numpy()
            bits = fingerprints.view(np.uint64)
            rings = members.field("ring").to_numpy().view(np.uint64)
            ends = np.repeat(starts + sizes, sizes)
            roots = active = np.arange(len(members))
            for step in range(1, sizes.max()):
                left = active = active[active + step < ends[active]]
                diff_bits = rings[left] ^ rings[left + step]
                for ignored_bits, threshold in chains:
                    is_candidate = (
                        np.bitwise_count(diff_bits >> ignored_bits) <= threshold
                    )
                    left = left[is_candidate]
                    diff_bits = diff_bits[is_candidate]
                is_match = (
                    np.bitwise_count(bits[left] ^ bits[left + step]) <= max_distance
                )
                left = left[is_match & (roots[left] != roots[left + step])]
                if len(left):
                    roots = min_component_labels(
                        len(roots), roots[left], roots[left + step]
                    )[roots]
            has_edge = fingerprints[roots] != fingerprints
            yield pa.record_batch(
                {"src": fingerprints[has_edge], "dst": fingerprints[roots[has_edge]]}
            )
