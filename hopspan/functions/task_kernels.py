"""Vectorized ``mapInArrow`` kernels that process a bounded chunk of a graph within a task."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import cloudpickle

CHUNK_BYTES = 64 << 20
# Merging uses about 200 bytes of working memory per id, regardless of id length.
CHUNK_IDS = 500_000
HASH_BATCH_SIZE = 16_384
STEPS_PER_SEARCH = 4_000_000

# Pickle this module with the task closure so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_overlaps(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Merge overlapping ``members`` lists within each chunk and emit ``(id, label)`` per member.

    Each merged set is labeled with the member that has the smallest seeded hash.
    """
    for chunk in _coalesce_batches(batches):
        member_lists = chunk["members"].combine_chunks()
        encoded = member_lists.flatten().dictionary_encode()
        hash_order = np.argsort(_hash_ids(encoded.dictionary, seed))
        ranks = np.argsort(hash_order)[encoded.indices.to_numpy()]
        offsets, lengths = list_offsets_and_lengths(member_lists)
        roots = min_component_labels(
            len(hash_order), np.repeat(ranks[offsets], lengths), ranks
        )
        ids = encoded.dictionary.take(hash_order)
        yield pa.record_batch({"id": ids, "label": ids.take(roots)})


def search_components(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Emit BFS levels ``(id, distance, members)`` up to ``k`` hops, given one component per row."""
    for batch in batches:
        pages = batch["pages"].flatten()
        ids = pages.field("id")
        neighbors = pages.field("neighbors")
        targets = pc.index_in(neighbors.flatten(), value_set=ids).to_numpy()
        adj_offsets, degrees = list_offsets_and_lengths(neighbors)
        component_offsets, component_sizes = list_offsets_and_lengths(batch["pages"])
        cumulative_steps = np.cumsum(
            np.repeat(np.add.reduceat(degrees, component_offsets), component_sizes)
        )
        split_points = np.flatnonzero(np.diff(cumulative_steps // STEPS_PER_SEARCH)) + 1
        for sources in np.split(np.arange(len(ids)), split_points):
            levels = _bfs_levels(sources, adj_offsets, degrees, targets)
            for distance, (source_idx, vertex_idx) in zip(range(k + 1), levels):
                source_idx, offsets = np.unique(source_idx, return_index=True)
                offsets = np.append(offsets, len(vertex_idx))
                yield pa.record_batch(
                    {
                        "id": ids.take(source_idx),
                        "distance": np.full(len(source_idx), distance, np.int32),
                        "members": pa.ListArray.from_arrays(
                            offsets, ids.take(vertex_idx)
                        ),
                    }
                )


def _bfs_levels(
    sources: np.ndarray,
    adj_offsets: np.ndarray,
    degrees: np.ndarray,
    targets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (source, vertex) index pairs at distance 0, 1, 2 and so on, sorted by source."""
    num_vertices = len(adj_offsets)
    prev_frontier = sources[:0]
    frontier = sources * num_vertices + sources
    while len(frontier):
        source_idx, vertex_idx = np.divmod(frontier, num_vertices)
        yield source_idx, vertex_idx
        fanout = degrees[vertex_idx]
        edge_idx = np.arange(fanout.sum()) + np.repeat(
            adj_offsets[vertex_idx] - np.cumsum(fanout) + fanout, fanout
        )
        reached = np.sort(
            np.repeat(source_idx, fanout) * num_vertices + targets[edge_idx]
        )
        reached = reached[np.diff(reached, prepend=-1) > 0]
        visited = np.concatenate([prev_frontier, frontier])
        prev_frontier = frontier
        frontier = np.setdiff1d(reached, visited, assume_unique=True)


def min_component_labels(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest vertex index in its connected component."""
    parent = np.arange(num_vertices)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent


def list_offsets_and_lengths(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's start offset in the flattened values, and its length."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets[:-1] - offsets[0], np.diff(offsets)


def _hash_ids(ids: pa.Array, seed: int) -> np.ndarray:
    """Return the seeded hash of each id, batching to limit the Python objects held in memory."""
    hashes = np.empty(len(ids), np.uint64)
    for start in range(0, len(ids), HASH_BATCH_SIZE):
        batch_slice = slice(start, start + HASH_BATCH_SIZE)
        batch_ids = ids[batch_slice].to_numpy(zero_copy_only=False)
        hashes[batch_slice] = hash_array(
            batch_ids, hash_key=f"{seed:016d}", categorize=False
        )
    return hashes


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing at ``CHUNK_BYTES`` or ``CHUNK_IDS``."""
    buffer, num_bytes, num_ids = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_bytes += batch.nbytes
        num_ids += len(batch["members"].flatten())
        if num_bytes >= CHUNK_BYTES or num_ids >= CHUNK_IDS:
            yield pa.Table.from_batches(buffer)
            buffer, num_bytes, num_ids = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)
