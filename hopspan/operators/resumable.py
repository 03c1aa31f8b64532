"""Breadth-first search that checkpoints each hop so it can be stopped, resumed and extended."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hopspan.operators.graph import TABLE_SCHEMA, Graph
from hopspan.operators.rings import (
    LEVEL_SCHEMA,
    SearchLevel,
    RingSearch,
    validate_max_hops,
    rings_to_pairs,
)
from hopspan.sources.stored import AppendTable


class ResumableSearch:
    """All-pairs search over ``edges``, checkpointed under ``path`` with one batch per hop.

    Any later session can resume from the same directory. Completed hops are not recomputed, and
    partially written hops are ignored. The first hop is the graph itself, so ``edges`` is never
    read again once that hop is written.
    """

    def __init__(self, edges: DataFrame, path: str) -> None:
        spark = edges.sparkSession
        self._edges = edges
        self._first_hop = AppendTable(spark, f"{path}/graph", TABLE_SCHEMA)
        self._later_hops = AppendTable(
            spark, f"{path}/rings", f"{LEVEL_SCHEMA}, distance int"
        )

    def steps(self, k: int) -> Iterator[int]:
        """Compute and checkpoint any missing hops up to ``k``, yielding each hop number."""
        validate_max_hops(k)
        if not self._first_hop.versions():
            self._first_hop.append(Graph.from_edges(self._edges).to_table(), 1)
            yield 1
        search = RingSearch(Graph.from_table(self._first_hop.read()))
        search.levels += [self._level(hop) for hop in self._later_hops.versions()[-2:]]
        while search.depth < k and not search.exhausted:
            hop = search.depth + 1
            self._later_hops.append(
                search.next_level().withColumn("distance", lit(hop)), hop
            )
            yield hop
            search.levels.append(self._level(hop))

    def run(self, k: int) -> DataFrame:
        """Complete the search up to ``k`` hops and return the stored ``(id, neighbor, distance)``."""
        for _ in self.steps(k):
            pass
        initial_rings = RingSearch(Graph.from_table(self._first_hop.read())).rings(
            min(k, 1)
        )
        return rings_to_pairs(initial_rings).unionByName(
            rings_to_pairs(self._later_hops.read(as_of=k))
        )

    def _level(self, hop: int) -> SearchLevel:
        return SearchLevel.stored(hop, self._later_hops.read_batch(hop))
