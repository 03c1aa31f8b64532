"""Shared test helpers: input builders, brute-force reference implementations and assertions."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopspan.sources.edge_files import EDGE_SCHEMA

# Low thresholds so that a graph of a few dozen vertices exercises the hub and hot-key code paths.
TINY_LIMITS = {
    "hopspan.operators.graph.PAGE_SIZE": 6,
    "hopspan.operators.graph.MILD_PAIRS_PER_ARC": 0,
    "hopspan.operators.rings.INBOX_LIMIT": 60,
    "hopspan.operators.components.LINKS_PER_TASK": 40,
    "hopspan.operators.intersections.SET_SHARD_ROWS": 20,
    "hopspan.operators.maintenance.HUB_SHARD_ROWS": 6,
    "hopspan.operators.separation.COPIED_MEMBERS": 12,
    "hopspan.operators.separation.PAIRS_PER_END_SHARD": 3,
    "hopspan.operators.propagation.SENDER_SHARD_ROWS": 20,
    "hopspan.operators.selection.SHORTLIST": 24,
    "hopspan.plans.skew.FAN_OUT_SHARD_ROWS": 4,
    "hopspan.plans.skew.LOOKUP_SHARD_ROWS": 6,
    "hopspan.plans.staging.BROADCAST_BYTES": 0,
    "hopspan.plans.staging.BROADCAST_ROWS": 10,
    "hopspan.sources.stored.DELTAS_PER_COMPACTION": 2,
}


@contextmanager
def tiny_limits():
    with pytest.MonkeyPatch.context() as patch:
        for name, value in TINY_LIMITS.items():
            patch.setattr(name, value)
        yield


@contextmanager
def shuffled_joins(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large tables."""
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
    }
    try:
        for name, value in settings.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name in settings:
            spark.conf.unset(f"spark.sql.{name}")


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    sc = spark.sparkContext
    for rdd in sc._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def links(text):
    """Parse a string such as 'a-b b-c' into a list of edge tuples."""
    return [tuple(edge.split("-")) for edge in text.split()]


def make_edge_df(spark, edges):
    return frame(spark, links(edges) if isinstance(edges, str) else edges, EDGE_SCHEMA)


def make_id_df(spark, ids):
    return frame(spark, [(vertex,) for vertex in ids], "id string")


def collect_rows(df):
    """Collect the rows as tuples, preserving the order returned by Spark."""
    return [tuple(row) for row in df.collect()]


def chain(length):
    return [(f"v{i:05d}", f"v{i + 1:05d}") for i in range(length)]


def star(num_leaves, center="hub"):
    return [(center, f"leaf{i:06d}") for i in range(num_leaves)]


def random_edges(seed, num_vertices, edges, hubs=0):
    """Generate a sparse random graph in which each hub is adjacent to a third of the vertices."""
    rng = random.Random(seed)
    ids = [f"v{i}" for i in range(num_vertices)]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(edges)]
    return pairs + [
        (hub, v) for hub in ids[:hubs] for v in rng.sample(ids, num_vertices // 3)
    ]


def adjacency(edges):
    neighbors = defaultdict(set)
    for src, dst in edges:
        if src is not None and dst is not None:
            neighbors[src] |= {dst} - {src}
            neighbors[dst] |= {src} - {dst}
    return dict(neighbors)


def bfs_distances(neighbors, source, k=math.inf):
    """Return the distance from ``source`` to each vertex within ``k`` hops, nearest first."""
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        if distances[vertex] < k:
            for neighbor in neighbors[vertex]:
                if neighbor not in distances:
                    distances[neighbor] = distances[vertex] + 1
                    queue.append(neighbor)
    return distances


def all_pairs_distances(edges, k=math.inf):
    neighbors = adjacency(edges)
    return {
        (source, vertex): hops
        for source in neighbors
        for vertex, hops in bfs_distances(neighbors, source, k).items()
    }


def expected_distance_rows(edges, k=math.inf, least=0):
    return sorted(
        (*pair, hops)
        for pair, hops in all_pairs_distances(edges, k).items()
        if hops >= least
    )


def run_sql(query, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        relation = connection.sql(query)
        return list(relation.columns), relation.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a tolerance for float summation order."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def approx_row(row):
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
        )

    assert sorted(actual, key=sort_key) == list(
        map(approx_row, sorted(expected, key=sort_key))
    )
