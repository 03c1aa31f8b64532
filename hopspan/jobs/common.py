"""Input loading and output path helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from hopspan.operators.graph import Graph
from hopspan.plans.staging import new_staging_path
from hopspan.sources.tables import load_table


def load_graph(spark: SparkSession, data_dir: str, table_name: str) -> Graph:
    """Build an undirected graph from an input table's ``src`` and ``dst`` columns."""
    return Graph.from_edges(load_table(spark, data_dir, table_name))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared staging directory."""
    return output_dir or new_staging_path(spark, "output")
