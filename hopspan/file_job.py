"""Batch job that reads edge files and writes neighborhood files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from hopspan.operators.neighborhoods import neighborhoods
from hopspan.operators.rings import validate_max_hops
from hopspan.plans.staging import publishing, stage, staging_scope
from hopspan.sources.edge_files import read_edge_list
from hopspan.sources.neighborhood_files import write_neighborhoods


def run_neighborhood_job(
    spark: SparkSession,
    input_path: str,
    k: int,
    output_path: str,
    include_distance: bool = True,
    strict: bool = False,
    quarantine_path: str | None = None,
) -> None:
    """Read edge files and write each vertex's neighbors within ``k`` hops as a line of text.

    Malformed lines go to ``quarantine_path`` (default ``<output_path>.rejected``); with ``strict``
    the first one fails the job instead. If an output path already exists, the job fails before
    writing anything. Both outputs are published only on success, so a failed run can be retried
    without cleanup. Intermediate tables are deleted when the job ends.
    """
    validate_max_hops(k)
    quarantine_paths = (
        [] if strict else [quarantine_path or f"{output_path.rstrip('/')}.rejected"]
    )
    with staging_scope(spark), publishing(spark, *quarantine_paths, output_path) as (
        *tmp_quarantine,
        tmp_output,
    ):
        edges = read_edge_list(spark, input_path, *tmp_quarantine)
        if strict:
            edges = stage(edges).frame
        write_neighborhoods(neighborhoods(edges, k), tmp_output, include_distance)
