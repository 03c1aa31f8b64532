"""Jobs that read or write edge files and neighborhood files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hopspan.file_job import run_neighborhood_job
from hopspan.jobs.common import resolve_output_dir
from hopspan.operators.claims import min_distance_claims, explode_report_claims
from hopspan.operators.neighborhoods import neighbor_lists
from hopspan.plans.staging import new_staging_path
from hopspan.sources.edge_files import EDGE_SCHEMA, read_edge_list, write_edge_list
from hopspan.sources.filesystem import require_paths_absent
from hopspan.sources.neighborhood_files import (
    read_neighborhood_lines,
    write_neighborhoods,
)
from hopspan.sources.tables import load_table, publish_table


def neighborhood_file_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Run the file job on the archived edge files and return the output lines."""
    path = f"{resolve_output_dir(spark, output_dir)}/neighborhoods"
    run_neighborhood_job(spark, _restore_edge_files(spark, data_dir), k, path)
    return read_neighborhood_lines(spark, path)


def neighborhood_file_job_ids_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Run the file job without distances and return the output lines."""
    path = f"{resolve_output_dir(spark, output_dir)}/neighborhoods"
    input_path = _restore_edge_files(spark, data_dir)
    run_neighborhood_job(spark, input_path, k, path, include_distance=False)
    return read_neighborhood_lines(spark, path)


def edge_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived edge files into edge and quarantine tables, and return their union."""
    base_dir = resolve_output_dir(spark, output_dir)
    edges_path = f"{base_dir}/edges"
    quarantine_path = f"{base_dir}/rejected"
    require_paths_absent(spark, edges_path, quarantine_path)
    edges = publish_table(
        read_edge_list(spark, _restore_edge_files(spark, data_dir), quarantine_path),
        edges_path,
    )
    rejected_df = spark.read.schema(EDGE_SCHEMA).parquet(quarantine_path)
    accepted_df = edges.withColumn("accepted", lit(True))
    return accepted_df.unionByName(rejected_df.withColumn("accepted", lit(False)))


def clean_edge_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export deduplicated friendships as edge files for the file job, and read them back."""
    base_dir = resolve_output_dir(spark, output_dir)
    friendships = load_table(spark, data_dir, "friendships")
    write_edge_list(friendships, f"{base_dir}/edges", f"{base_dir}/unfit")
    return read_edge_list(spark, f"{base_dir}/edges")


def distance_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each pair's minimum reported distance to neighborhood files and return the lines."""
    path = f"{resolve_output_dir(spark, output_dir)}/neighborhoods"
    claims = explode_report_claims(load_table(spark, data_dir, "distance_reports"))
    write_neighborhoods(neighbor_lists(min_distance_claims(claims)), path)
    return read_neighborhood_lines(spark, path)


def _restore_edge_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived lines verbatim to a directory of text files and return its path."""
    path = new_staging_path(spark, "edge-files")
    load_table(spark, data_dir, "edge_lines").select("line").write.text(path)
    return path
