"""Read and write neighbor lists as text files with one line per vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from hopspan.functions import neighborhood_text
from hopspan.sources.filesystem import require_paths_absent
from hopspan.sources.tables import publish_table


def format_lines(neighborhoods: DataFrame, include_distance: bool = True) -> DataFrame:
    """Format each ``(id, friends, distances)`` row as a ``line``, preserving row order."""
    distances = col("distances") if include_distance else None
    line = neighborhood_text.format_neighborhood_line(
        col("id"), col("friends"), distances
    )
    return neighborhoods.select(line.alias("line"))


def write_neighborhoods(
    neighborhoods: DataFrame, path: str, include_distance: bool = True
) -> None:
    """Write the lines to a new directory. Its part files, sorted by name, preserve row order."""
    require_paths_absent(neighborhoods.sparkSession, path)
    format_lines(neighborhoods, include_distance).write.text(path)


def read_neighborhood_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files into a ``line`` column. A carriage return is part of an id, not a line break."""
    return spark.read.text(path, lineSep="\n").select(col("value").alias("line"))


def read_neighborhoods(spark: SparkSession, path: str) -> DataFrame:
    """Read files that were written with distances into flat ``(id, neighbor, distance)`` rows."""
    line, token = col("line"), col("token")
    lines = read_neighborhood_lines(spark, path).select(
        neighborhood_text.parse_line_vertex(line).alias("id"), "line"
    )
    tokens = lines.select(
        "id", explode(neighborhood_text.parse_line_tokens(line)).alias("token")
    )
    return tokens.select(
        "id",
        neighborhood_text.parse_token_neighbor(token).alias("neighbor"),
        neighborhood_text.parse_token_distance(token).alias("distance"),
    )


def import_neighborhoods(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Store the neighborhood files at ``path`` as a flat Parquet table, and return that table."""
    return publish_table(read_neighborhoods(spark, path), table_path)
