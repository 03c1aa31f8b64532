"""Read, audit and write headerless tab-separated edge files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    lit,
    raise_error,
    when,
)

from hopspan.functions import edge_text
from hopspan.functions.pairs import has_both_endpoints, sorted_endpoints
from hopspan.plans.staging import stage
from hopspan.sources.filesystem import require_paths_absent

EDGE_SCHEMA = "src string, dst string"
LINE_CLASSES = ("blank", "short", "long", "empty_end", "good")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """``(src, dst, line)`` for every ``line`` that is not blank; a missing or empty end is null."""
    line, fields = col("line"), col("fields")
    # Split inside a generator so that downstream filters don't re-evaluate the split per field.
    split_fields = explode(array(edge_text.split_raw_fields(line))).alias("fields")
    return (
        lines.where(~edge_text.is_blank(line))
        .select("line", split_fields)
        .select(
            edge_text.field_value(fields, 0).alias("src"),
            edge_text.field_value(fields, 1).alias("dst"),
            "line",
        )
    )


def split_edge_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines`` and return the valid edges and the rejected rows."""
    return _split_parsed(parse_edge_lines(lines))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a directory of text files into a raw ``line`` column."""
    return spark.read.text(path).select(col("value").alias("line"))


def read_edge_list(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read ``(src, dst)`` edges from the files at ``path``. Fields after the second are ignored.

    Lines with a missing or empty endpoint are written to ``quarantine_path``, and the text is parsed
    only once. Without that path the read is strict: such a line fails the action that reads it.
    """
    lines = read_lines(spark, path)
    if quarantine_path is None:
        return parse_edge_lines(lines).select(
            _require_endpoint("src"), _require_endpoint("dst")
        )
    edges, rejected = _split_parsed(
        stage(_nullify_valid_lines(parse_edge_lines(lines))).frame
    )
    rejected.write.parquet(quarantine_path)
    return edges


def write_edge_list(edges: DataFrame, path: str, quarantine_path: str) -> None:
    """Write deduplicated undirected edges with the smaller id first, keeping self-loops.

    Rows with an id that the format cannot represent are written to ``quarantine_path``.
    """
    require_paths_absent(edges.sparkSession, path, quarantine_path)
    src, dst = col("src"), col("dst")
    is_writable = edge_text.is_writable_id(src) & edge_text.is_writable_id(dst)
    edges.where(~is_writable).write.parquet(quarantine_path)
    distinct_edges = edges.where(is_writable).select(*sorted_endpoints()).distinct()
    distinct_edges.select(edge_text.format_edge_line(src, dst)).write.text(path)


def audit_edge_lines(lines: DataFrame) -> DataFrame:
    """Count the lines of each class per ``file_name`` and report whether the file is well formed.

    ``line_id`` orders a file's lines. A header counts as a good line, so it is reported separately.
    """
    line = col("line")
    classified = lines.withColumn(
        "fields", edge_text.split_raw_fields(line)
    ).withColumn("kind", edge_text.classify_line(line, col("fields")))
    first_header_id = F.min(when(line == "src\tdst", col("line_id")))
    counts = classified.groupBy("file_name").agg(
        *[
            count_if(col("kind") == kind).alias(f"{kind}_lines")
            for kind in LINE_CLASSES
        ],
        first_header_id.eqNullSafe(F.min("line_id")).alias("starts_with_header"),
    )
    malformed_count = col("short_lines") + col("long_lines") + col("empty_end_lines")
    return counts.withColumn("passes", malformed_count == 0)


def _split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    return parsed.where(has_both_endpoints()).select("src", "dst"), parsed.where(
        ~has_both_endpoints()
    )


def _nullify_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("line", when(~has_both_endpoints(), col("line")))


def _require_endpoint(end: str) -> Column:
    message = concat(lit("edge line with a missing or empty end: "), col("line"))
    return (
        when(has_both_endpoints(), col(end)).otherwise(raise_error(message)).alias(end)
    )
