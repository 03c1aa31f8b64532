"""Remove boilerplate lines that appear in many documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from hopspan.llm.documents import (
    join_doc_results,
    doc_key,
    salted_group_totals,
    salt_bucket,
    unused_column_name,
)
from hopspan.llm.text import WHITESPACE_CHARS, ascii_lower, text_or_empty
from hopspan.plans.staging import stage


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drop common lines, adding ``kept_text``, ``n_lines`` and ``dropped_lines`` (0-based indices).

    Line comparison ignores leading and trailing whitespace and ASCII case. A line of at least
    ``min_chars`` characters that appears under at least ``min_docs`` distinct ids is removed from
    every document except the one with the largest of those ids.

    Null or empty text is treated as one empty line. Rows that share an id count as one document.
    Rows with a null id do not count toward ``min_docs``, but still have common lines removed. See
    ``documents`` for the shared conventions.
    """
    lines = stage(_hash_lines(docs, min_chars)).frame.withColumn(
        "slice", _doc_id_salt()
    )
    line_stats = salted_group_totals(
        lines,
        ["hash", "check"],
        n_docs=(count_distinct("doc.id"), F.sum),
        keeper=(F.max("doc.id"), F.max),
    )
    dropped = (
        lines.join(
            line_stats.where(col("n_docs") >= min_docs), ["hash", "check", "slice"]
        )
        .where(~col("doc.id").eqNullSafe(col("keeper")))
        .groupBy("doc")
        .agg(sort_array(collect_set("position")).alias("dropped_lines"))
    )
    return _rebuild_text(
        join_doc_results(docs, dropped, dropped_lines=array().cast("array<int>"))
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash each line of at least ``min_chars`` twice; 128 bits make collisions negligible."""
    lines = docs.select(doc_key(), text_or_empty().alias("text")).select(
        "doc", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITESPACE_CHARS)))
    long_lines = trimmed.where(length("line") >= min_chars)
    return long_lines.withColumn("line", ascii_lower(col("line"))).select(
        "doc",
        "position",
        xxhash64("line").alias("hash"),
        xxhash64(lit(1), "line").alias("check"),
    )


def _doc_id_salt() -> Column:
    """Map each id to one salt bucket, so per-bucket distinct id counts can be summed."""
    return salt_bucket(coalesce("doc.id", "doc.text_hash"))


def _rebuild_text(docs: DataFrame) -> DataFrame:
    lines_col = unused_column_name(docs)
    kept_indices = array_except(sequence(lit(0), size(lines_col) - 1), "dropped_lines")
    output_cols = {
        "n_lines": size(lines_col).cast("long"),
        "kept_text": array_join(
            transform(kept_indices, lambda i: get(lines_col, i)), "\n"
        ),
    }
    return (
        docs.withColumn(lines_col, split(text_or_empty(), "\n"))
        .withColumns(output_cols)
        .drop(lines_col)
    )
