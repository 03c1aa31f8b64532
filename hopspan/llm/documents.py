"""Helpers for computing per-document results on narrow rows and joining them back at the end.

All document operators follow these conventions:

- They read ``doc_id`` and ``text``. Null text is treated as empty, and text is never truncated.
- They return one row per input row, so empty input produces empty output.
- Ids may be null or duplicated. Rows are keyed by id and text together, and identical rows get
  identical results.
- An input column with the same name as a result column is overwritten. No other input column is
  read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hopspan.llm.text import text_or_empty

NUM_SALT_BUCKETS = 1024
SPANS_TYPE = "array<struct<start: int, end: int>>"


def doc_key() -> Column:
    """Build the ``doc`` join key from the id and text hash. It is never null, so always joins."""
    return struct(
        col("doc_id").cast("long").alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("doc")


def join_doc_results(
    docs: DataFrame, results: DataFrame, **defaults: Column
) -> DataFrame:
    """Left-join ``results``, which must have at most one row per ``doc``, onto ``docs``.

    Missing results are filled with ``defaults``. Text is only shuffled if it is used downstream.
    """
    result_cols = [name for name in results.columns if name != "doc"]
    keyed = docs.drop(*result_cols).select(
        doc_key().alias(join_key := unused_column_name(docs)), "*"
    )
    joined = keyed.join(
        results.withColumnRenamed("doc", join_key), join_key, "left"
    ).drop(join_key)
    return joined.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing:
        name += "_"
    return name


def salt_bucket(*cols: Column | str) -> Column:
    """Hash ``cols`` into a salt bucket, used to spread a hot key across tasks."""
    return pmod(xxhash64(*cols), lit(NUM_SALT_BUCKETS)).cast("int")


def salted_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    **aggregations: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Return group-level totals, with one row per group and salt bucket (``slice``) of ``df``.

    Each aggregation is a pair of a per-bucket aggregate and a function that merges the partial
    results. Joining the output back on ``keys`` and ``slice`` avoids skew even when one group
    contains most of the table.
    """
    group_window = Window.partitionBy(*keys)
    partial_aggs = [agg.alias(name) for name, (agg, _) in aggregations.items()]
    final_aggs = {
        name: merge(name).over(group_window)
        for name, (_, merge) in aggregations.items()
    }
    return df.groupBy(*keys, "slice").agg(*partial_aggs).withColumns(final_aggs)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner-join, replicating each ``lookup_df`` row only to its key's non-empty salt buckets."""
    salted = df.withColumn("slice", salt_bucket(spread_by))
    replicated = salted.select(*keys, "slice").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "slice"]).drop("slice")


def merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` matches into sorted ``spans`` per ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    return (
        matches.select("doc", "start", "end")
        .distinct()
        .withColumn("opens", is_new_span)
        .withColumn("span_no", F.sum("opens").over(doc_window))
        .groupBy("doc", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def total_span_length(spans: str) -> Column:
    """Sum the lengths of non-overlapping ``spans``."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
