"""Skew-tolerant ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from hopspan.plans.staging import stage


def top_n_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Spark pushes the limit down into each map task, so a skewed group shuffles few of its rows.
    """
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= n)


def with_position_in_group(
    df: DataFrame, key: str, order_by: str, num_partitions: int
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, sorted by ``order_by``.

    Range partitioning splits large groups into slices. Each slice is numbered independently and
    offset by the row count of the preceding slices.
    """
    partitioned = df.repartitionByRange(num_partitions, key, order_by)
    sliced = stage(partitioned.withColumn("slice", spark_partition_id())).frame
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("slice")) - col(
        "count"
    )
    offsets = (
        sliced.groupBy(key, "slice")
        .count()
        .select(key, "slice", offset.alias("offset"))
    )
    local_position = (
        row_number().over(Window.partitionBy(key, "slice").orderBy(order_by)) - 1
    )
    return sliced.join(offsets, [key, "slice"]).select(
        *df.columns, (col("offset") + local_position).alias("position")
    )
