"""Partition counts for shuffles that feed a fan-out.

Adaptive query execution sizes partitions by input bytes. That leaves too little parallelism for
a stage whose rows multiply after the shuffle, so such stages are sized by expected row count.

Rows that are only collected into lists are repartitioned before grouping. Map-side aggregation
would add a sort without reducing the shuffle size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MIN_ROWS_PER_TASK = 20_000
MOST_ROWS_PER_TASK = 4_000_000


def choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count that uses every core without making tasks too small or too large."""
    parallelism = min(
        math.ceil(num_rows / MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(2, parallelism, math.ceil(num_rows / MOST_ROWS_PER_TASK))


@contextmanager
def held_in_place(table: DataFrame, partitions: int, *keys: str) -> Iterator[DataFrame]:
    """Temporarily cache a stored ``table`` partitioned by ``keys``, so joins on them don't shuffle it."""
    cached = table.repartition(partitions, *keys).sortWithinPartitions(*keys).persist()
    try:
        # Spark uses a cache's partitioning only after the cache is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()
