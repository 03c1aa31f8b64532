"""Column expressions for the endpoints of an edge or vertex pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, greatest, inline, least, struct


def has_both_endpoints() -> Column:
    """Return whether both ``src`` and ``dst`` are non-null."""
    return col("src").isNotNull() & col("dst").isNotNull()


def sorted_endpoints() -> list[Column]:
    """Return the endpoints ordered so that ``src <= dst``. Assumes both are non-null."""
    return [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]


def explode_both_directions(first: str = "src", second: str = "dst") -> Column:
    """Explode a pair of columns into two rows: the original and the swapped pair."""
    swapped = struct(col(second).alias(first), col(first).alias(second))
    return inline(array(struct(first, second), swapped))


def explode_endpoints() -> Column:
    """Explode ``src`` and ``dst`` into two rows of a single ``id`` column."""
    return explode(array("src", "dst")).alias("id")
