"""Helpers for 64-bit bitmasks stored as ``bigint``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, call_function, explode, lit, sequence

MASK_BITS = 64


def single_bit_mask(position: Column) -> Column:
    """Return a mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def masks_overlap(left: Column, right: Column) -> Column:
    """Return whether two masks have a set bit in common."""
    return left.bitwiseAND(right) != 0


def explode_bits(df: DataFrame) -> DataFrame:
    """Emit one row per set bit of ``mask``, with its position in ``bit``."""
    positions = explode(sequence(lit(0), lit(MASK_BITS - 1)))
    return df.withColumn("bit", positions).where(bit_get("mask", "bit") == 1)
