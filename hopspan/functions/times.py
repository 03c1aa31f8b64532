"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, trunc

MICROS_PER_SECOND = 1_000_000


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(20, 6)") * MICROS_PER_SECOND).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(start_of_day(date(1970, 1, 1)), timestamp)


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return trunc(timestamp.cast("date"), "week")
