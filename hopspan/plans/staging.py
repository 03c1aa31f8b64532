"""Truncate lineage by writing intermediate results to shared storage.

A staged result is an ordinary Parquet table under ``spark.checkpoint.dir``. It survives
executor loss, and Spark plans later joins from its actual size instead of an estimate.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count, lit

from hopspan.sources.filesystem import (
    rename,
    require_paths_absent,
    resolve_path,
    size_in_bytes,
)

BROADCAST_ROWS = 20_000
BROADCAST_BYTES = 4 << 20

# Ids gain little from dictionary encoding. Without it, file size is a reasonable proxy for
# in-memory size, which Spark uses to decide what to broadcast.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


@dataclass(frozen=True)
class StagedTable:
    """A materialized intermediate table and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    _path: str

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame to use in joins, with a broadcast hint if its row count is small."""
        return broadcast(self.frame) if self.rows <= BROADCAST_ROWS else self.frame

    def is_small(self) -> bool:
        """Return whether the table is small enough to broadcast, by row count or file size."""
        spark = self.frame.sparkSession
        return (
            self.rows <= BROADCAST_ROWS
            or size_in_bytes(spark, self._path) <= BROADCAST_BYTES
        )

    def release(self) -> None:
        """Delete the table's files. Queries that depend on ``frame`` cannot run afterwards."""
        _delete_folder(self.frame.sparkSession, self._path)


def get_staging_root(spark: SparkSession) -> str:
    """Return the staging directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_temp_root()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's staging directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_staging_root(spark)}/hopspan-{app_id}/{prefix}-{uuid.uuid4().hex}"


def stage(
    frame: DataFrame,
    session: SparkSession | None = None,
    codec: str = "snappy",
    **metrics: Column,
) -> StagedTable:
    """Write ``frame`` to Parquet and read it back, computing aggregate ``metrics`` during the write.

    Pass ``session`` to read the table in a different session from the one that wrote it.
    """
    spark = session or frame.sparkSession
    path = new_staging_path(spark, "staged")
    if (staged_paths := _staged_in_scope.get()) is not None:
        staged_paths.append(path)
    observed, observation = observe(frame, rows=count(lit(1)), **metrics)
    observed.write.options(**_PARQUET_OPTIONS).parquet(path, compression=codec)
    metric_values = dict(observation.get)
    staged_df = spark.read.schema(frame.schema).parquet(path)
    return StagedTable(staged_df, metric_values.pop("rows"), metric_values, path)


def measure(frame: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Evaluate aggregate ``metrics`` over ``frame`` without a final shuffle."""
    observed, observation = observe(frame, **metrics)
    observed.write.format("noop").mode("append").save()
    return observation.get


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit.

    Write results elsewhere before exiting: DataFrames built in the block are unreadable after it.
    """
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            _delete_folder(spark, path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def publishing(spark: SparkSession, *paths: str) -> Iterator[list[str]]:
    """Yield a temporary sibling path for each of ``paths``, and rename them into place on success.

    If the block fails, nothing is left at ``paths``, so the job can safely be rerun.
    """
    require_paths_absent(spark, *paths)
    temp_paths = [f"{path.rstrip('/')}.draft-{uuid.uuid4().hex}" for path in paths]
    try:
        yield temp_paths
        require_paths_absent(spark, *paths)
        for temp_path, path in zip(temp_paths, paths):
            rename(spark, temp_path, path)
    finally:
        for temp_path in temp_paths:
            _delete_folder(spark, temp_path)


def observe(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate ``metrics`` to be computed by the first action on the returned DataFrame."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return frame.observe(observation, *metric_cols), observation


@cache
def _create_temp_root() -> str:
    """Create a temporary staging directory for local mode that is deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="hopspan-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def _delete_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.delete(hadoop_path, True)
