"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any of the output ``paths`` already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename the file or directory at ``path`` to ``new_path``, which must not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.rename(hadoop_path, resolve_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subdirectory names of ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())
