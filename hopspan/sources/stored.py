"""Versioned Parquet tables with atomic commits.

Each commit is a new subfolder that becomes visible once Spark writes its ``_SUCCESS`` marker.
Nothing is overwritten, so an interrupted write leaves the previous state intact, and retrying a
committed version is a no-op. A table supports one writer at a time. A process deletes only the
superseded commits it wrote itself; the table's owner must clean up those from earlier runs.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc_nulls_last,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from hopspan.plans.staging import measure
from hopspan.sources.filesystem import (
    exists,
    resolve_path,
    size_in_bytes,
    list_subfolders,
)

DELTAS_PER_COMPACTION = 8
# Rewrite a snapshot only once its deltas have grown to this fraction of its size.
REWRITE_THRESHOLD = 0.5

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_written_in_this_run: set[str] = set()


class InclusiveRange(NamedTuple):
    """An integer range that includes both bounds."""

    low: int
    high: int

    def widened(self, margin: int) -> InclusiveRange:
        """Return the range extended by ``margin`` at both ends."""
        return InclusiveRange(self.low - margin, self.high + margin)

    def overlaps(self, other: InclusiveRange) -> bool:
        """Return whether the two ranges intersect."""
        return self.low <= other.high and other.low <= self.high


class Commit(NamedTuple):
    """A single table write, stored in a folder ``<version>-<kind>-<random>[_<low>_<high>]``."""

    version: int
    kind: str
    span: InclusiveRange | None
    path: str


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    path: str
    schema: str

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(commit.version for commit in self.steps())

    def steps(
        self, predicate: Callable[[Commit], bool] = lambda commit: True
    ) -> Iterator[Commit]:
        """Yield completed commits matching ``predicate``, newest first, without probing others."""
        last_version = None
        for name in reversed(list_subfolders(self.spark, self.path)):
            version, kind, suffix = name.split("-", 2)
            bounds = [int(bound) for bound in suffix.split("_")[1:]]
            commit = Commit(
                int(version),
                kind,
                InclusiveRange(*bounds) if bounds else None,
                f"{self.path}/{name}",
            )
            if commit.version == last_version or not predicate(commit):
                continue
            if exists(self.spark, f"{commit.path}/_SUCCESS"):
                last_version = commit.version
                yield commit

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        span: InclusiveRange | None,
        partition_col: str | None = None,
    ) -> str:
        suffix = "_".join([uuid.uuid4().hex, *map(str, span or ())])
        path = f"{self.path}/{version:08d}-{kind}-{suffix}"
        df.write.options(**_PARQUET_OPTIONS).parquet(path, partitionBy=partition_col)
        return path

    def _read(self, commits: Iterable[Commit]) -> DataFrame:
        return _read_commits(self.spark, self.schema, commits)


@dataclass(frozen=True)
class AppendTable(_VersionedTable):
    """An append-only table of versioned batches, each committed exactly once."""

    def append(
        self, df: DataFrame, version: int, span: InclusiveRange | None = None
    ) -> None:
        """Append ``df`` as batch ``version`` unless it exists. ``span`` is the range it covers."""
        if not any(self.steps(lambda commit: commit.version == version)):
            self._write(df, version, "batch", span)

    def read(
        self, as_of: float = math.inf, overlapping: InclusiveRange | None = None
    ) -> DataFrame:
        """Read batches up to version ``as_of``, pruning those entirely outside ``overlapping``."""

        def should_read(commit: Commit) -> bool:
            is_disjoint = (
                overlapping and commit.span and not commit.span.overlaps(overlapping)
            )
            return commit.version <= as_of and not is_disjoint

        return self._read(self.steps(should_read))

    def read_batch(self, version: int) -> DataFrame:
        """Read the batch with the given version."""
        return self._read(self.steps(lambda commit: commit.version == version))


@dataclass(frozen=True)
class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    An update writes only the changed rows, as a delta that readers merge with the latest snapshot.
    Every ``DELTAS_PER_COMPACTION`` deltas are compacted into one, and the snapshot is rewritten
    only once they are large relative to it. Snapshots and compacted deltas are hash-partitioned on
    the first key, with one partition per cluster core, and their span records the partition id
    range. A table without ``keys`` is unpartitioned and can only be replaced in full.

    With ``gather_parts`` disabled, each task writes its own file to each partition. This avoids a
    full-table shuffle and suits data produced by a few large tasks.
    """

    keys: tuple[str, ...]
    gather_parts: bool = True

    def read(
        self,
        as_of: float = math.inf,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows as of version ``as_of`` if it has not been expired.

        ``matching`` contains the first key column and optionally others. The result is semi-joined
        with it, and partitions that cannot contain a match are pruned. ``where`` also filters the
        result, and is applied to the snapshot before the shuffle.
        """
        predicate = lit(True) if where is None else where
        snapshot, deltas = self._live_steps(as_of)
        partition_ids = self._parts_holding(matching, snapshot + deltas)
        base_df = (
            self._scan(snapshot[0], self.schema, partition_ids)
            if snapshot
            else self._read([])
        )
        base_df = base_df.where(predicate)
        if not deltas:
            return _filter_matching(base_df, matching)
        changes_df = self._changes(deltas, partition_ids)
        if matching is not None:
            history_df = _filter_matching(
                changes_df.unionByName(base_df, allowMissingColumns=True), matching
            )
            return (
                _drop_tombstones(self._latest(history_df))
                .where(predicate)
                .select(*base_df.columns)
            )
        upserts_df = _drop_tombstones(
            self._latest(changes_df) if len(deltas) > 1 else changes_df
        )
        return self._overlay(base_df, changes_df, upserts_df.where(predicate))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``, as ``version`` or else the next version."""
        if (version := self._claim(version)) is not None:
            self._write_whole(df, version, "snapshot")

    def apply(
        self, changes_df: DataFrame, version: int | None = None, compact: bool = False
    ) -> None:
        """Upsert ``changes_df`` (one row per key), deleting the keys where ``deleted`` is true.

        ``compact`` forces a new snapshot, so that deleted rows are purged from the live files.
        """
        if (version := self._claim(version)) is None:
            return
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", lit(False))
        snapshot, deltas = self._live_steps()
        compaction_due = len(deltas) >= DELTAS_PER_COMPACTION
        rewrite_due = compaction_due and self._size(
            deltas
        ) >= REWRITE_THRESHOLD * self._size(snapshot)
        if compact or rewrite_due or not snapshot:
            snapshot_df = self._overlay(
                self.read(), changes_df, _drop_tombstones(changes_df)
            )
            self._write_whole(snapshot_df, version, "snapshot")
        elif compaction_due:
            new_delta_df = changes_df.withColumn("step", lit(version))
            history_df = self._changes(deltas, {}).unionByName(new_delta_df)
            self._write_whole(self._latest(history_df), version, "merged")
        else:
            _written_in_this_run.add(self._write(changes_df, version, "delta", None))

    def has_deltas(self) -> bool:
        """Return whether the live files may still contain replaced or deleted rows."""
        return bool(self._live_steps()[1])

    def expire(self) -> list[str]:
        """Delete superseded commits written by this process; return the other superseded paths.

        The returned paths are no longer read, and the table's owner can delete them at any time.
        """
        live_paths = {
            commit.path for commits in self._live_steps() for commit in commits
        }
        superseded_paths = {
            f"{self.path}/{name}" for name in list_subfolders(self.spark, self.path)
        } - live_paths
        owned_paths = superseded_paths & _written_in_this_run
        for path in owned_paths:
            filesystem, hadoop_path = resolve_path(self.spark, path)
            filesystem.delete(hadoop_path, True)
            _written_in_this_run.remove(path)
        return sorted(superseded_paths - owned_paths)

    def _write_whole(self, df: DataFrame, version: int, kind: str) -> None:
        """Write a commit that supersedes others, retaining them for readers until the next one."""
        self.expire()
        partition_range, partition_col = None, None
        if self.keys:
            partition_range = InclusiveRange(
                0, self.spark.sparkContext.defaultParallelism - 1
            )
            partition_col = "part"
            df = df.withColumn(partition_col, self._part(partition_range))
            if self.gather_parts:
                df = df.hint("rebalance", partition_col)
        _written_in_this_run.add(
            self._write(df, version, kind, partition_range, partition_col)
        )

    def _part(self, partition_range: InclusiveRange) -> Column:
        return pmod(
            xxhash64(col(self.keys[0]).cast("string")), lit(partition_range.high + 1)
        )

    def _parts_holding(
        self, matching: DataFrame | None, commits: list[Commit]
    ) -> dict[InclusiveRange, list[int]]:
        """Return the partition ids that ``matching`` hashes to, per partitioning of ``commits``."""
        ranges = {
            f"of_{commit.span.high}": commit.span for commit in commits if commit.span
        }
        if matching is None or not ranges:
            return {}
        agg_exprs = {
            name: collect_set(self._part(span)) for name, span in ranges.items()
        }
        return {
            ranges[name]: list(ids)
            for name, ids in measure(matching, **agg_exprs).items()
        }

    def _scan(
        self,
        commit: Commit,
        schema: str,
        partition_ids: dict[InclusiveRange, list[int]],
    ) -> DataFrame:
        if commit.span is None:
            return self.spark.read.schema(schema).parquet(commit.path)
        df = self.spark.read.schema(f"{schema}, part bigint").parquet(commit.path)
        if commit.span in partition_ids:
            df = df.where(col("part").isin(partition_ids[commit.span]))
        return df.drop("part")

    def _changes(
        self, deltas: list[Commit], partition_ids: dict[InclusiveRange, list[int]]
    ) -> DataFrame:
        schema = f"{self.schema}, deleted boolean"
        delta_dfs = [
            self._scan(d, schema, partition_ids).withColumn("step", lit(d.version))
            for d in deltas
        ]
        return reduce(DataFrame.unionByName, delta_dfs)

    def _size(self, commits: list[Commit]) -> int:
        return sum(size_in_bytes(self.spark, commit.path) for commit in commits)

    def _claim(self, version: int | None) -> int | None:
        """Return the version to write, or None if the table is already at or past ``version``."""
        latest_version = next((commit.version for commit in self.steps()), -1)
        if version is None:
            return latest_version + 1
        return version if version > latest_version else None

    def _live_steps(self, as_of: float = math.inf) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot, if any, and the later deltas not superseded by compaction."""
        deltas = []
        for commit in self.steps(lambda commit: commit.version <= as_of):
            if commit.kind == "snapshot":
                return [commit], deltas
            if not deltas or deltas[-1].kind != "merged":
                deltas.append(commit)
        return [], deltas

    def _latest(self, history_df: DataFrame) -> DataFrame:
        """Return the latest row for each key, ordered by the commit version in ``step``."""
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc_nulls_last("step"))
        )
        return (
            history_df.withColumn("age", row_num)
            .where(col("age") == 1)
            .drop("age", "step")
        )

    def _overlay(
        self, base_df: DataFrame, changes_df: DataFrame, upserts_df: DataFrame
    ) -> DataFrame:
        unchanged_df = base_df.join(changes_df, list(self.keys), "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(upserts_df.select(*base_df.columns))


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by the date in ``column``. Each partition is replaced independently."""

    spark: SparkSession
    path: str
    schema: str
    column: str

    def replace(self, df: DataFrame, days: Sequence[date]) -> None:
        """Replace the partitions for ``days`` with rows from ``df``, scanning it once per day."""
        for day in days:
            self._partition(f"{self.column}={day}").replace(
                df.where(col(self.column) == day)
            )

    def read(self) -> DataFrame:
        """Read the current rows of all partitions."""
        partitions = [
            self._partition(name) for name in list_subfolders(self.spark, self.path)
        ]
        latest_commits = [
            commit
            for partition in partitions
            for commit in islice(partition.steps(), 1)
        ]
        return _read_commits(self.spark, self.schema, latest_commits)

    def _partition(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", self.schema, keys=())


def _read_commits(
    spark: SparkSession, schema: str, commits: Iterable[Commit]
) -> DataFrame:
    paths = [commit.path for commit in commits]
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(~col("deleted").eqNullSafe(True))


def _filter_matching(df: DataFrame, matching: DataFrame | None) -> DataFrame:
    if matching is None:
        return df
    return df.join(matching, matching.columns, "left_semi").select(*df.columns)
