"""Handle data skew by salting hot keys across tasks, without dropping rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from hopspan.plans.partitioning import choose_num_partitions
from hopspan.plans.staging import StagedTable, observe, stage

GROUP_SALT_BUCKETS = 4096
FAN_OUT_SHARD_ROWS = 1000
LOOKUP_SHARD_ROWS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Keys with too much load for one task, and the number of shards (salt buckets) for each.

    One side of a join is salted across a key's shards and the other is replicated to all of them.
    All other keys use shard 0. The instance is falsy when there are no hot keys.
    ``total_load`` is the load of all keys, hot or not.
    """

    keys: tuple[str, ...]
    table: StagedTable | None = None
    total_load: int = 0

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        threshold: int,
        weight: Column | None = None,
    ) -> HotKeys:
        """Find the keys whose row count, or summed ``weight``, exceeds ``threshold``."""
        load = count(lit(1)) if weight is None else F.sum(weight)
        per_key = df.groupBy(*keys).agg(load.alias("key_load"))
        loads, observation = observe(per_key, total=F.sum("key_load"))
        hot = loads.where(col("key_load") > threshold)
        table = stage(
            hot.withColumn("key_shards", ceil(col("key_load") / threshold).cast("int"))
        )
        return cls(
            tuple(keys), table if table.rows else None, observation.get["total"] or 0
        )

    def __bool__(self) -> bool:
        return self.table is not None

    @property
    def placement(self) -> list[str]:
        """The partitioning columns for salted or replicated rows."""
        return [*self.keys, "shard"] if self else list(self.keys)

    def named(self, *keys: str) -> HotKeys:
        """Return a copy with the key columns renamed to ``keys``."""
        if not self:
            return replace(self, keys=keys)
        renamed = self.table.frame.withColumnsRenamed(dict(zip(self.keys, keys)))
        return replace(self, keys=keys, table=replace(self.table, frame=renamed))

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``key_load`` and ``key_shards``, both null unless the key is hot."""
        if not self:
            return df.withColumns(
                {
                    "key_load": lit(None).cast("long"),
                    "key_shards": lit(None).cast("int"),
                }
            )
        return df.join(self.table.lookup, list(self.keys), "left")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows with hot keys and all other rows."""
        if not self:
            return df.limit(0), df
        hot, keys = self.table.lookup, list(self.keys)
        return df.join(hot, keys, "left_semi"), df.join(hot, keys, "left_anti")

    def scatter(self, df: DataFrame, *salt_cols: str) -> DataFrame:
        """Add ``shard``, assigning each row to one of its key's shards by hashing ``salt_cols``."""
        return (
            self.tag(df)
            .withColumn("shard", shard_id(*salt_cols))
            .drop("key_load", "key_shards")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Add ``shard``, replicating each row to every shard of its key."""
        all_shards = expr("explode(sequence(0, coalesce(key_shards, 1) - 1))")
        return (
            self.tag(df).withColumn("shard", all_shards).drop("key_load", "key_shards")
        )

    def join(self, df: DataFrame, salted: DataFrame) -> DataFrame:
        """Inner-join ``df`` to a table already salted on these keys with ``scatter``."""
        if not self:
            return df.join(salted, list(self.keys))
        return self.replicate(df).join(salted, [*self.keys, "shard"])

    def look_up(
        self,
        df: DataFrame,
        table: DataFrame,
        spread_by: str,
        how: str = "left",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join a ``table`` with few rows per key, salting the hot keys of ``df`` by ``spread_by``.

        ``how`` must be an inner join or one of the left join types.
        """
        on = [*self.keys, *also_on]
        if not self:
            return df.join(table, on, how)
        # Null keys never match, so their rows can go to any shard.
        shard = when(isnull(self.keys[0]), F.hash(spread_by)).otherwise(col("shard"))
        salted = self.scatter(df, spread_by).withColumn("shard", shard)
        return salted.join(self.replicate(table), [*on, "shard"], how).drop("shard")

    def spread_join(
        self, left: DataFrame, right: DataFrame, spread_by: str
    ) -> DataFrame:
        """Inner-join, salting the hot keys of ``right`` by its ``spread_by`` column.

        Hot keys are always shuffled: with a broadcast join, all of a key's output would come from
        the few tasks that hold its rows. Spark chooses the join strategy for the remaining keys.
        """
        if not self:
            return left.join(right, list(self.keys))
        spark = left.sparkSession
        on = [*self.keys, "shard"]
        num_partitions = max(
            choose_num_partitions(spark, self.total_load),
            spark.sparkContext.defaultParallelism,
        )
        hot_left, other_left = self.split(left)
        hot_right, other_right = self.split(right)
        salted = (
            self.scatter(hot_right, spread_by)
            .repartition(num_partitions, *on)
            .hint("merge")
        )
        hot_joined = (
            self.replicate(hot_left)
            .repartition(num_partitions, *on)
            .join(salted, on)
            .drop("shard")
        )
        return other_left.join(other_right, list(self.keys)).unionByName(hot_joined)


@dataclass(frozen=True)
class LookupTable:
    """A lookup table, keyed by its first column, that tolerates skewed lookups.

    A small table is broadcast. A larger one is shuffled, with its hot keys (``busy``) sharded.
    """

    table: DataFrame
    busy: HotKeys

    @classmethod
    def of(cls, table: StagedTable, lookup_keys: DataFrame) -> LookupTable:
        """Wrap ``table``. ``lookup_keys`` has one row per lookup and is read only for a large table."""
        if table.is_small():
            return cls(broadcast(table.frame), HotKeys(("id",)))
        return cls(table.frame, find_hot_lookup_keys(lookup_keys))

    def join(
        self, df: DataFrame, key: str, spread_by: str, how: str = "left"
    ) -> DataFrame:
        """Join the table to ``df`` on the column ``key``; see ``HotKeys.look_up``."""
        table = self.table.toDF(key, *self.table.columns[1:])
        return self.busy.named(key).look_up(df, table, spread_by, how)


def find_hot_lookup_keys(lookup_keys: DataFrame) -> HotKeys:
    """Find the values in the single-column ``lookup_keys`` that are too frequent for one task."""
    return HotKeys.find(lookup_keys.toDF("id"), ["id"], LOOKUP_SHARD_ROWS)


def shard_id(*salt_cols: str) -> Column:
    """Return the shard number for a row tagged by ``HotKeys.tag``."""
    return coalesce(pmod(xxhash64(*salt_cols), col("key_shards")).cast("int"), lit(0))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Run a many-to-many inner join that spreads each hot key of ``right`` across tasks."""
    return HotKeys.find(right, keys, FAN_OUT_SHARD_ROWS).spread_join(
        left, right, spread_by
    )


def with_group_summary(df: DataFrame, key: str) -> DataFrame:
    """Add the row count (``group_size``) and minimum id (``least_id``) of each ``key`` group.

    Groups are aggregated and joined back per salt bucket, so a group that holds most of the table
    is never sorted or joined in one task.
    """
    salted = df.withColumn("salt", pmod(xxhash64("id"), lit(GROUP_SALT_BUCKETS)))
    window = Window.partitionBy(key)
    partials = salted.groupBy(key, "salt").agg(
        count("id").alias("rows"), F.min("id").alias("id")
    )
    summary = partials.select(
        key,
        "salt",
        F.sum("rows").over(window).alias("group_size"),
        F.min("id").over(window).alias("least_id"),
    )
    return salted.join(summary, [key, "salt"]).drop("salt")
