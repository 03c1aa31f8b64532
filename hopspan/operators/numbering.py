"""Integer encoding of vertex ids, for operations that shuffle each id many times."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    zeroifnull,
)

from hopspan.operators.graph import Graph
from hopspan.plans.staging import StagedTable, stage

_ROW_NUMBERS_PER_TASK = 2**33


@dataclass(frozen=True)
class VertexIndex:
    """A graph with integer-encoded ids, and the ``(id, number)`` mapping table to decode them."""

    graph: Graph
    table: DataFrame

    @classmethod
    def of(cls, graph: Graph, table: DataFrame | None = None) -> VertexIndex:
        """Encode the vertex ids of ``graph``, using the mapping in ``table`` if given.

        ``table`` must be materialized and hold a unique number per vertex.
        """
        if table is None:
            table, encoded_neighbors = _index_adjacency_pages(graph)
        else:
            encoded_neighbors = graph.send(table).select(
                "id", col("number").alias("neighbor")
            )
        hubs = graph.hubs
        if hubs:
            hub_loads = table.join(hubs.table.lookup, "id").withColumn(
                "id", col("number")
            )
            hubs = replace(hubs, table=stage(hub_loads.drop("number")))
        adjacency = (
            graph.hubs.scatter(encoded_neighbors, "neighbor")
            .unionByName(graph.hubs.replicate(table), allowMissingColumns=True)
            .repartition(graph.partitions, *(["id", "shard"] if hubs else ["id"]))
            .groupBy("id", "shard")
            .agg(
                F.max("number").alias("number"),
                collect_list("neighbor").alias("neighbors"),
            )
            .where("shard = 0 OR size(neighbors) > 0")
        )
        pages = hubs.tag(adjacency.withColumn("id", col("number"))).select(
            "id",
            "shard",
            coalesce("key_load", size("neighbors")).alias("degree"),
            "neighbors",
        )
        return cls(replace(graph, pages=stage(pages).frame, hubs=hubs), table)

    def numbers_of(self, ids: DataFrame) -> DataFrame:
        """Return the encoded ``id`` of each vertex listed in ``ids``."""
        matched = self.table.join(
            ids.select(col("id").cast("string")), "id", "left_semi"
        )
        return matched.select(col("number").alias("id"))

    def restore(
        self, df: DataFrame, column: str = "id", spread_by: str | None = None
    ) -> DataFrame:
        """Decode ``column`` to the original ids. Set ``spread_by`` to salt skewed hub keys."""
        id_lookup = self.table.select(
            col("number").alias(column), col("id").alias("restored")
        )
        if spread_by is None:
            joined = df.join(id_lookup, column)
        else:
            joined = self.graph.hubs.named(column).look_up(
                df, id_lookup, spread_by, how="inner"
            )
        return joined.withColumn(column, col("restored")).select(*df.columns)


def assign_row_numbers(df: DataFrame, order_by: Sequence[Column] = ()) -> StagedTable:
    """Stage ``df`` with a unique ``number`` per row, less than the ``bound`` metric.

    ``df`` must be materialized. If ``order_by`` is given, it must have no ties, and the numbers
    increase in that order.
    """
    if order_by:
        df = df.orderBy(*order_by)
    with_position = df.withColumns(
        {
            "task": spark_partition_id(),
            "serial": monotonically_increasing_id() % _ROW_NUMBERS_PER_TASK,
        }
    )
    bounds = {name: zeroifnull(F.max(name)) + 1 for name in ("task", "serial")}
    staged = stage(with_position, codec="zstd", **bounds)
    bound = staged.metrics["task"] * staged.metrics["serial"]
    major, minor = ("task", "serial") if order_by else ("serial", "task")
    flat_index = col(major).cast("long") * staged.metrics[minor] + col(minor)
    number = flat_index.cast(narrowest_integer_type(bound))
    numbered = staged.frame.select(*df.columns, number.alias("number"))
    return replace(staged, frame=numbered, metrics={"bound": bound})


def narrowest_integer_type(bound: int) -> str:
    """Return ``int`` if it can hold all numbers below ``bound``, otherwise ``bigint``."""
    return "int" if bound <= 2**31 else "bigint"


def _index_adjacency_pages(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Return the ``(id, number)`` mapping and ``(id, neighbor)`` rows with ``neighbor`` encoded.

    Pages are numbered without a shuffle. Only a hub's overflow pages need a join to get its number.
    """
    is_first_page = col("shard") == 0
    pages = assign_row_numbers(
        graph.pages.where(is_first_page).select("id", "neighbors")
    ).frame
    table = pages.drop("neighbors")
    if graph.hubs:
        overflow_pages = graph.hubs.join(
            graph.hubs.split(table)[0], graph.pages.where(~is_first_page)
        )
        pages = pages.unionByName(overflow_pages.select(*pages.columns))
    return table, pages.select(explode("neighbors"), "number").toDF("id", "neighbor")
