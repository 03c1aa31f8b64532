"""A streaming job over distance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from hopspan.operators.claims import explode_report_claims
from hopspan.sources.stored import KeyedTable
from hopspan.streaming.base import StreamJob

_SCHEMA = "id string, neighbor string, distance int, first_reported_at timestamp_ntz, reports bigint"


class MinReportedDistances(StreamJob):
    """Track each pair's minimum ``distance``, with its ``first_reported_at`` and ``reports`` count.

    Reports can arrive arbitrarily late, so they are deduplicated by id without a watermark.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._best = KeyedTable(
            spark, f"{folder}/distances", _SCHEMA, ("id", "neighbor")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["report_id"])

    def process(self, batch_df: DataFrame, version: int) -> None:
        stored_df = self._best.read(matching=batch_df.select("id"))
        claims_df = explode_report_claims(batch_df).distinct()
        new_df = claims_df.withColumns(
            {
                "first_reported_at": col("reported_at"),
                "reports": lit(1),
                "fresh": lit(True),
            }
        )
        combined_df = stored_df.unionByName(new_df, allowMissingColumns=True)
        by_distance_df = combined_df.groupBy("id", "neighbor", "distance").agg(
            F.min("first_reported_at").alias("first_reported_at"),
            F.sum("reports").alias("reports"),
            bool_or("fresh").alias("fresh"),
        )
        min_struct = F.min(
            struct("distance", "first_reported_at", "reports", "fresh")
        ).alias("least")
        min_distances_df = (
            by_distance_df.groupBy("id", "neighbor")
            .agg(min_struct)
            .select("id", "neighbor", "least.*")
        )
        self._best.apply(min_distances_df.where("fresh").drop("fresh"), version)

    def result(self) -> DataFrame:
        return self._best.read()
