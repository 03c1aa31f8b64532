"""Streaming jobs over the contact log.

``sent_at`` comes from the sender's clock, which may be arbitrarily far ahead, so a watermark on it
would drop on-time rows. Instead of using watermarks, each job stores its batches with the time
range they cover, and looks for duplicates and join matches only in those that overlap the current
batch. This is exact for any arrival order, and reads little data while the log is roughly ordered.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_from_unix_date,
    every,
    explode,
    expr,
    lit,
    make_dt_interval,
    unix_date,
)

from hopspan.functions.pairs import explode_endpoints, sorted_endpoints
from hopspan.functions.times import epoch_micros
from hopspan.operators.graph import Graph
from hopspan.operators.separation import PairSearch
from hopspan.plans.skew import salted_join
from hopspan.plans.staging import stage
from hopspan.sources.stored import AppendTable, KeyedTable
from hopspan.streaming.base import StreamJob, get_batch_range

MAX_DELAY_HOURS = 24

_DAILY_DEGREE_SCHEMA = (
    "sent_date date, id string, contact_count bigint, neighbors bigint"
)
_COUNTED_CONTACT_SCHEMA = "contact_id bigint, sent_date date, src string, dst string"
_CONTACT_DISTANCE_SCHEMA = "contact_id bigint, distance int"
_SEEN_CONTACT_SCHEMA = "contact_id bigint, src string, dst string, sent bigint"
_RELAY_PATH_SCHEMA = (
    "first_contact_id bigint, second_contact_id bigint,"
    " origin string, relay string, target string, gap_micros bigint"
)


class DailyDegrees(StreamJob):
    """Maintain exact daily counts per account as ``(sent_date, id, contact_count, neighbors)``.

    Contacts received more than ``MAX_DELAY_HOURS`` after they were sent go to the side output.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._days = KeyedTable(
            spark, f"{folder}/days", _DAILY_DEGREE_SCHEMA, ("sent_date", "id")
        )
        self._counted = AppendTable(
            spark, f"{folder}/contacts", _COUNTED_CONTACT_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(_is_on_time() & (col("src") != col("dst")))
        sent_date = col("sent_at").cast("date").alias("sent_date")
        return valid_df.select("contact_id", sent_date, *sorted_endpoints())

    def set_aside(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(~_is_on_time())

    def process(self, batch_df: DataFrame, version: int) -> None:
        date_range = get_batch_range(batch_df, unix_date("sent_date"))
        edge_keys = ["sent_date", "src", "dst"]
        in_date_range = col("sent_date").between(
            *[date_from_unix_date(lit(d)) for d in date_range]
        )
        previous_df = self._counted.read(
            as_of=version - 1, overlapping=date_range
        ).where(in_date_range)
        contacts_df = _flag_new_contacts(
            batch_df, previous_df.join(batch_df, edge_keys, "left_semi")
        )
        self._counted.append(contacts_df.where("new").drop("new"), version, date_range)

        edge_counts_df = contacts_df.groupBy(*edge_keys).agg(
            count_if("new").alias("contact_count"),
            every("new").cast("long").alias("neighbors"),
        )
        increments_df = edge_counts_df.select(
            "sent_date", explode_endpoints(), "contact_count", "neighbors"
        )
        stored_df = self._days.read(
            matching=batch_df.select("sent_date", explode_endpoints())
        ).where(in_date_range)
        sum_exprs = [F.sum(name).alias(name) for name in ("contact_count", "neighbors")]
        self._days.apply(
            stored_df.unionByName(increments_df)
            .groupBy("sent_date", "id")
            .agg(*sum_exprs),
            version,
        )

    def result(self) -> DataFrame:
        return self._days.read()


class ContactDistances(StreamJob):
    """Compute ``(contact_id, distance)``: hops between each contact's endpoints, up to ``k``."""

    def __init__(self, graph: Graph, k: int, folder: str) -> None:
        super().__init__(graph.spark, folder)
        self._search = PairSearch(graph, k)
        self._tagged = AppendTable(
            self.spark, f"{folder}/tagged", _CONTACT_DISTANCE_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        arrival_col = epoch_micros(col("received_at")).alias("arrival")
        return stream_df.select("contact_id", arrival_col, "src", "dst")

    def process(self, batch_df: DataFrame, version: int) -> None:
        arrival_range = get_batch_range(batch_df, col("arrival"))
        previous_df = self._tagged.read(as_of=version - 1, overlapping=arrival_range)
        # Repartition by contact_id so that deduplication and the anti join share one shuffle.
        new_df = (
            batch_df.repartition("contact_id")
            .distinct()
            .join(previous_df, "contact_id", "left_anti")
        )
        self._tagged.append(
            self._search.measure_repeated(new_df, "contact_id"), version, arrival_range
        )

    def result(self) -> DataFrame:
        return self._tagged.read()


class RelayPaths(StreamJob):
    """Find contact pairs where an account is contacted, then contacts a third within ``max_gap``.

    The ids in ``ignored_relays_df`` are excluded as relays.
    """

    def __init__(
        self, ignored_relays_df: DataFrame, max_gap: timedelta, folder: str
    ) -> None:
        super().__init__(ignored_relays_df.sparkSession, folder)
        self._ignored = ignored_relays_df.select(col("id").alias("relay"))
        self._gap = max_gap // timedelta(microseconds=1)
        self._seen = AppendTable(self.spark, f"{folder}/contacts", _SEEN_CONTACT_SCHEMA)
        self._paths = AppendTable(self.spark, f"{folder}/paths", _RELAY_PATH_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(_is_on_time() & (col("src") != col("dst")))
        sent_micros = epoch_micros(col("sent_at")).alias("sent")
        return valid_df.select("contact_id", "src", "dst", sent_micros)

    def process(self, batch_df: DataFrame, version: int) -> None:
        sent_range = get_batch_range(batch_df, col("sent"))
        search_range = sent_range.widened(self._gap)
        previous_df = self._seen.read(as_of=version - 1, overlapping=search_range)
        contacts_df = _flag_new_contacts(
            batch_df, previous_df.where(col("sent").between(*search_range))
        )
        self._paths.append(self._new_paths(contacts_df), version)
        self._seen.append(contacts_df.where("new").drop("new"), version, sent_range)

    def result(self) -> DataFrame:
        return self._paths.read()

    def _new_paths(self, contacts_df: DataFrame) -> DataFrame:
        """Self-join on relay and time bucket, to avoid pairing all of a busy relay's contacts."""
        time_bucket = expr(f"(sent - pmod(sent, {self._gap})) div {self._gap}")
        inbound_df = contacts_df.select(
            "*", explode(array(time_bucket, time_bucket + 1))
        ).toDF(
            "first_contact_id", "origin", "relay", "first_sent", "first_is_new", "slot"
        )
        outbound_df = contacts_df.select("*", time_bucket).toDF(
            "second_contact_id",
            "relay",
            "target",
            "second_sent",
            "second_is_new",
            "slot",
        )
        outbound_df = outbound_df.join(self._ignored, "relay", "left_anti")
        gap_micros = (col("second_sent") - col("first_sent")).alias("gap_micros")
        return (
            salted_join(
                inbound_df,
                outbound_df,
                ["relay", "slot"],
                spread_by="second_contact_id",
            )
            .where(col("first_is_new") | col("second_is_new"))
            .where(gap_micros.between(1, self._gap) & (col("origin") != col("target")))
            .select(
                "first_contact_id",
                "second_contact_id",
                "origin",
                "relay",
                "target",
                gap_micros,
            )
        )


def _flag_new_contacts(batch_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Stage the deduplicated union of both inputs, with ``new`` true for batch-only contacts."""
    combined_df = batch_df.withColumn("new", lit(True)).unionByName(
        previous_df.withColumn("new", lit(False))
    )
    return stage(
        combined_df.groupBy(*batch_df.columns).agg(every("new").alias("new"))
    ).frame


def _is_on_time() -> Column:
    """Return whether a contact arrived within ``MAX_DELAY_HOURS``; null if ``sent_at`` is null."""
    delay = col("received_at") - col("sent_at")
    return delay <= make_dt_interval(hours=lit(MAX_DELAY_HOURS))
