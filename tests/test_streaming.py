"""Tests for streaming jobs with late, duplicate and replayed batches. All events are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hopspan import Graph
from hopspan.sources.tables import SCHEMAS
from hopspan.streaming.contacts import ContactDistances, DailyDegrees, RelayPaths
from hopspan.streaming.edges import (
    AdjacencyLists,
    CurrentDistances,
    CurrentEdges,
    IncrementalComponents,
    WatchlistAlerts,
)
from hopspan.streaming.reports import MinReportedDistances
from tests.support import (
    expected_distance_rows,
    make_edge_df,
    frame,
    make_id_df,
    links,
    collect_rows,
)

BASE_TIME = datetime(2025, 1, 10, 12)


def at(minutes):
    return BASE_TIME + timedelta(minutes=minutes)


def make_change(change_id, src, dst, change_type, minute):
    return (change_id, src, dst, change_type, at(minute), BASE_TIME)


def make_contact(contact_id, src, dst, minute, delay=0):
    return (contact_id, src, dst, "chat", at(minute), at(minute + delay))


class CrashRestartHarness:
    """Feed batches to a job, crashing it between each write and checkpoint, then restarting it."""

    def __init__(self, job, schema):
        self.job = job
        self.schema = schema
        self.inbox = f"{job.folder}/inbox"

    def deliver(self, *rows):
        spark = self.job.spark
        original_process = self.job.process
        frame(spark, rows, self.schema).write.mode("append").parquet(self.inbox)
        stream_df = spark.readStream.schema(self.schema).parquet(self.inbox)

        def process_and_crash(batch_df, version):
            original_process(batch_df, version)
            raise RuntimeError("lost before the checkpoint")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(self.job, "process", process_and_crash)
            with pytest.raises(
                StreamingQueryException, match="lost before the checkpoint"
            ):
                self.job.catch_up(stream_df)
        self.job.catch_up(stream_df)
        return sorted(collect_rows(self.job.result()))

    def set_aside(self):
        return collect_rows(self.job.spark.read.parquet(self.job.set_aside_path))


def test_adjacency_lists_accumulate_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    harness = CrashRestartHarness(AdjacencyLists(spark, str(tmp_path)), "line string")
    harness.deliver(("a\tc",), ("z\tz",), ("no tab",))
    adjacency_lists = harness.deliver(("c\ta",), ("b\ta",))
    assert adjacency_lists == [("a", ["b", "c"]), ("b", ["a"]), ("c", ["a"]), ("z", [])]
    assert harness.set_aside() == [("no tab", None, "no tab")]


def test_out_of_order_add_does_not_restore_removed_edge(spark, tmp_path):
    job = CurrentEdges(make_edge_df(spark, "b-a c-c"), str(tmp_path))
    harness = CrashRestartHarness(job, SCHEMAS["friendship_changes"])
    invalid_change = make_change(9, "a", "b", "mute", 9)
    assert harness.deliver(make_change(2, "a", "b", "remove", 5), invalid_change) == [
        ("c", "c", None)
    ]
    edges = harness.deliver(
        make_change(3, "b", "a", "add", 1), make_change(4, "e", "d", "add", 2)
    )
    assert edges == [("c", "c", None), ("d", "e", at(2))]
    assert harness.set_aside() == [invalid_change]


def test_distances_reflect_edge_changes_after_each_batch(spark, tmp_path):
    job = CurrentDistances(make_edge_df(spark, "a-b b-c c-d d-a"), 2, str(tmp_path))
    harness = CrashRestartHarness(job, SCHEMAS["friendship_changes"])
    first_result = harness.deliver(make_change(1, "b", "a", "remove", 5))
    assert first_result == expected_distance_rows(links("b-c c-d d-a"), 2, least=1)
    second_result = harness.deliver(
        make_change(2, "a", "b", "add", 1), make_change(3, "a", "e", "add", 6)
    )
    assert second_result == expected_distance_rows(links("b-c c-d d-a a-e"), 2, least=1)


def test_edge_between_components_updates_rows_of_both(spark, tmp_path):
    harness = CrashRestartHarness(
        IncrementalComponents(spark, str(tmp_path)), SCHEMAS["alias_links"]
    )
    first_result = harness.deliver(("b", "c"), ("d", "e"), ("z", "z"), ("y", None))
    assert first_result == [
        ("b", "b", 2),
        ("c", "b", 2),
        ("d", "d", 2),
        ("e", "d", 2),
        ("z", "z", 1),
    ]
    second_result = harness.deliver(("e", "c"), ("a", "e"), ("z", "z"))
    assert second_result == [*[(vertex, "a", 5) for vertex in "abcde"], ("z", "z", 1)]


def test_watchlist_alert_is_emitted_once(spark, tmp_path):
    graph = Graph.from_edges(make_edge_df(spark, "listed-a a-near"))
    watchlists_df = frame(spark, [("spam", "listed", BASE_TIME)], SCHEMAS["watchlists"])
    harness = CrashRestartHarness(
        WatchlistAlerts(graph, watchlists_df, str(tmp_path)),
        SCHEMAS["friendship_changes"],
    )
    harness.deliver(
        make_change(1, "x", "a", "add", 0), make_change(2, "near", "listed", "add", 1)
    )
    alerts = harness.deliver(
        make_change(1, "x", "a", "add", 0), make_change(3, "y", "listed", "add", -1)
    )
    assert alerts == [(1, "x", "listed", 2)]


def test_duplicate_report_is_counted_once(spark, tmp_path):
    harness = CrashRestartHarness(
        MinReportedDistances(spark, str(tmp_path)), SCHEMAS["distance_reports"]
    )
    report = (1, "v", "crawler", at(5), [("a", 2), ("a", 2), ("b", 3)])
    harness.deliver(report)
    earlier_report = (2, "v", None, at(1), [("a", 2)])
    shorter_report = (3, "v", None, at(9), [("b", 1)])
    min_distances = harness.deliver(report, earlier_report, shorter_report)
    assert min_distances == [("v", "a", 2, at(1), 2), ("v", "b", 1, at(9), 1)]


def test_daily_counts_span_batches_and_late_contacts_are_quarantined(spark, tmp_path):
    harness = CrashRestartHarness(
        DailyDegrees(spark, str(tmp_path)), SCHEMAS["contacts"]
    )
    first_contact = make_contact(1, "a", "b", 0)
    late_contact = make_contact(4, "a", "z", 0, delay=24 * 60 + 1)
    harness.deliver(first_contact)
    max_delay_contact = make_contact(3, "a", "c", 2, delay=24 * 60)
    daily_counts = harness.deliver(
        first_contact, make_contact(2, "b", "a", 1), max_delay_contact, late_contact
    )
    day = date(2025, 1, 10)
    assert daily_counts == [(day, "a", 3, 2), (day, "b", 2, 1), (day, "c", 1, 1)]
    assert harness.set_aside() == [late_contact]


def test_daily_counts_include_contacts_months_out_of_order(spark, tmp_path):
    harness = CrashRestartHarness(
        DailyDegrees(spark, str(tmp_path)), SCHEMAS["contacts"]
    )
    harness.deliver(
        make_contact(1, "a", "b", 0), make_contact(2, "a", "b", 60 * 24 * 60)
    )
    daily_counts = harness.deliver(
        make_contact(1, "a", "b", 0), make_contact(3, "c", "a", 1)
    )
    assert daily_counts[0] == (date(2025, 1, 10), "a", 2, 2)


def test_each_contact_is_enriched_with_distance_once(spark, tmp_path):
    graph = Graph.from_edges(make_edge_df(spark, "a-b b-c c-d"))
    harness = CrashRestartHarness(
        ContactDistances(graph, 2, str(tmp_path)), SCHEMAS["contacts"]
    )
    harness.deliver(make_contact(1, "a", "c", 0), make_contact(2, "a", "d", 1))
    contact_distances = harness.deliver(
        make_contact(1, "a", "c", 0), make_contact(3, "x", "x", -9999)
    )
    assert contact_distances == [(1, 2), (2, None), (3, 0)]


def test_relay_paths_are_found_regardless_of_arrival_order(spark, tmp_path):
    job = RelayPaths(make_id_df(spark, ["svc"]), timedelta(minutes=10), str(tmp_path))
    harness = CrashRestartHarness(job, SCHEMAS["contacts"])
    second_hop = make_contact(2, "b", "c", 10)
    clock_skewed_contact = make_contact(9, "x", "y", 500_000, delay=-500_000)
    harness.deliver(
        second_hop,
        make_contact(3, "b", "d", 11),
        make_contact(4, "svc", "c", 5),
        clock_skewed_contact,
    )
    paths = harness.deliver(
        make_contact(1, "a", "b", 0, delay=600),
        make_contact(5, "a", "svc", 0),
        second_hop,
    )
    assert paths == [(1, 2, "a", "b", "c", 600_000_000)]
