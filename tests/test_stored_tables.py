"""Tests that stored tables recover from failures, are idempotent and match a full rebuild."""

from __future__ import annotations

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from hopspan.jobs.maintenance import distance_table_apply_changes, reach_snapshots
from hopspan.operators.maintenance import DistanceTable
from hopspan.operators.resumable import ResumableSearch
from hopspan.plans.staging import stage
from hopspan.sources.stored import AppendTable, KeyedTable, InclusiveRange
from tests.odd_tables import write_tables
from tests.support import (
    chain,
    expected_distance_rows,
    make_edge_df,
    frame,
    make_id_df,
    random_edges,
    collect_rows,
    tiny_limits,
)

SCHEMA = "key string, value int"
CHANGE_SCHEMA = f"{SCHEMA}, deleted boolean"


def list_files(directory):
    return sorted(directory.rglob("*"))


def test_upserts_and_deletes_apply_in_order_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hopspan.sources.stored.DELTAS_PER_COMPACTION", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",))
    expected_states = []
    before_compaction = [
        dict(a=1, b=1),
        dict(a=2, c=2),
        dict(a=None),
        dict(a=4, x=None),
    ]
    for changes in [*before_compaction, dict(b=None), dict(c=6)]:
        table.apply(
            frame(
                spark,
                [(key, v, v is None) for key, v in changes.items()],
                CHANGE_SCHEMA,
            )
        )
        merged = (expected_states[-1] if expected_states else {}) | changes
        expected_states.append(
            {key: value for key, value in merged.items() if value is not None}
        )
    assert [
        dict(collect_rows(table.read(as_of=version))) for version in table.versions()
    ] == expected_states
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 2
    assert collect_rows(
        table.read(matching=frame(spark, [("c",), ("b",)], "key string"))
    ) == [("c", 6)]


def test_already_committed_version_is_skipped(spark, tmp_path):
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", SCHEMA, ("key",))
    append_table = AppendTable(spark, f"{tmp_path}/log", SCHEMA)
    for value in (1, 2):
        keyed_table.apply(frame(spark, [("a", value)], SCHEMA), version=5)
        append_table.append(frame(spark, [("a", value)], SCHEMA), version=5)
    assert (
        collect_rows(keyed_table.read())
        == collect_rows(append_table.read())
        == [("a", 1)]
    )


def test_read_prunes_batches_outside_range(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for version, batch_range in enumerate(
        [InclusiveRange(-9, -5), InclusiveRange(-4, 3), InclusiveRange(4, 8), None]
    ):
        table.append(frame(spark, [("a", version)], SCHEMA), version, batch_range)
    assert sorted(collect_rows(table.read(overlapping=InclusiveRange(-5, 3)))) == [
        ("a", 0),
        ("a", 1),
        ("a", 3),
    ]
    assert collect_rows(
        table.read(as_of=2, overlapping=InclusiveRange(9, 9).widened(1))
    ) == [("a", 2)]


def test_failed_write_preserves_previous_state(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",))
    table.replace(frame(spark, [("a", 1)], SCHEMA))
    failing_col = when(col("id") < 7, 0).otherwise(raise_error("stopped"))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8)
            .select(col("id").cast("string"), failing_col)
            .toDF("key", "value")
        )
    assert collect_rows(table.read()) == [("a", 1)]


def test_search_resumes_after_incomplete_hop_and_extends_to_larger_k(spark, tmp_path):
    edges = [*chain(6), ("alone", "alone")]
    edges_df = make_edge_df(spark, edges)
    path = str(tmp_path)
    interrupted = ResumableSearch(edges_df, path).steps(4)
    assert [next(interrupted) for _ in range(3)] == [1, 2, 3]
    next(tmp_path.glob("rings/00000003-*/_SUCCESS")).unlink()

    assert list(ResumableSearch(edges_df, path).steps(4)) == [3, 4]
    assert sorted(
        collect_rows(ResumableSearch(edges_df, path).run(4))
    ) == expected_distance_rows(edges, 4)
    assert list(ResumableSearch(edges_df, path).steps(100)) == [5, 6, 7]
    for k in (100, 2, 0):
        assert sorted(
            collect_rows(ResumableSearch(edges_df, path).run(k))
        ) == expected_distance_rows(edges, k)


def test_resumed_search_reuses_original_graph_and_pages(spark, tmp_path):
    edges = random_edges(11, 45, 40, hubs=2)
    with tiny_limits():
        assert list(
            ResumableSearch(make_edge_df(spark, edges), str(tmp_path)).steps(2)
        ) == [1, 2]
    resumed = ResumableSearch(make_edge_df(spark, "other-edges"), str(tmp_path))
    assert sorted(collect_rows(resumed.run(4))) == expected_distance_rows(edges, 4)


@pytest.mark.parametrize("k", [1, 2, 3, 5])
def test_incremental_update_matches_full_rebuild(spark, tmp_path, k):
    edges = {tuple(sorted(edge)) for edge in random_edges(k, 70, 80)}
    added = {tuple(sorted(edge)) for edge in random_edges(k + 10, 75, 5)}
    removed = set(sorted(edges - added)[::15])
    rows = [(*edge, edge in added) for edge in added | removed]
    changes_df = frame(spark, rows, "src string, dst string, present boolean")

    table = DistanceTable(spark, str(tmp_path), k)
    table.initialize(make_edge_df(spark, list(edges)))
    table.apply(changes_df)
    assert sorted(collect_rows(table.read())) == expected_distance_rows(
        (edges | added) - removed, k, least=1
    )


def test_adding_existing_edges_writes_nothing(spark, tmp_path):
    edges = random_edges(4, 60, 60)
    added = random_edges(5, 70, 12)
    table = DistanceTable(spark, str(tmp_path), 3)
    table.initialize(make_edge_df(spark, edges))
    table.add_edges(make_edge_df(spark, added))
    assert sorted(collect_rows(table.read())) == expected_distance_rows(
        edges + added, 3, least=1
    )
    files_before = list_files(tmp_path)
    assert table.add_edges(make_edge_df(spark, added)).isEmpty()
    assert list_files(tmp_path) == files_before


def read_stored_ids(directory):
    tables = [
        pq.read_table(file, partitioning=None) for file in directory.rglob("*.parquet")
    ]
    return {
        vertex
        for table in tables
        for column in ("id", "neighbor")
        for vertex in table[column].to_pylist()
    }


def test_purge_removes_id_from_all_files(spark, tmp_path):
    table = DistanceTable(spark, str(tmp_path), 2)
    table.initialize(make_edge_df(spark, "a-x x-b"))
    table.add_edges(make_edge_df(spark, "b-c"))
    purge_report = collect_rows(table.purge(make_id_df(spark, "x")))
    assert sorted(purge_report) == [("a", 1, 1, 0), ("b", 1, 1, 1), ("c", 1, 0, 1)]
    assert sorted(collect_rows(table.read())) == [("b", "c", 1), ("c", "b", 1)]
    assert read_stored_ids(tmp_path) == {"b", "c"}
    files_before = list_files(tmp_path)
    assert table.purge(make_id_df(spark, "x")).isEmpty()
    assert list_files(tmp_path) == files_before


def test_purge_interrupted_before_version_expiry_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    table = DistanceTable(spark, str(tmp_path), 2)
    table.initialize(make_edge_df(spark, "a-x b-c"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        original_apply = KeyedTable.apply
        patch.setattr(KeyedTable, "apply", lambda *args: (original_apply(*args), 1 / 0))
        table.purge(make_id_df(spark, "x"))
    assert "x" in read_stored_ids(tmp_path)
    DistanceTable(spark, str(tmp_path), 2).purge(make_id_df(spark, "x"))
    assert read_stored_ids(tmp_path) == {"b", "c"}


def test_purge_warns_about_but_retains_versions_from_previous_run(
    spark, tmp_path, monkeypatch
):
    table = DistanceTable(spark, str(tmp_path), 2)
    table.initialize(make_edge_df(spark, "a-x b-c"))
    (previous_version_dir,) = tmp_path.iterdir()
    monkeypatch.setattr("hopspan.sources.stored._written_in_this_run", set())
    with pytest.warns(UserWarning, match=previous_version_dir.name):
        table.purge(make_id_df(spark, "x"))
    assert read_stored_ids(previous_version_dir) == {"a", "x", "b", "c"}
    assert read_stored_ids(max(tmp_path.iterdir())) == {"b", "c"}


@pytest.mark.parametrize("present", [True, False])
def test_single_edge_change_stages_only_affected_neighborhood(
    spark, tmp_path, monkeypatch, present
):
    edges = chain(2000)
    edge = ("v00500", "v01500" if present else "v00501")
    staged = []
    table = DistanceTable(spark, str(tmp_path), 3)
    table.initialize(make_edge_df(spark, edges))

    def stage_spy(rows, **metrics):
        staged.append(stage(rows, **metrics))
        return staged[-1]

    monkeypatch.setattr("hopspan.operators.maintenance.stage", stage_spy)
    table.apply(
        frame(spark, [(*edge, present)], "src string, dst string, present boolean")
    )
    assert 0 < sum(result.rows for result in staged) < 100
    assert sorted(collect_rows(table.read())) == expected_distance_rows(
        set(edges) ^ {edge}, 3, least=1
    )


def test_lookup_prunes_partitions_and_small_changes_rewrite_only_one_partition(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("hopspan.sources.stored.DELTAS_PER_COMPACTION", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("key",))
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    (snapshot_dir,) = tmp_path.iterdir()
    for value in (1, 2, None, 4, 5, 6, 7):
        table.apply(frame(spark, [("42", value, value is None)], CHANGE_SCHEMA))
        result_df = table.read(matching=frame(spark, [("42",)], "key string"))
        assert collect_rows(result_df) == ([("42", value)] if value else [])
    result_df.explain("formatted")
    assert (
        len(
            re.findall(
                r"PartitionFilters: .*\(part#\d+L = \d+\)", capsys.readouterr().out
            )
        )
        >= 2
    )
    assert list(tmp_path.glob("*-snapshot-*")) == [snapshot_dir]
    assert [
        len(list(version_dir.glob("part=*")))
        for version_dir in tmp_path.glob("*-merged-*")
    ] == [1, 1]
    assert table.versions() == [0, 5, 6, 7] and table.read().count() == 20_000


def test_applying_change_feed_is_idempotent(spark, small_tables, tmp_path):
    assert not distance_table_apply_changes(
        spark, small_tables, str(tmp_path)
    ).isEmpty()
    assert distance_table_apply_changes(spark, small_tables, str(tmp_path)).isEmpty()


def test_rerunning_one_date_replaces_only_its_rows(spark, tmp_path_factory):
    history_path = str(tmp_path_factory.mktemp("out"))
    february = date(2025, 2, 1)
    march = date(2025, 3, 1)

    def run_and_collect_keys(edges, days):
        tables = write_tables(tmp_path_factory.mktemp("tables"), {"friendships": edges})
        return sorted(
            row[:2]
            for row in collect_rows(reach_snapshots(spark, tables, history_path, days))
        )

    february_keys = [(february, "a"), (february, "b")]
    assert run_and_collect_keys([("a", "b")], [february, march]) == [
        *february_keys,
        (march, "a"),
        (march, "b"),
    ]
    assert run_and_collect_keys([("a", "c")], [march]) == [
        *february_keys,
        (march, "a"),
        (march, "c"),
    ]
    assert run_and_collect_keys([], [march]) == february_keys
