"""Tests for staging of intermediate results, physical query plans and skewed joins."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, raise_error, spark_partition_id

from hopspan import (
    Graph,
    distance_maps,
    hop_distances,
    neighborhood_maps,
    neighborhoods,
    run_neighborhood_job,
    staging_scope,
)
from hopspan.jobs.neighborhoods import distance_map_table
from hopspan.jobs.steps import graph_vertices, undirected_edges
from hopspan.operators.wedges import suggest_friends
from hopspan.plans.skew import HotKeys, LookupTable, salted_join
from hopspan.plans.staging import (
    BROADCAST_ROWS,
    new_staging_path,
    get_staging_root,
    stage,
)
from tests.support import (
    assert_same_rows,
    make_edge_df,
    collect_rows,
    shuffled_joins,
    tiny_limits,
)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def list_staged_folders(spark):
    return set(
        Path(urlparse(new_staging_path(spark, "probe")).path).parent.glob("staged-*")
    )


def fake_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_staging_on_cluster_requires_checkpoint_dir():
    assert get_staging_root(fake_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_root(fake_cluster_session(None))


def test_staging_scope_removes_only_data_staged_inside_it(spark):
    staged_outside = stage(spark.range(3), total=F.sum("id"))
    folders_before = list_staged_folders(spark)
    with staging_scope(spark):
        stage(spark.range(5))
        assert len(list_staged_folders(spark)) == len(folders_before) + 1
    assert list_staged_folders(spark) == folders_before
    assert (
        staged_outside.frame.count(),
        staged_outside.rows,
        staged_outside.metrics,
    ) == (3, 3, {"total": 3})


def test_file_job_cleans_up_staged_data(spark, tmp_path):
    (tmp_path / "edges.tsv").write_text("a\tb\nb\tc\n")
    folders_before = list_staged_folders(spark)
    run_neighborhood_job(spark, f"{tmp_path}/edges.tsv", 3, f"{tmp_path}/out")
    assert list_staged_folders(spark) == folders_before


def test_job_returning_persisted_table_cleans_up_staged_data(spark, small_tables):
    folders_before = list_staged_folders(spark)
    assert not distance_map_table(spark, small_tables).isEmpty()
    assert list_staged_folders(spark) == folders_before


def test_maps_avoid_global_sort_and_match_across_input_formats(spark, capsys):
    edges = make_edge_df(spark, "a-b b-c c-d z-z")
    assert "rangepartitioning" not in get_query_plan(
        neighborhood_maps(edges, 2), capsys
    )
    for k in (0, 2, 9):
        maps_from_lists = dict(collect_rows(distance_maps(neighborhoods(edges, k))))
        assert dict(collect_rows(neighborhood_maps(edges, k))) == maps_from_lists
        assert (
            dict(collect_rows(distance_maps(hop_distances(edges, k))))
            == maps_from_lists
        )


def test_broadcast_hint_applies_only_within_row_threshold(spark):
    small = stage(spark.range(BROADCAST_ROWS))
    large = stage(spark.range(BROADCAST_ROWS + 1))
    assert small.lookup is not small.frame
    assert large.lookup is large.frame


def test_two_hop_lists_use_one_shuffle_and_no_join_after_graph_build(spark, capsys):
    plan = get_query_plan(neighborhoods(make_edge_df(spark, "a-b b-c"), 2), capsys)
    assert plan.count("Exchange") == 1
    assert not any(
        operator in plan for operator in ("Join", "Cartesian", "Python", "Arrow")
    )


def test_simple_steps_use_single_scan_column_pruning_and_filter_pushdown(
    spark, small_tables, capsys
):
    edges_plan = get_query_plan(undirected_edges(spark, small_tables), capsys)
    assert edges_plan.count("FileScan") == 1 and "Exchange" not in edges_plan
    vertices_plan = get_query_plan(graph_vertices(spark, small_tables), capsys)
    assert "ReadSchema: struct<src:string,dst:string>" in vertices_plan
    assert "IsNotNull(src), IsNotNull(dst)" in vertices_plan


def test_top_n_limit_is_applied_before_shuffle(spark, capsys):
    graph = Graph.from_edges(make_edge_df(spark, "a-b a-c a-d"), page_size=2)
    assert "row_number(), 10, Partial" in get_query_plan(
        suggest_friends(graph, 10), capsys
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    right = spark.range(30_000).withColumn("key", greatest(col("id") - 10_000, lit(0)))
    hot_keys = HotKeys.find(right, ["key"], 1000)
    assert (collect_rows(hot_keys.table.frame), hot_keys.total_load) == (
        [(0, 10_001, 11)],
        30_000,
    )
    joined = salted_join(spark.range(1).toDF("key"), right, ["key"], spread_by="id")
    partition_sizes = [
        row[1] for row in collect_rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 10_001 and len(partition_sizes) > 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_spreads_hot_and_null_keys_and_matches_plain_join(spark, how):
    table = stage(spark.range(50).selectExpr("id", "id * 2 AS value"))
    left = spark.range(900).selectExpr("array(7, null, id)[id % 3] AS key", "id")
    with tiny_limits(), shuffled_joins(spark):
        joined = LookupTable.of(table, left.select("key")).join(left, "key", "id", how)
        actual = collect_rows(joined.select("*", spark_partition_id()))
    expected_df = left.join(table.frame.toDF("key", "value"), "key", how)
    assert_same_rows([row[:-1] for row in actual], collect_rows(expected_df))
    for hot_key in {7, None} & {row[0] for row in actual}:
        assert len({row[-1] for row in actual if row[0] == hot_key}) > 4


def test_lookup_with_small_byte_size_is_broadcast_without_counting_keys(spark, capsys):
    table = stage(spark.range(BROADCAST_ROWS + 1))
    left = spark.range(5)
    failing_keys = left.select(raise_error("counted"))
    with shuffled_joins(spark):
        plan = get_query_plan(
            LookupTable.of(table, failing_keys).join(left, "id", "id"), capsys
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
