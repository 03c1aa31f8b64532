"""Tests for model accuracy on held-out rows, label leakage, and handling of edge-case input."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest

from hopspan.jobs import predictions
from hopspan.jobs.reach_sql import REACH_BY_HOP
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import adjacency, collect_rows, run_sql, bfs_distances

MARCH_START = datetime(2025, 3, 1)


def probability_greater(left, right):
    """Return the probability that a ``left`` value exceeds a ``right`` value; ties count half."""
    return np.mean(np.sign(np.subtract.outer(left, right))) / 2 + 0.5


def roc_auc(scores, labels):
    assert all(0 <= score <= 1 for score in scores.values())
    return probability_greater(
        [scores[key] for key, label in labels if label is True],
        [scores[key] for key, label in labels if label is False],
    )


def test_invite_acceptance_model_meets_auc_threshold(spark, medium_tables, tmp_path):
    scores = dict(
        collect_rows(
            predictions.invite_acceptance_model(spark, medium_tables, str(tmp_path))
        )
    )
    holdout_sql = f"SELECT invite_id, accepted FROM friend_invites WHERE sent_at >= '{MARCH_START}'"
    labels = run_sql(holdout_sql, medium_tables)[1]
    assert scores.keys() == dict(labels).keys()
    assert roc_auc(scores, labels) >= 0.7
    assert (tmp_path / "model" / "metadata").exists()


def test_fake_account_model_meets_auc_threshold(spark, medium_tables):
    scores = dict(collect_rows(predictions.fake_account_model(spark, medium_tables)))
    accounts = run_sql(
        "SELECT id FROM members UNION SELECT id FROM account_reviews", medium_tables
    )
    holdout_sql = (
        f"SELECT id, is_fake FROM account_reviews WHERE reviewed_at >= '{MARCH_START}'"
    )
    assert scores.keys() == {row[0] for row in accounts[1]}
    assert roc_auc(scores, run_sql(holdout_sql, medium_tables)[1]) >= 0.7


def test_home_area_model_meets_accuracy_threshold(spark, medium_tables):
    predicted = dict(collect_rows(predictions.home_area_model(spark, medium_tables)))
    holdout_sql = """
        SELECT id, home_area FROM members
        WHERE home_area IS NULL OR joined_at IS NULL OR joined_at >= '2024-01-01'"""
    labels = dict(run_sql(holdout_sql, medium_tables)[1])
    assert predicted.keys() == labels.keys() and None not in predicted.values()
    assert (
        np.mean(
            [predicted[v] == area for v, area in labels.items() if area is not None]
        )
        >= 0.6
    )


def test_embeddings_preserve_graph_proximity(spark, medium_tables):
    rows = collect_rows(predictions.vertex_embeddings(spark, medium_tables))
    vectors = {vertex: np.array(embedding) for vertex, embedding in rows}
    neighbors = adjacency(run_sql("FROM friendships", medium_tables)[1])
    assert vectors.keys() == neighbors.keys()
    assert all(
        vector.shape == (16,) and np.isfinite(vector).all()
        for vector in vectors.values()
    )

    rng, ids = random.Random(0), sorted(neighbors)
    hops = {(v, u): d for v in ids for u, d in bfs_distances(neighbors, v, 3).items()}

    def sample_embedding_distances(pairs):
        sampled_pairs = rng.sample(sorted(pairs), 2000)
        return [
            np.linalg.norm(vectors[src] - vectors[dst]) for src, dst in sampled_pairs
        ]

    far_distances = sample_embedding_distances(
        {(rng.choice(ids), rng.choice(ids)) for _ in range(4000)} - hops.keys()
    )
    assert (
        probability_greater(
            far_distances,
            sample_embedding_distances(pair for pair in hops if hops[pair] == 1),
        )
        >= 0.9
    )
    assert (
        probability_greater(
            far_distances,
            sample_embedding_distances(pair for pair in hops if hops[pair] == 2),
        )
        >= 0.8
    )


def test_role_clusters_are_compact_and_match_written_summary(
    spark, medium_tables, tmp_path
):
    rows = collect_rows(
        predictions.reach_role_clusters(spark, medium_tables, str(tmp_path))
    )
    assert {row[:4] for row in rows} == {
        row[:4] for row in run_sql(REACH_BY_HOP, medium_tables)[1]
    }
    points = np.log1p([row[1:4] for row in rows])
    roles = np.array([row[4] for row in rows])
    centroids = np.array([points[roles == role].mean(axis=0) for role in range(6)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert squared_distances[np.arange(len(rows)), roles].sum() <= 0.25 * points.var(
        axis=0
    ).sum() * len(rows)
    assert np.mean(squared_distances.argmin(axis=1) == roles) >= 0.95

    role_summaries = sorted(collect_rows(spark.read.parquet(f"{tmp_path}/roles")))
    assert np.allclose([row[1] for row in role_summaries], centroids)
    assert [row[2] for row in role_summaries] == np.bincount(roles).tolist()


def other_invite_answer(row):
    return (*row[:4], not row[4]) if row[3] >= MARCH_START else row


def other_verdict(row):
    return (row[0], not row[1], row[2]) if row[2] >= MARCH_START else row


def other_area(row):
    return row if row[5] and row[5].year < 2024 else (*row[:2], "Elsewhere", *row[3:])


@pytest.mark.parametrize(
    ("job", "table", "alter"),
    [
        (predictions.invite_acceptance_model, "friend_invites", other_invite_answer),
        (predictions.fake_account_model, "account_reviews", other_verdict),
        (predictions.home_area_model, "members", other_area),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path_factory, job, table, alter
):
    tables = generate_edge_case_tables()
    altered_tables = tables | {table: list(map(alter, tables[table]))}
    baseline_rows, altered_rows = (
        collect_rows(
            job(spark, write_tables(tmp_path_factory.mktemp("odd"), input_tables))
        )
        for input_tables in (tables, altered_tables)
    )
    assert (
        len(baseline_rows) == len(dict(baseline_rows)) > 0
        and None not in dict(baseline_rows).values()
    )
    assert dict(baseline_rows) == pytest.approx(dict(altered_rows))


def test_models_return_defaults_without_training_data(spark, tmp_path):
    tables = {
        "friendships": [("a", "a")],
        "members": [("a", None, None, None, None, None)],
        "friend_invites": [(1, "a", None, MARCH_START, None)],
    }
    data_dir = write_tables(tmp_path, tables)
    default_score = pytest.approx(0.5)
    assert collect_rows(predictions.invite_acceptance_model(spark, data_dir)) == [
        (1, default_score)
    ]
    assert collect_rows(predictions.fake_account_model(spark, data_dir)) == [
        ("a", default_score)
    ]
    assert collect_rows(predictions.home_area_model(spark, data_dir)) == [("a", None)]
    assert collect_rows(predictions.reach_role_clusters(spark, data_dir)) == [
        ("a", 0, 0, 0, 0)
    ]


@pytest.mark.parametrize(
    "job", [predictions.vertex_embeddings, predictions.reach_role_clusters]
)
def test_empty_graph_returns_no_rows(spark, tmp_path, job):
    assert collect_rows(job(spark, write_tables(tmp_path, {}))) == []
