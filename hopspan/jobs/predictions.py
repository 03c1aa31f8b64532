"""Jobs that train and apply models on neighborhood features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from hopspan.functions.times import start_of_day
from hopspan.jobs.common import load_graph, resolve_output_dir
from hopspan.models.areas import infer_values
from hopspan.models.embeddings import embed_vertices
from hopspan.models.fakes import predict_fakes
from hopspan.models.invites import predict_acceptance
from hopspan.models.roles import assign_roles, describe_roles
from hopspan.operators.reach import reach_by_hop
from hopspan.sources.tables import build_table, load_table

TRAINING_CUTOFF = date(2025, 3, 1)
RECENT_JOINERS_FROM = date(2024, 1, 1)


def invite_acceptance_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on invites before ``cutoff`` and predict the acceptance probability of the rest."""
    return predict_acceptance(
        load_graph(spark, data_dir, "friendships"),
        load_table(spark, data_dir, "members"),
        load_table(spark, data_dir, "friend_invites"),
        cutoff,
        model_path=f"{resolve_output_dir(spark, output_dir)}/model",
    )


def fake_account_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict the probability that each account is fake."""
    return predict_fakes(
        load_table(spark, data_dir, "friendships"),
        load_table(spark, data_dir, "contacts"),
        load_table(spark, data_dir, "members"),
        load_table(spark, data_dir, "account_reviews"),
        cutoff,
        model_path=f"{resolve_output_dir(spark, output_dir)}/model",
    )


def home_area_model(
    spark: SparkSession, data_dir: str, cutoff: date = RECENT_JOINERS_FROM
) -> DataFrame:
    """Infer home areas from friends, holding out members who joined on or after ``cutoff``."""
    members = load_table(spark, data_dir, "members")
    is_train = (
        isnotnull("home_area") & (col("joined_at") < start_of_day(cutoff))
    ).eqNullSafe(True)
    labels = (
        members.where(is_train).select("id", col("home_area").alias("value")).distinct()
    )
    graph = load_graph(spark, data_dir, "friendships")
    return infer_values(graph, labels, members.where(~is_train)).toDF(
        "id", "predicted_area"
    )


def vertex_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: int = 16,
) -> DataFrame:
    """Write low-dimensional account embeddings whose distances reflect friendship distance."""
    path = f"{resolve_output_dir(spark, output_dir)}/embeddings"
    return build_table(
        spark,
        path,
        lambda: embed_vertices(load_graph(spark, data_dir, "friendships"), dimensions),
    )


def reach_role_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, roles: int = 6
) -> DataFrame:
    """Cluster accounts into roles by per-hop reach, writing role summaries as a side output."""
    assignments = assign_roles(
        reach_by_hop(load_graph(spark, data_dir, "friendships"), 3), roles
    )
    describe_roles(assignments).write.parquet(
        f"{resolve_output_dir(spark, output_dir)}/roles"
    )
    return assignments
