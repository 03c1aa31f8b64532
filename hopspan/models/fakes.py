"""Detect fake accounts from neighborhood features and the review verdicts of neighbors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    log1p,
    try_divide,
    when,
)

from hopspan.functions.pairs import explode_both_directions, explode_endpoints
from hopspan.functions.times import start_of_day
from hopspan.models.logistic import feature_array, score_logistic, train_logistic
from hopspan.operators.graph import Graph
from hopspan.operators.structure import local_clustering_coefficients
from hopspan.plans.skew import LookupTable
from hopspan.plans.staging import stage


def predict_fakes(
    friendships: DataFrame,
    contacts: DataFrame,
    members: DataFrame,
    verdicts: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    """Return ``(id, probability)`` for every id in ``members`` or ``verdicts``.

    To avoid label leakage, only verdicts from before ``cutoff`` are used, and an account's own
    verdict is excluded from its features. The model is saved to ``model_path``.
    """
    labels = (
        verdicts.where(col("reviewed_at") < start_of_day(cutoff))
        .select("id", "is_fake")
        .dropna()
    )
    graph = Graph.from_edges(friendships)
    accounts = members.select("id").union(verdicts.select("id")).distinct()
    for feature_df in (
        _profile_features(members, cutoff),
        local_clustering_coefficients(graph),
        _verdict_counts(graph.send(labels), "friends"),
        _contact_features(contacts, labels),
        labels.toDF("id", "label"),
    ):
        accounts = accounts.join(feature_df, "id", "left")

    features = _feature_columns()
    examples = stage(accounts.select("id", "label", feature_array(features))).frame
    train_logistic(examples.dropna(subset="label"), len(features), model_path)
    return score_logistic(examples.drop("label"), model_path)


def _profile_features(members: DataFrame, cutoff: date) -> DataFrame:
    account_age_days = datediff(lit(cutoff), col("joined_at").cast("date"))
    return members.select(
        "id",
        (col("account_status") == "active").alias("active"),
        isnotnull("home_area").alias("has_area"),
        isnotnull("birth_year").alias("has_birth_year"),
        array_size("interests").alias("interest_count"),
        when(account_age_days >= 0, account_age_days).alias("days_joined"),
    ).distinct()


def _verdict_counts(
    neighbor_labels: DataFrame, suffix: str, *extra_aggs: Column
) -> DataFrame:
    return neighbor_labels.groupBy("id").agg(
        count_if("is_fake").alias(f"fake_{suffix}"),
        count_if(~col("is_fake")).alias(f"genuine_{suffix}"),
        *extra_aggs,
    )


def _contact_features(contacts: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each account's outgoing, incoming and reciprocal contacts, and their verdicts."""
    is_outgoing = col("id") == col("src")
    contact_pairs = (
        contacts.where(col("src") != col("dst"))
        .select("src", explode_both_directions().alias("id", "partner"))
        .groupBy("id", "partner")
        .agg(bool_or(is_outgoing).alias("out"), bool_or(~is_outgoing).alias("back"))
    )
    label_lookup = LookupTable.of(stage(labels), contacts.select(explode_endpoints()))
    return _verdict_counts(
        label_lookup.join(contact_pairs, "partner", spread_by="id"),
        "partners",
        count_if("out").alias("addressed"),
        count_if("back").alias("heard_from"),
        count_if(col("out") & col("back")).alias("conversations"),
    )


def _feature_columns() -> list[Column]:
    count_cols = [
        *("neighbors", "triangles", "addressed", "heard_from", "conversations"),
        *("fake_friends", "genuine_friends", "fake_partners", "genuine_partners"),
        *("interest_count", "days_joined"),
    ]
    fake_ratios = [
        try_divide(f"fake_{suffix}", col(f"fake_{suffix}") + col(f"genuine_{suffix}"))
        for suffix in ("friends", "partners")
    ]
    raw_cols = [
        col(name) for name in ("coefficient", "active", "has_area", "has_birth_year")
    ]
    return [*map(log1p, count_cols), *fake_ratios, *raw_cols, isnull("days_joined")]
