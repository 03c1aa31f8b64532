"""Predict invitation acceptance from graph and profile features of the two accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_size,
    col,
    greatest,
    isnull,
    lit,
    log1p,
    struct,
    when,
)

from hopspan.functions.times import start_of_day
from hopspan.models.logistic import feature_array, score_logistic, train_logistic
from hopspan.operators.graph import Graph
from hopspan.operators.separation import with_distances_and_degrees
from hopspan.operators.structure import with_link_prediction_scores
from hopspan.plans.staging import stage

SEARCH_HOPS = 4
MAX_AGE_GAP = 30


def predict_acceptance(
    graph: Graph, members: DataFrame, invites: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Return ``(invite_id, probability)`` for the invites sent on or after ``cutoff``.

    The model is trained on answered invites sent before ``cutoff`` and saved to ``model_path``.
    """
    pairs = with_distances_and_degrees(graph, invites, lit(SEARCH_HOPS))
    link_scores = with_link_prediction_scores(
        graph, invites.select("invite_id", "src", "dst")
    ).drop("src", "dst")
    profile = struct("account_status", "home_area", "birth_year", "interests").alias(
        "profile"
    )
    profiles = stage(members.select("id", profile).distinct()).frame
    enriched = pairs.join(link_scores, "invite_id", "left")
    for endpoint in ("src", "dst"):
        enriched = enriched.join(
            profiles.toDF(endpoint, f"{endpoint}_profile"), endpoint, "left"
        )

    features = _feature_columns()
    is_before_cutoff = col("sent_at") < start_of_day(cutoff)
    label = when(is_before_cutoff, col("accepted")).alias("label")
    examples = stage(
        enriched.select("invite_id", "sent_at", label, feature_array(features))
    ).frame
    train_logistic(examples.dropna(subset="label"), len(features), model_path)
    return score_logistic(
        examples.where(~is_before_cutoff).select("invite_id", "features"), model_path
    )


def _feature_columns() -> list[Column]:
    inviter = col("src_profile")
    invitee = col("dst_profile")
    age_gap = F.abs(inviter.birth_year.cast("long") - invitee.birth_year)
    shared_interests = array_compact(
        array_intersect(inviter.interests, invitee.interests)
    )
    return [
        *[col("distance") == hops for hops in range(1, SEARCH_HOPS + 1)],
        *[
            log1p(name)
            for name in ("mutual", "rarity_score", "src_degree", "dst_degree")
        ],
        col("jaccard"),
        isnull("dst_degree"),
        inviter.home_area == invitee.home_area,
        greatest(1 - age_gap / MAX_AGE_GAP, lit(0)),
        log1p(array_size(shared_interests)),
        invitee.account_status == "active",
        invitee.account_status == "closed",
    ]
