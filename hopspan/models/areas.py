"""Impute a missing vertex attribute using label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
)

from hopspan.operators.graph import Graph, is_local_copy
from hopspan.plans.iteration import iterate

PROPAGATION_STEPS = 2


def infer_values(graph: Graph, labels: DataFrame, targets: DataFrame) -> DataFrame:
    """Infer ``(id, value)`` for every id in ``targets`` from the ``(id, value)`` rows in ``labels``.

    At each step a vertex takes the value with the highest weighted vote and propagates it, weighted
    by its vote share. High-degree neighbors are down-weighted. A labeled vertex votes for its own
    label but can be outvoted, which limits the effect of a single outlier on its neighbors.
    Vertices that receive no votes fall back to the most frequent label.
    """
    self_weight = isnotnull("given").cast("double")
    vote_cols = [
        when(is_local_copy(), col("given")).otherwise(col("value")).alias("value"),
        when(is_local_copy(), self_weight)
        .otherwise(col("weight") / sqrt("degree"))
        .alias("weight"),
        when(is_local_copy(), col("given")).alias("given"),
    ]

    def propagate_labels(state: DataFrame) -> DataFrame:
        votes = graph.send_and_keep(state).select("id", *vote_cols)
        vote_totals = votes.groupBy("id", "value").agg(
            F.sum("weight").alias("support"),
            bool_or(isnotnull("given")).alias("is_given"),
        )
        return vote_totals.groupBy("id").agg(
            F.max(struct("support", "value"))["value"].alias("value"),
            (F.max("support") / (F.sum("support") + 1)).alias("weight"),
            F.max(when(col("is_given"), col("value"))).alias("given"),
        )

    initial_state = labels.withColumns({"weight": lit(1.0), "given": col("value")})
    mode_row = labels.groupBy("value").count().orderBy(desc("count"), "value").first()
    fallback = lit(mode_row["value"] if mode_row else None)
    inferred = (
        targets.select("id")
        .distinct()
        .join(iterate(initial_state, propagate_labels, PROPAGATION_STEPS), "id", "left")
    )
    return inferred.select("id", coalesce("value", fallback).alias("value"))
