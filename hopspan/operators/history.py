"""Distance history, represented as validity periods.

Each period is the half-open interval ``[valid_from, valid_to)``; a null bound means unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    when,
)

from hopspan.functions.pairs import explode_both_directions
from hopspan.operators.changes import latest_edge_states
from hopspan.operators.edges import distinct_edges
from hopspan.plans.skew import salted_join
from hopspan.plans.staging import stage


def edge_periods(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Build ``(src, dst, valid_from, valid_to)`` from an initial snapshot and a change feed."""
    updates = latest_edge_states(
        changes.withColumn("moment", col("changed_at")), "moment"
    )
    initial = distinct_edges(edges).withColumn("present", lit(True))
    states = updates.drop("changed_at").unionByName(initial, allowMissingColumns=True)
    periods = _build_validity_periods(states.where(col("src") != col("dst")), "present")
    return periods.where("present").drop("present")


def two_hop_distance_history(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(src, dst, version_no, distance, valid_from, valid_to)`` for distances 1 and 2.

    A two-hop path is valid while both of its edges are. A running sum over each pair's start and
    end events counts its active paths, which avoids rebuilding the graph at each timestamp.
    """
    one_hop = stage(edge_periods(edges, changes)).frame
    arcs = one_hop.select(explode_both_directions(), "valid_from", "valid_to")
    first_hop = arcs.toDF("via", "src", "since", "until")
    second_hop = arcs.withColumnRenamed("src", "via")
    two_hop = (
        salted_join(first_hop, second_hop, ["via"], spread_by="dst")
        .where(col("src") < col("dst"))
        .select(
            "src", "dst", greatest("since", "valid_from"), least("until", "valid_to")
        )
        .toDF(*one_hop.columns)
        .where(coalesce(col("valid_from") < col("valid_to"), lit(True)))
    )
    paths = one_hop.withColumn("hops", lit(1)).unionByName(
        two_hop.withColumn("hops", lit(2))
    )
    events = paths.selectExpr(
        "src", "dst", "hops", "stack(2, valid_from, 1, valid_to, -1) AS (moment, step)"
    )
    deltas = (
        events.where("step = 1 OR moment IS NOT NULL")
        .groupBy("src", "dst", "moment")
        .agg(
            F.sum(expr("if(hops = 1, step, 0)")).alias("edges"),
            F.sum("step").alias("paths"),
        )
    )
    window = Window.partitionBy("src", "dst").orderBy("moment")
    distance = when(F.sum("edges").over(window) > 0, 1).when(
        F.sum("paths").over(window) > 0, 2
    )
    periods = _build_validity_periods(
        deltas.withColumn("distance", distance), "distance"
    ).dropna(subset="distance")
    version_no = row_number().over(
        Window.partitionBy("src", "dst").orderBy("valid_from")
    )
    return periods.select(
        "src", "dst", version_no.alias("version_no"), *periods.columns[2:]
    )


def _build_validity_periods(states: DataFrame, value_col: str) -> DataFrame:
    """Collapse each pair's consecutive states with equal ``value_col`` into validity periods."""
    window = Window.partitionBy("src", "dst").orderBy("moment")
    changed = ~col(value_col).eqNullSafe(lag(value_col).over(window))
    return (
        states.withColumn("changed", changed)
        .where("changed")
        .select("src", "dst", value_col, "moment", lead("moment").over(window))
        .toDF("src", "dst", value_col, "valid_from", "valid_to")
    )
