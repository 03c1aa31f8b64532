"""Identity resolution for graphs in which several accounts belong to one owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hopspan.functions.pairs import explode_endpoints
from hopspan.operators.components import connected_components
from hopspan.operators.edges import graph_vertices, normalize_edges
from hopspan.operators.graph import Graph
from hopspan.operators.reach import two_hop_reach
from hopspan.plans.skew import LookupTable
from hopspan.plans.staging import stage


def resolved_identity_reach(edges: DataFrame, aliases: DataFrame) -> DataFrame:
    """Merge the ids linked by ``aliases`` and return ``(owner_id, accounts, neighbors, reach)``.

    The owner is the smallest id in each connected component of ``aliases``. An id without
    aliases is its own owner.
    """
    owner_mapping = stage(
        connected_components(aliases).selectExpr("id", "component AS owner")
    )
    account_edges = normalize_edges(edges)
    owners = LookupTable.of(owner_mapping, account_edges.select(explode_endpoints()))
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        account_edges = owners.join(
            account_edges, endpoint, spread_by=opposite
        ).withColumnRenamed("owner", f"{endpoint}_owner")
    owner_edges = account_edges.select(
        [
            coalesce(f"{endpoint}_owner", endpoint).alias(endpoint)
            for endpoint in ("src", "dst")
        ]
    )
    account_owners = graph_vertices(edges).join(owners.table, "id", "left")
    account_counts = account_owners.groupBy(coalesce("owner", "id").alias("id")).count()
    reach = two_hop_reach(Graph.from_edges(stage(owner_edges).frame))
    return account_counts.join(reach, "id").toDF(
        "owner_id", "accounts", "neighbors", "reach"
    )
