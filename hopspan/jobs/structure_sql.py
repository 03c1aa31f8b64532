"""DuckDB reference queries for the local structure jobs."""

from hopspan.jobs.common_sql import graph, build_query

_WEDGES_CTE = """
wedges AS (
    SELECT a.neighbor AS id, a.id AS via, b.neighbor
    FROM g_arcs a JOIN g_arcs b ON a.id = b.id WHERE a.neighbor <> b.neighbor)"""

FRIEND_SUGGESTIONS = build_query(
    graph("friendships"),
    _WEDGES_CTE,
    select="""
    SELECT id,
           (row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, neighbor))::INT AS rank_no,
           neighbor AS candidate, count(*) AS mutual_friends, min(via) AS via
    FROM wedges ANTI JOIN g_arcs USING (id, neighbor) GROUP BY id, neighbor
    QUALIFY rank_no <= 10""",
)

BRIDGE_DETOURS = build_query(
    graph("friendships"),
    """walks(src, dst, reached, hops) AS (
        SELECT id, neighbor, id, 0 FROM g_arcs WHERE id < neighbor
        UNION
        SELECT src, dst, neighbor, hops + 1 FROM walks JOIN g_arcs ON id = reached
        WHERE hops < 4 AND reached <> dst AND NOT (id = src AND neighbor = dst))""",
    select="""
    SELECT src, dst, min(hops) FILTER (reached = dst) AS detour
    FROM walks GROUP BY src, dst HAVING detour IS DISTINCT FROM 2""",
)

CLUSTERING_COEFFICIENTS = build_query(
    graph("contacts"),
    _WEDGES_CTE,
    "closed AS (SELECT via FROM wedges SEMI JOIN g_arcs USING (id, neighbor))",
    select="""
    SELECT id, degree AS neighbors, count(via) // 2 AS triangles,
           count(via) / greatest(degree * (degree - 1), 1) AS coefficient
    FROM g_degrees LEFT JOIN closed ON via = id GROUP BY id, degree""",
)

TWIN_GROUPS = build_query(
    graph("friendships"),
    "lists AS (SELECT id, list(neighbor ORDER BY neighbor) AS friends FROM g_arcs GROUP BY id)",
    select="""
    SELECT id, min(id) OVER twins AS group_id, count(*) OVER twins AS group_size,
           len(friends) AS neighbors
    FROM lists WHERE len(friends) >= 2 WINDOW twins AS (PARTITION BY friends)
    QUALIFY group_size >= 2""",
)
