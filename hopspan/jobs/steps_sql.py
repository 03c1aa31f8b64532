"""DuckDB reference queries for the single-step jobs."""

from hopspan.jobs.common_sql import CLAIMS_CTE, MEMBERS_CTE, graph, build_query

_MERGED_STATE_CTE = """
state AS (
    SELECT id, neighbor, min(distance) AS distance,
           min(distance) IS NOT DISTINCT FROM
               min(distance) FILTER (origin IS DISTINCT FROM 'stored') AS updated
    FROM claims GROUP BY id, neighbor)"""

BIDIRECTIONAL_EDGES = (
    "SELECT src, dst FROM friendships UNION ALL SELECT dst, src FROM friendships"
)

CONTACT_VERTICES = build_query(graph("contacts"), select="FROM g_vertices")

ZERO_HOP_STATE = (
    "SELECT DISTINCT id, id AS neighbor, 0 AS distance, true AS updated FROM members"
)

NEIGHBOR_AREAS = build_query(
    MEMBERS_CTE,
    f"deliveries AS ({BIDIRECTIONAL_EDGES})",
    select="""
    SELECT dst AS id,
           coalesce(list(home_area ORDER BY home_area) FILTER (home_area IS NOT NULL), []) AS areas
    FROM deliveries JOIN member ON member.id = src
    WHERE dst IN (SELECT id FROM member) GROUP BY dst""",
)

MERGED_CLAIMS = build_query(CLAIMS_CTE, _MERGED_STATE_CTE, select="FROM state")

STATE_AFTER_ONE_HOP = build_query(
    CLAIMS_CTE,
    _MERGED_STATE_CTE,
    graph("friendships"),
    """offers AS (
        SELECT a.neighbor AS id, s.neighbor, min(distance + 1) AS offer
        FROM state s JOIN g_arcs a USING (id) WHERE updated GROUP BY a.neighbor, s.neighbor)""",
    select="""
    SELECT id, neighbor, least(state.distance, offer) AS distance,
           offer IS NOT DISTINCT FROM least(state.distance, offer) AS updated
    FROM state FULL JOIN offers USING (id, neighbor)""",
)
