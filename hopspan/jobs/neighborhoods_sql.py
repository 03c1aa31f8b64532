"""DuckDB reference queries for the neighborhood jobs."""

from hopspan.jobs.common_sql import distances, graph, build_query

_SELECT_NEIGHBOR_LISTS = """
SELECT id,
    coalesce(list(neighbor ORDER BY neighbor) FILTER (distance > 0), []) AS friends,
    coalesce(list(distance::SMALLINT ORDER BY neighbor) FILTER (distance > 0), []) AS distances
FROM g_distances GROUP BY id ORDER BY id"""

TWO_HOP_LISTS = build_query(
    graph("friendships"), distances(2), select=_SELECT_NEIGHBOR_LISTS
)

ACTIVE_MEMBER_LISTS = build_query(
    "active AS (SELECT id FROM members WHERE account_status = 'active')",
    graph("(FROM friendships WHERE src IN (FROM active) AND dst IN (FROM active))"),
    distances(3),
    select=_SELECT_NEIGHBOR_LISTS,
)

UNBOUNDED_ALIAS_LISTS = build_query(
    graph("alias_links"), distances(32767), select=_SELECT_NEIGHBOR_LISTS
)

COPURCHASE_LISTS = build_query(
    """bulk AS (
        SELECT l_orderkey, 'p' || l_partkey AS id FROM lineitem
        WHERE l_quantity >= 44 AND NOT isnan(l_quantity))""",
    """bought_together AS (
        SELECT a.id AS src, b.id AS dst FROM bulk a JOIN bulk b USING (l_orderkey)
        WHERE a.id < b.id)""",
    graph("bought_together"),
    distances(2),
    select=_SELECT_NEIGHBOR_LISTS,
)

RECIPROCAL_CONTACT_LISTS = build_query(
    """personal AS (
        SELECT src, dst FROM contacts
        WHERE src <> dst AND src NOT IN (SELECT id FROM service_accounts)
                         AND dst NOT IN (SELECT id FROM service_accounts))""",
    graph("(FROM personal INTERSECT SELECT dst, src FROM personal)"),
    distances(2),
    select=_SELECT_NEIGHBOR_LISTS,
)

THREE_HOP_DISTANCES = build_query(
    graph("friendships"), distances(3), select="FROM g_distances"
)

THREE_HOP_MAP_ENTRIES = build_query(
    graph("friendships"),
    distances(3),
    select="SELECT id, neighbor, distance::SMALLINT AS distance FROM g_distances",
)

FIVE_HOP_ALIAS_DISTANCES = build_query(
    graph("alias_links"), distances(5), select="FROM g_distances"
)

HUB_FREE_DISTANCES = build_query(
    graph("contacts"),
    """walks AS (
        SELECT id, neighbor, 1 AS distance FROM g_arcs
        UNION ALL
        SELECT a.neighbor, b.neighbor, 2
        FROM g_degrees JOIN g_arcs a USING (id) JOIN g_arcs b USING (id)
        WHERE degree <= 50 AND a.neighbor <> b.neighbor)""",
    select="SELECT id, neighbor, min(distance) AS distance FROM walks GROUP BY ALL",
)

NEAREST_TWENTY = build_query(
    graph("contacts"),
    distances(3),
    select="""
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY distance, neighbor))::INT AS rank_no,
           neighbor, distance
    FROM g_distances WHERE distance > 0 QUALIFY rank_no <= 20""",
)

ADJACENCY_PAGES = build_query(
    graph("contacts"),
    """numbered AS (
        SELECT *, (row_number() OVER (PARTITION BY id ORDER BY neighbor) - 1) // 100 AS page_no
        FROM g_degrees LEFT JOIN g_arcs USING (id))""",
    select="""
    SELECT id, page_no::INT AS page_no,
           coalesce(list(neighbor ORDER BY neighbor) FILTER (degree > 0), []) AS friends,
           degree AS total
    FROM numbered GROUP BY id, page_no, degree""",
)
