"""DuckDB reference queries for the pair jobs. All searches are unidirectional."""

from hopspan.jobs.common_sql import distances, graph, build_query

_REQUEST_SOURCE_IDS = "SELECT src FROM pair_requests"
_LANDMARK_IDS = "SELECT id FROM service_accounts"

_REQUESTED_DISTANCES = """
SELECT request_id, distance
FROM pair_requests LEFT JOIN g_distances ON id = src AND neighbor = dst"""

REQUEST_OUTCOMES = build_query(
    graph("friendships"),
    distances(
        "(SELECT max(coalesce(max_hops, 2)) FROM pair_requests)",
        sources=_REQUEST_SOURCE_IDS,
    ),
    select="""
    SELECT request_id,
        CASE WHEN src IS NULL OR dst IS NULL OR max_hops < 0 THEN 'invalid'
             WHEN src NOT IN (FROM g_vertices) OR dst NOT IN (FROM g_vertices) THEN 'unknown'
             WHEN d.distance <= coalesce(max_hops, 2) THEN 'found' ELSE 'beyond' END AS outcome,
        CASE WHEN d.distance <= coalesce(max_hops, 2) THEN d.distance END AS distance
    FROM pair_requests LEFT JOIN g_distances d ON id = src AND neighbor = dst""",
)

CONTACT_DISTANCES_WITHIN_FOUR = build_query(
    graph("contacts"),
    distances(4, sources=_REQUEST_SOURCE_IDS),
    select=_REQUESTED_DISTANCES,
)

UNBOUNDED_CONTACT_DISTANCES = build_query(
    graph("contacts"),
    distances(sources=_REQUEST_SOURCE_IDS),
    select=_REQUESTED_DISTANCES,
)

SHORTEST_ROUTES = build_query(
    graph("friendships"),
    f"""paths(src, dst, route) AS (
        SELECT id, id, [id] FROM g_vertices WHERE id IN ({_REQUEST_SOURCE_IDS})
        UNION ALL
        SELECT src, neighbor, list_append(route, neighbor) FROM paths JOIN g_arcs ON id = dst
        WHERE len(route) <= 4 AND NOT list_contains(route, neighbor))""",
    select="""
    SELECT request_id, (len(paths.route) - 1)::INT AS distance, count(*) AS path_count,
           min(paths.route) AS route
    FROM pair_requests JOIN paths USING (src, dst) GROUP BY request_id, distance
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance) = 1""",
)

MUTUAL_CONTACT_SCORES = build_query(
    graph("contacts"),
    """sides AS (
        SELECT request_id, unnest([src, dst]) AS id FROM pair_requests WHERE src <> dst)""",
    """around AS (
        SELECT request_id, neighbor, count(neighbor) = 2 AS shared
        FROM sides LEFT JOIN g_arcs USING (id) GROUP BY request_id, neighbor)""",
    select="""
    SELECT request_id, count(*) FILTER (shared) AS mutual,
           mutual / greatest(count(neighbor), 1) AS jaccard,
           coalesce(sum(1 / ln(degree)) FILTER (shared), 0) AS rarity_score
    FROM around LEFT JOIN g_degrees ON id = neighbor GROUP BY request_id""",
)

LANDMARK_TREES = build_query(
    graph("contacts"),
    distances(sources=_LANDMARK_IDS),
    """steps AS (
        SELECT d.id, a.neighbor, d.distance + 1 AS distance, min(a.id) AS next_hop
        FROM g_distances d JOIN g_arcs a ON a.id = d.neighbor GROUP BY ALL)""",
    select="""
    SELECT d.id AS landmark, d.neighbor AS id, d.distance, next_hop
    FROM g_distances d LEFT JOIN steps USING (id, neighbor, distance)""",
)

LANDMARK_BOUNDS = build_query(
    graph("friendships"),
    distances(sources=_LANDMARK_IDS),
    """legs AS (
        SELECT request_id, a.distance AS to_src, b.distance AS to_dst
        FROM pair_requests JOIN g_distances a ON a.neighbor = src
        JOIN g_distances b ON b.neighbor = dst AND b.id = a.id)""",
    select="""
    SELECT request_id, count(to_src)::INT AS landmarks, max(abs(to_src - to_dst)) AS lower_bound,
           min(to_src + to_dst) AS upper_bound
    FROM pair_requests LEFT JOIN legs USING (request_id) GROUP BY request_id""",
)
