"""DuckDB reference queries for the graph-wide jobs."""

from hopspan.jobs.common_sql import components, distances, graph, build_query

FRIENDSHIP_COMPONENTS = build_query(
    graph("friendships"), components(), select="FROM g_components"
)

ECCENTRICITIES = build_query(
    graph("alias_links"),
    distances(),
    select="""
    SELECT id, count(*) - 1 AS reach, max(distance) AS eccentricity,
           (count(*) - 1) / greatest(sum(distance), 1) AS closeness,
           min(max(distance)) OVER component AS radius,
           max(max(distance)) OVER component AS diameter
    FROM g_distances GROUP BY id WINDOW component AS (PARTITION BY min(neighbor))""",
)

PAIRS_BY_DISTANCE = build_query(
    graph("alias_links"),
    distances(),
    select="""
    SELECT distance, count(*) AS pairs,
           (sum(count(*)) OVER (ORDER BY distance))::BIGINT AS pairs_within,
           pairs_within / sum(count(*)) OVER () AS share_within
    FROM g_distances WHERE id < neighbor GROUP BY distance""",
)

SHORT_RANGE_BETWEENNESS = build_query(
    graph("friendships"),
    """walks(src, dst, route) AS (
        SELECT id, neighbor, [id, neighbor] FROM g_arcs
        UNION ALL
        SELECT src, neighbor, list_append(route, neighbor) FROM walks JOIN g_arcs ON id = dst
        WHERE len(route) <= 3)""",
    """shortest AS (
        FROM walks WHERE src < dst
        QUALIFY len(route) = min(len(route)) OVER (PARTITION BY src, dst))""",
    """credits AS (
        SELECT unnest(route[2:-2]) AS id, 1 / count(*) OVER (PARTITION BY src, dst) AS credit
        FROM shortest)""",
    select="""
    SELECT id, coalesce(sum(credit), 0) AS betweenness
    FROM g_vertices LEFT JOIN credits USING (id) GROUP BY id""",
)

LABEL_PROPAGATION_COMMUNITIES = build_query(
    graph("friendships"),
    "voters AS (FROM g_arcs UNION ALL SELECT id, id FROM g_vertices)",
    """held(id, community, step) AS (
        SELECT id, id, 0 FROM g_vertices
        UNION ALL
        SELECT v.id, community, step + 1 FROM voters v JOIN held ON held.id = v.neighbor
        WHERE step < 5 GROUP BY v.id, community, step
        QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY count(*) DESC, community) = 1)""",
    select="""
    SELECT id, community, count(*) OVER (PARTITION BY community) AS community_size
    FROM held WHERE step = 5""",
)

GREEDY_COVER = build_query(
    graph("friendships"),
    distances(2),
    "open_1 AS MATERIALIZED (SELECT id, neighbor FROM g_distances)",
    *[
        f"""pick_{pick_no} AS MATERIALIZED (
            SELECT {pick_no} AS pick_no, id, count(*) AS newly_covered FROM open_{pick_no}
            GROUP BY id ORDER BY newly_covered DESC, id LIMIT 1),
        open_{pick_no + 1} AS MATERIALIZED (
            FROM open_{pick_no} ANTI JOIN
            (FROM open_{pick_no} SEMI JOIN pick_{pick_no} USING (id)) USING (neighbor))"""
        for pick_no in range(1, 11)
    ],
    f"picks AS ({' UNION ALL '.join(f'FROM pick_{pick_no}' for pick_no in range(1, 11))})",
    select="""
    SELECT *, (sum(newly_covered) OVER (ORDER BY pick_no))::BIGINT AS total_covered FROM picks""",
)
