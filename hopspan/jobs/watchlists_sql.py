"""DuckDB SQL equivalents of the watchlist jobs."""

from hopspan.jobs.common_sql import distances, graph, build_query

_WATCHLIST_IDS = "SELECT id FROM watchlists"

WATCHLIST_FOUR_HOP_DISTANCES = build_query(
    graph("friendships"),
    distances(4, sources=_WATCHLIST_IDS),
    select="FROM g_distances WHERE distance > 0",
)

EGO_NETWORKS = build_query(
    graph("friendships"),
    distances(2, sources=_WATCHLIST_IDS),
    select="""
    SELECT s.id AS center, a.id AS src, a.neighbor AS dst,
           s.distance AS src_distance, d.distance AS dst_distance
    FROM g_distances s JOIN g_arcs a ON a.id = s.neighbor
    JOIN g_distances d ON d.id = s.id AND d.neighbor = a.neighbor WHERE a.id < a.neighbor""",
)

NEAREST_WATCHLIST_VERTICES = build_query(
    graph("contacts"),
    distances(3, sources=_WATCHLIST_IDS),
    select="""
    SELECT list_name, neighbor AS id, distance, d.id AS nearest
    FROM watchlists w JOIN g_distances d ON d.id = w.id
    QUALIFY row_number() OVER (PARTITION BY list_name, neighbor ORDER BY distance, d.id) = 1""",
)

EARLIEST_ARRIVALS = build_query(
    """chains(list_name, id, first_reached_at, hops) AS (
        SELECT list_name, dst, sent_at, 1 FROM watchlists JOIN contacts ON src = id
        WHERE src <> dst AND listed_at <= sent_at
        UNION
        SELECT list_name, dst, sent_at, hops + 1 FROM chains JOIN contacts ON src = id
        WHERE src <> dst AND first_reached_at < sent_at AND hops < 3)""",
    select="""
    FROM chains
    QUALIFY row_number() OVER (PARTITION BY list_name, id ORDER BY first_reached_at, hops) = 1""",
)

PROXIMITY_SCORES = build_query(
    graph("contacts"),
    f"""marked AS (
        SELECT id, coalesce(id IN ({_WATCHLIST_IDS}), false)::INT AS listed
        FROM g_degrees WHERE degree > 0)""",
    "bases AS (SELECT id, listed / greatest(sum(listed) OVER (), 1) AS base FROM marked)",
    """scores(id, score, step) AS (
        SELECT id, base, 0 FROM bases
        UNION ALL
        SELECT b.id, 0.15 * base + 0.85 * sum(score / degree), step + 1
        FROM scores s JOIN g_degrees d ON d.id = s.id JOIN g_arcs a ON a.id = s.id
        JOIN bases b ON b.id = a.neighbor WHERE step < 10 GROUP BY b.id, base, step)""",
    select="SELECT id, score FROM scores WHERE step = 10",
)
