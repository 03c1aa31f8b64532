"""DuckDB reference queries for the streaming jobs' final results, computed over the full feeds."""

from hopspan.jobs.common_sql import (
    CLAIMS_CTE,
    FINAL_EDGES_CTE,
    PARSED_LINES_CTE,
    components,
    distances,
    graph,
    build_query,
)

_ON_TIME_CONTACTS_CTE = """
timely AS (
    SELECT DISTINCT contact_id, src, dst, sent_at FROM contacts
    WHERE src <> dst AND received_at <= sent_at + INTERVAL 24 HOURS)"""

ADJACENCY_LISTS = build_query(
    PARSED_LINES_CTE,
    graph("parsed"),
    select="""
    SELECT id, coalesce(list(neighbor ORDER BY neighbor) FILTER (neighbor <> id), []) AS friends
    FROM g_ends GROUP BY id""",
)

CURRENT_EDGES = build_query(FINAL_EDGES_CTE, select="FROM final_edges")

CURRENT_TWO_HOP_DISTANCES = build_query(
    FINAL_EDGES_CTE,
    graph("final_edges"),
    distances(2),
    select="FROM g_distances WHERE distance > 0",
)

WATCHLIST_ALERTS = build_query(
    graph("friendships"),
    distances(2, sources="SELECT id FROM watchlists"),
    """sides AS (
        SELECT change_id, changed_at, unnest([src, dst]) AS id, unnest([dst, src]) AS other
        FROM friendship_changes WHERE change_type = 'add' AND src <> dst)""",
    """candidates AS (
        SELECT sides.*, other AS listed_id, 1 AS distance FROM sides
        UNION ALL SELECT sides.*, neighbor, 2 FROM sides JOIN g_arcs a ON a.id = other)""",
    select="""
    SELECT DISTINCT change_id, c.id, listed_id, c.distance
    FROM candidates c JOIN watchlists w ON w.id = listed_id AND listed_at <= changed_at
    ANTI JOIN g_distances d ON d.id = listed_id AND d.neighbor = c.id WHERE c.id <> listed_id""",
)

ALIAS_COMPONENTS = build_query(
    graph("alias_links"), components(), select="FROM g_components"
)

MIN_DISTANCE_CLAIMS = build_query(
    CLAIMS_CTE,
    select="""
    SELECT id, neighbor, distance, min(reported_at) AS first_reported_at,
           count(DISTINCT report_id) AS reports
    FROM claims GROUP BY id, neighbor, distance
    QUALIFY row_number() OVER (PARTITION BY id, neighbor ORDER BY distance) = 1""",
)

DAILY_DEGREES = build_query(
    _ON_TIME_CONTACTS_CTE,
    """sides AS (
        SELECT sent_at::DATE AS sent_date, unnest([src, dst]) AS id, unnest([dst, src]) AS other
        FROM timely)""",
    select="""
    SELECT sent_date, id, count(*) AS contact_count, count(DISTINCT other) AS neighbors
    FROM sides GROUP BY sent_date, id""",
)

TAGGED_CONTACTS = build_query(
    graph("friendships"),
    distances(3),
    select="""
    SELECT DISTINCT contact_id, CASE WHEN src = dst THEN 0 ELSE d.distance END AS distance
    FROM contacts LEFT JOIN g_distances d ON id = src AND neighbor = dst""",
)

RELAY_PATHS = build_query(
    _ON_TIME_CONTACTS_CTE,
    select="""
    SELECT a.contact_id AS first_contact_id, b.contact_id AS second_contact_id,
           a.src AS origin, a.dst AS relay, b.dst AS target,
           epoch_us(b.sent_at) - epoch_us(a.sent_at) AS gap_micros
    FROM timely a JOIN timely b ON b.src = a.dst
    WHERE a.src <> b.dst AND a.dst NOT IN (SELECT id FROM service_accounts)
      AND gap_micros BETWEEN 1 AND 600000000""",
)
