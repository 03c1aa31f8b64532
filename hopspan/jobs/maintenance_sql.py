"""DuckDB reference queries for the maintenance jobs. Changes are diffs of two full rebuilds."""

from hopspan.jobs.common_sql import (
    FINAL_EDGES_CTE,
    VALID_CHANGES_CTE,
    distances,
    graph,
    build_query,
    reach,
)

_COMPARISON_CTE = """
compared AS (
    SELECT id, neighbor, o.distance AS old_distance, n.distance AS new_distance
    FROM g_distances o FULL JOIN new_distances n USING (id, neighbor) WHERE id <> neighbor)"""


def _build_comparison_ctes(new_edges: str, k: int) -> str:
    baseline_ctes = [graph("friendships"), distances(k)]
    return ", ".join(
        [*baseline_ctes, graph(new_edges, "new"), distances(k, "new"), _COMPARISON_CTE]
    )


DISTANCES_CHANGED_BY_ADDITIONS = build_query(
    """grown AS (
        SELECT src, dst FROM friendships
        UNION ALL SELECT src, dst FROM friendship_changes WHERE change_type = 'add')""",
    _build_comparison_ctes("grown", 3),
    select="FROM compared WHERE old_distance IS DISTINCT FROM new_distance",
)

DISTANCES_CHANGED_BY_FEED = build_query(
    FINAL_EDGES_CTE,
    _build_comparison_ctes("final_edges", 2),
    select="""
    SELECT *, CASE WHEN old_distance IS NULL THEN 'gained' WHEN new_distance IS NULL THEN 'lost'
                   WHEN new_distance < old_distance THEN 'closer' ELSE 'farther' END AS effect
    FROM compared WHERE old_distance IS DISTINCT FROM new_distance""",
)

DISTANCES_CHANGED_BY_PURGE = build_query(
    "closed AS (SELECT id FROM members WHERE account_status = 'closed')",
    _build_comparison_ctes(
        "(FROM friendships WHERE src NOT IN (FROM closed) AND dst NOT IN (FROM closed))",
        2,
    ),
    select="""
    SELECT id, count(*) FILTER (gone) AS erased,
           count(*) FILTER (NOT gone AND new_distance IS NULL) AS cut_off,
           count(new_distance) AS remaining
    FROM (SELECT *, neighbor IN (FROM closed) AS gone FROM compared WHERE id NOT IN (FROM closed))
    GROUP BY id HAVING erased > 0""",
)

MONTHLY_REACH = build_query(
    VALID_CHANGES_CTE,
    "days AS (SELECT unnest([DATE '2025-02-01', DATE '2025-03-01', DATE '2025-04-01']) AS day)",
    """decisions AS (
        FROM valid_changes JOIN days ON changed_at < day
        QUALIFY row_number() OVER (
            PARTITION BY day, src, dst ORDER BY changed_at DESC, change_id DESC) = 1)""",
    """dated AS (
        SELECT {'day': day, 'id': src} AS src, {'day': day, 'id': dst} AS dst
        FROM (FROM first_edges, days) FULL JOIN decisions USING (day, src, dst)
        WHERE change_type IS DISTINCT FROM 'remove')""",
    graph("dated"),
    distances(2),
    reach(),
    select="""
    SELECT r.id['day'] AS snapshot_date, r.id['id'] AS id, neighbors, reach
    FROM g_reach r WHERE neighbors > 0""",
)
