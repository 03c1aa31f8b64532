"""DuckDB reference queries for the file jobs."""

from hopspan.jobs.common_sql import (
    CLAIMS_CTE,
    PARSED_LINES_CTE,
    distances,
    graph,
    build_query,
)

_LINES_TEMPLATE = """
SELECT id || chr(9) || coalesce(
    string_agg({token}, chr(9) ORDER BY neighbor) FILTER (neighbor <> id), '') AS line
FROM g_distances GROUP BY id"""

_LINES_WITH_DISTANCES = _LINES_TEMPLATE.format(token="neighbor || ',' || distance")

TWO_HOP_LINES = build_query(
    PARSED_LINES_CTE, graph("parsed"), distances(2), select=_LINES_WITH_DISTANCES
)

TWO_HOP_ID_LINES = build_query(
    PARSED_LINES_CTE,
    graph("parsed"),
    distances(2),
    select=_LINES_TEMPLATE.format(token="neighbor"),
)

LOADED_EDGES = build_query(
    PARSED_LINES_CTE,
    select="SELECT src, dst, src IS NOT NULL AND dst IS NOT NULL AS accepted FROM parsed",
)

CLEAN_EDGES = r"""
SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM friendships
WHERE replace(src, ' ', '') <> '' AND replace(dst, ' ', '') <> ''
  AND NOT regexp_matches(src || dst, '[\t\n\r"]')"""

REPORTED_DISTANCE_LINES = build_query(
    CLAIMS_CTE,
    "g_distances AS (SELECT id, neighbor, min(distance) AS distance FROM claims GROUP BY ALL)",
    select=_LINES_WITH_DISTANCES,
)
