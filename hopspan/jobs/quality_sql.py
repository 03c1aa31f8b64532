"""DuckDB reference queries for the data quality jobs."""

from hopspan.jobs.common_sql import (
    CLAIMS_CTE,
    PARSED_LINES_CTE,
    distances,
    graph,
    build_query,
)

LINE_CLASSES_PER_FILE = build_query(
    PARSED_LINES_CTE,
    """classified AS (
        SELECT *, CASE WHEN blank THEN 'blank' WHEN len(fields) = 1 THEN 'short'
                       WHEN len(fields) > 2 THEN 'long' WHEN list_count(fields) < 2 THEN 'empty_end'
                       ELSE 'good' END AS kind
        FROM split_lines)""",
    select="""
    SELECT file_name,
        count(*) FILTER (kind = 'blank') AS blank_lines,
        count(*) FILTER (kind = 'short') AS short_lines,
        count(*) FILTER (kind = 'long') AS long_lines,
        count(*) FILTER (kind = 'empty_end') AS empty_end_lines,
        count(*) FILTER (kind = 'good') AS good_lines,
        arg_min(line, line_id) = 'src' || chr(9) || 'dst' AS starts_with_header,
        bool_and(kind IN ('blank', 'good')) AS passes
    FROM classified GROUP BY file_name""",
)

_EDGE_PROFILE_TEMPLATE = """
SELECT '{table}' AS table_name, count(*) AS total_rows,
    count(*) FILTER (src IS NULL OR dst IS NULL) AS null_end_rows,
    count(*) FILTER (src = dst) AS loop_rows,
    count(*) FILTER (src <> dst) - count(DISTINCT (src, dst)) FILTER (src <> dst) AS repeated_rows,
    (SELECT count(*) FROM (
        SELECT src, dst FROM {table} WHERE src < dst
        INTERSECT SELECT dst, src FROM {table})) AS reversed_pairs,
    count(DISTINCT (least(src, dst), greatest(src, dst))) FILTER (src <> dst) AS edges,
    (SELECT count(DISTINCT id) FROM (
        SELECT unnest([src, dst]) AS id FROM {table}
        WHERE src IS NOT NULL AND dst IS NOT NULL)) AS vertices
FROM {table}"""

EDGE_TABLE_PROFILES = " UNION ALL ".join(
    _EDGE_PROFILE_TEMPLATE.format(table=table)
    for table in ("friendships", "alias_links", "contacts")
)

VERTEX_MISMATCHES = build_query(
    graph("friendships"),
    select="""
    SELECT id, 'unlisted' AS problem, degree AS neighbors
    FROM g_degrees ANTI JOIN members USING (id)
    UNION SELECT id, 'isolated', 0 FROM members ANTI JOIN g_degrees USING (id)""",
)

TWO_HOP_COST_BY_DEGREE = build_query(
    graph("contacts"),
    """histogram AS (
        SELECT degree, count(*) AS vertices, count(*) * degree * (degree - 1) AS two_hop_paths
        FROM g_degrees GROUP BY degree)""",
    select="""
    SELECT *, sum(two_hop_paths) OVER (ORDER BY degree DESC)
              / nullif(sum(two_hop_paths) OVER (), 0) AS path_share_from_here
    FROM histogram""",
)

CLAIM_VERDICTS = build_query(
    CLAIMS_CTE,
    graph("friendships"),
    distances(4, sources="SELECT id FROM claims"),
    """checked AS (
        SELECT id, neighbor, claimed, CASE WHEN id = neighbor THEN 0 ELSE distance END AS actual
        FROM (SELECT id, neighbor, min(distance) AS claimed FROM claims GROUP BY ALL)
        LEFT JOIN g_distances USING (id, neighbor))""",
    select="""
    SELECT *, CASE WHEN actual IS NULL AND claimed > 4 THEN 'unchecked'
                   WHEN actual IS NULL OR claimed < actual THEN 'too_short'
                   WHEN claimed > actual THEN 'too_long' ELSE 'right' END AS verdict
    FROM checked""",
)
