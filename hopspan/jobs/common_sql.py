"""Common table expressions (CTEs) shared by the jobs' DuckDB reference queries."""

from __future__ import annotations

CLAIMS_CTE = """
claims AS (
    SELECT report_id, origin, reported_at, id, entry.neighbor AS neighbor,
           entry.distance::INT AS distance
    FROM (SELECT *, unnest(entries) AS entry FROM distance_reports)
    WHERE id IS NOT NULL AND entry.neighbor IS NOT NULL AND entry.distance IS NOT NULL)"""

MEMBERS_CTE = "member AS (SELECT DISTINCT * FROM members)"

PARSED_LINES_CTE = r"""
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line || chr(9), '("[^"]*"|[^\t]*)\t', 1),
        lambda field: nullif(regexp_replace(field, '^"([^"]*)"$', '\1'), '')) AS fields,
        regexp_full_match(line, '[ \t]*') AS blank
    FROM edge_lines),
parsed AS (SELECT fields[1] AS src, fields[2] AS dst FROM split_lines WHERE NOT blank)"""

VALID_CHANGES_CTE = """
valid_changes AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, change_type, changed_at, change_id
    FROM friendship_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND change_type IN ('add', 'remove')),
first_edges AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friendships WHERE src IS NOT NULL AND dst IS NOT NULL)"""

FINAL_EDGES_CTE = f"""{VALID_CHANGES_CTE},
decisions AS (
    FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1),
final_edges AS (
    SELECT src, dst, changed_at FROM first_edges FULL JOIN decisions USING (src, dst)
    WHERE change_type IS DISTINCT FROM 'remove')"""


def build_query(*ctes: str, select: str) -> str:
    """Build a query from CTEs and a final ``select``."""
    return f"WITH RECURSIVE {', '.join(ctes)}\n{select}"


def graph(edges: str, name: str = "g") -> str:
    """Define ``<name>_vertices``, ``<name>_arcs`` and ``<name>_degrees`` for an edge table."""
    return f"""
{name}_ends AS (
    SELECT DISTINCT unnest([src, dst]) AS id, unnest([dst, src]) AS neighbor
    FROM {edges} WHERE src IS NOT NULL AND dst IS NOT NULL),
{name}_vertices AS (SELECT DISTINCT id FROM {name}_ends),
{name}_arcs AS (FROM {name}_ends WHERE id <> neighbor),
{name}_degrees AS (
    SELECT id, count(*) FILTER (id <> neighbor) AS degree FROM {name}_ends GROUP BY id)"""


def distances(
    k: int | str = 2**31 - 1, name: str = "g", sources: str | None = None
) -> str:
    """Define ``<name>_distances (id, neighbor, distance)`` up to ``k``, with self-pairs at 0."""
    source_filter = f"WHERE id IN ({sources})" if sources else ""
    return f"""
{name}_distances(id, neighbor, distance) USING KEY (id, neighbor) AS (
    SELECT id, id, 0 FROM {name}_vertices {source_filter}
    UNION ALL
    SELECT DISTINCT d.id, a.neighbor, d.distance + 1
    FROM {name}_distances d JOIN {name}_arcs a ON a.id = d.neighbor
    ANTI JOIN recurring.{name}_distances seen ON seen.id = d.id AND seen.neighbor = a.neighbor
    WHERE d.distance < {k})"""


def reach(name: str = "g") -> str:
    """Define ``<name>_reach (id, neighbors, reach)`` from ``<name>_distances``."""
    return f"""
{name}_reach AS (
    SELECT id, count(*) FILTER (distance = 1) AS neighbors, count(*) - 1 AS reach
    FROM {name}_distances GROUP BY id)"""


def components(name: str = "g") -> str:
    """Define ``<name>_components (id, component, component_size)``."""
    return f"""
{name}_labels(id, component) USING KEY (id) AS (
    SELECT id, id FROM {name}_vertices
    UNION ALL
    SELECT a.neighbor, min(l.component)
    FROM {name}_labels l JOIN {name}_arcs a ON a.id = l.id
    JOIN recurring.{name}_labels held ON held.id = a.neighbor
    WHERE l.component < held.component GROUP BY a.neighbor),
{name}_components AS (
    SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM {name}_labels)"""
