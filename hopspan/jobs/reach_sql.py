"""DuckDB reference queries for the reach jobs. Each enumerates all pairs, then aggregates them."""

from hopspan.jobs.common_sql import (
    MEMBERS_CTE,
    components,
    distances,
    graph,
    build_query,
    reach,
)

REACH_BY_HOP = build_query(
    graph("friendships"),
    distances(3),
    select="""
    SELECT id, count(*) FILTER (distance = 1) AS at_1, count(*) FILTER (distance = 2) AS at_2,
           count(*) FILTER (distance = 3) AS at_3, at_1 + at_2 / 2 + at_3 / 3 AS harmonic
    FROM g_distances GROUP BY id""",
)

CONTACT_REACH = build_query(
    graph("contacts"), distances(2), reach(), select="FROM g_reach"
)

WEEKLY_REACH = build_query(
    """weekly AS (
        SELECT {'week': date_trunc('week', sent_at)::DATE, 'id': src} AS src,
               {'week': date_trunc('week', sent_at)::DATE, 'id': dst} AS dst
        FROM contacts c
        WHERE sent_at IS NOT NULL AND c.src <> c.dst
          AND c.src NOT IN (SELECT id FROM service_accounts)
          AND c.dst NOT IN (SELECT id FROM service_accounts))""",
    graph("weekly"),
    distances(2),
    reach(),
    select="SELECT r.id['week'] AS week_start, r.id['id'] AS id, neighbors, reach FROM g_reach r",
)

OWNER_REACH = build_query(
    graph("alias_links", "alias"),
    components("alias"),
    graph("friendships", "account"),
    """owners AS (
        SELECT id, coalesce(component, id) AS owner_id
        FROM account_vertices LEFT JOIN alias_components USING (id))""",
    """merged AS (
        SELECT a.owner_id AS src, b.owner_id AS dst
        FROM friendships f JOIN owners a ON a.id = f.src JOIN owners b ON b.id = f.dst)""",
    graph("merged"),
    distances(2),
    reach(),
    select="""
    SELECT owner_id, count(*) AS accounts, neighbors, reach
    FROM owners JOIN g_reach ON g_reach.id = owner_id GROUP BY ALL""",
)

TOP_REACH_PER_AREA = build_query(
    MEMBERS_CTE,
    graph("friendships"),
    distances(2),
    reach(),
    """reaching AS (
        SELECT home_area, id, coalesce(reach, 0) AS reach FROM member LEFT JOIN g_reach USING (id)
        WHERE home_area IS NOT NULL)""",
    select="""
    SELECT home_area,
           (row_number() OVER (PARTITION BY home_area ORDER BY reach DESC, id))::INT AS rank_no,
           id, reach
    FROM reaching QUALIFY rank_no <= 10""",
)

ATTRIBUTE_PROFILES = build_query(
    MEMBERS_CTE,
    graph("friendships"),
    distances(2),
    select="""
    SELECT d.id, count(*) - 1 AS reach, count(m.id) AS known_members,
           count(*) FILTER (account_status = 'closed') AS closed_members,
           count(DISTINCT home_area) AS areas, avg(birth_year) AS mean_birth_year
    FROM g_distances d LEFT JOIN member m ON m.id = nullif(d.neighbor, d.id) GROUP BY d.id""",
)

AREA_MIXING = build_query(
    MEMBERS_CTE,
    graph("friendships"),
    distances(3),
    select="""
    SELECT a.home_area, distance, count(*) AS pairs,
           count(*) FILTER (a.home_area = b.home_area) AS same_area_pairs,
           same_area_pairs / pairs AS same_area_share
    FROM g_distances d JOIN member a ON a.id = d.id JOIN member b ON b.id = d.neighbor
    WHERE distance > 0 AND a.home_area IS NOT NULL AND b.home_area IS NOT NULL
    GROUP BY a.home_area, distance""",
)

SUGGESTED_INTERESTS = build_query(
    graph("friendships"),
    distances(2),
    "held AS (SELECT DISTINCT id, unnest(interests) AS interest FROM members)",
    """scores AS (
        SELECT d.id, interest, sum(1 / distance) AS score
        FROM g_distances d JOIN held ON held.id = d.neighbor
        WHERE distance > 0 AND interest IS NOT NULL GROUP BY ALL)""",
    select="""
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY score DESC, interest))::INT AS rank_no,
           interest, score
    FROM scores ANTI JOIN held USING (id, interest) QUALIFY rank_no <= 3""",
)
