"""Brute-force reference implementations that compute the expected output of each job.

Each function is named after its job, takes an ``InputTables``, and yields the expected rows.
"""

from __future__ import annotations

import csv
import math
from collections import Counter, defaultdict, namedtuple
from itertools import accumulate, combinations, groupby, product
from statistics import fmean

import pyarrow.parquet as pq

from tests.support import adjacency, all_pairs_distances, bfs_distances


class InputTables:
    """Load Parquet input tables from a directory as lists of named tuples."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        return [row_type(**values) for values in table.to_pylist()]

    def edges(self, name):
        return [(row.src, row.dst) for row in getattr(self, name)]

    def graph(self, name):
        return adjacency(self.edges(name))

    def people(self):
        return {member.id: member for member in self.members}

    def personal_contacts(self):
        excluded = {account.id for account in self.service_accounts} | {None}
        return {
            c for c in self.contacts if c.src != c.dst and not {c.src, c.dst} & excluded
        }


def _neighbors_within(graph, vertex, k=math.inf):
    return {v: hops for v, hops in bfs_distances(graph, vertex, k).items() if hops}


def _lists(edges):
    graph = adjacency(edges)
    for vertex in graph:
        neighbors = dict(sorted(_neighbors_within(graph, vertex, 2).items()))
        yield vertex, list(neighbors), list(neighbors.values())


def bounded_betweenness(tables):
    graph = tables.graph("friendships")
    betweenness = dict.fromkeys(graph, 0.0)
    for (a, b), hops in all_pairs_distances(tables.edges("friendships"), 3).items():
        if a < b and hops > 1:
            paths = [(v,) for v in graph[a] & graph[b]]
            paths = paths or [(u, v) for u in graph[a] for v in graph[u] & graph[b]]
            for path in paths:
                for vertex in path:
                    betweenness[vertex] += 1 / len(paths)
    return betweenness.items()


def greedy_reach_cover(tables):
    graph, covered = tables.graph("friendships"), set()
    for step in range(1, 11):
        gains = {v: bfs_distances(graph, v, 2).keys() - covered for v in graph}
        best = min(gains, key=lambda v: (-len(gains[v]), v))
        covered |= gains[best]
        if gains[best]:
            yield step, best, len(gains[best]), len(covered)


def neighbor_vote_communities(tables):
    graph = tables.graph("friendships")
    labels = {v: v for v in graph}
    for _ in range(5):
        votes = {v: Counter(labels[u] for u in graph[v] | {v}) for v in graph}
        labels = {
            v: min(counts, key=lambda label: (-counts[label], label))
            for v, counts in votes.items()
        }
    return [
        (v, label, list(labels.values()).count(label)) for v, label in labels.items()
    ]


def watchlist_proximity_rank(tables):
    graph = {
        v: neighbors for v, neighbors in tables.graph("contacts").items() if neighbors
    }
    sources = {entry.id for entry in tables.watchlists} & graph.keys()
    scores = teleport = {v: (v in sources) / len(sources) for v in graph}
    for _ in range(10):
        contribs = {v: scores[v] / len(graph[v]) for v in graph}
        scores = {
            v: 0.15 * teleport[v] + 0.85 * sum(contribs[u] for u in graph[v])
            for v in graph
        }
    return scores.items()


def watchlist_exposure(tables):
    graph = tables.graph("contacts")
    candidates_by_key = defaultdict(list)
    for watchlist, source, _ in tables.watchlists:
        for vertex, hops in (
            bfs_distances(graph, source, 3).items() if source in graph else []
        ):
            candidates_by_key[watchlist, vertex].append((hops, source))
    return [(*key, *min(candidates)) for key, candidates in candidates_by_key.items()]


def watchlist_ego_networks(tables):
    graph = tables.graph("friendships")
    for center in {entry.id for entry in tables.watchlists} & graph.keys():
        hops = bfs_distances(graph, center, 2)
        for a, b in combinations(sorted(hops), 2):
            if b in graph[a]:
                yield center, a, b, hops[a], hops[b]


def time_respecting_spread(tables):
    contacts = [
        c for c in tables.contacts if c.sent_at and c.dst is not None and c.src != c.dst
    ]
    frontier = {
        (watchlist, c.dst, c.sent_at)
        for (watchlist, source, since), c in product(tables.watchlists, contacts)
        if since and c.src == source and since <= c.sent_at
    }
    arrivals = defaultdict(list)
    for hops in (1, 2, 3):
        for watchlist, vertex, arrived_at in frontier:
            arrivals[watchlist, vertex].append((arrived_at, hops))
        frontier = {
            (watchlist, c.dst, c.sent_at)
            for (watchlist, vertex, arrived_at), c in product(frontier, contacts)
            if c.src == vertex and c.sent_at > arrived_at
        }
    return [(*key, *min(candidates)) for key, candidates in arrivals.items()]


def eccentricity_and_closeness(tables):
    graph = tables.graph("alias_links")
    distances = {v: bfs_distances(graph, v) for v in graph}
    for vertex, hops in distances.items():
        eccentricities = [max(distances[v].values()) for v in hops]
        reach = len(hops) - 1
        closeness = reach / sum(hops.values()) if reach else 0.0
        yield vertex, reach, max(hops.values()), closeness, min(eccentricities), max(
            eccentricities
        )


def distance_histogram(tables):
    distances = all_pairs_distances(tables.edges("alias_links"))
    counts = Counter(sorted(hops for (a, b), hops in distances.items() if a < b))
    for (hops, n_pairs), cumulative_pairs in zip(
        counts.items(), accumulate(counts.values())
    ):
        yield hops, n_pairs, cumulative_pairs, cumulative_pairs / counts.total()


def mutual_contact_scores(tables):
    graph = defaultdict(set, tables.graph("contacts"))
    for request_id, a, b, *_ in tables.pair_requests:
        if None not in (a, b) and a != b:
            common, union = graph[a] & graph[b], graph[a] | graph[b]
            adamic_adar = float(sum(1 / math.log(len(graph[v])) for v in common))
            yield request_id, len(common), len(common) / max(len(union), 1), adamic_adar


def identical_neighborhood_groups(tables):
    graph = tables.graph("friendships")
    for vertex, neighbors in graph.items():
        group = [v for v in graph if graph[v] == neighbors]
        if len(neighbors) > 1 and len(group) > 1:
            yield vertex, min(group), len(group), len(neighbors)


def landmark_pair_estimates(tables):
    graph = tables.graph("friendships")
    landmark_hops = [
        bfs_distances(graph, v) for v, _ in tables.service_accounts if v in graph
    ]
    for request_id, src, dst, *_ in tables.pair_requests:
        hop_pairs = [
            (hops[src], hops[dst])
            for hops in landmark_hops
            if src in hops and dst in hops
        ]
        lower_bound = max((abs(a - b) for a, b in hop_pairs), default=None)
        yield request_id, len(hop_pairs), lower_bound, min(
            map(sum, hop_pairs), default=None
        )


def indexed_pair_distances(tables):
    distances = all_pairs_distances(tables.edges("contacts"))
    return [
        (request_id, distances.get((a, b)))
        for request_id, a, b, *_ in tables.pair_requests
    ]


def merged_identity_reach(tables):
    aliases = tables.graph("alias_links")
    graph = tables.graph("friendships")
    canonical_id = {
        v: min(bfs_distances(aliases, v)) if v in aliases else v for v in graph
    }
    merged = adjacency(
        (canonical_id[v], canonical_id[u]) for v in graph for u in graph[v] | {v}
    )
    for vertex, n_accounts in Counter(canonical_id.values()).items():
        yield vertex, n_accounts, len(merged[vertex]), len(
            _neighbors_within(merged, vertex, 2)
        )


def copurchase_neighborhoods(tables):
    bulk_items = [
        row
        for row in tables.lineitem
        if row.l_partkey is not None and (row.l_quantity or 0) >= 44
    ]
    return _lists(
        (f"p{a.l_partkey}", f"p{b.l_partkey}")
        for a, b in combinations(bulk_items, 2)
        if a.l_orderkey == b.l_orderkey and a.l_partkey != b.l_partkey
    )


def reciprocal_contact_neighborhoods(tables):
    directed_edges = {
        (contact.src, contact.dst) for contact in tables.personal_contacts()
    }
    return _lists((a, b) for a, b in directed_edges if (b, a) in directed_edges)


def neighborhood_attribute_profile(tables):
    graph = tables.graph("friendships")
    members_by_id = tables.people()
    for vertex in graph:
        neighbors = _neighbors_within(graph, vertex, 2)
        members = [members_by_id[v] for v in neighbors if v in members_by_id]
        n_closed = sum(member.account_status == "closed" for member in members)
        areas = {member.home_area for member in members} - {None}
        years = [
            member.birth_year for member in members if member.birth_year is not None
        ]
        yield vertex, len(neighbors), len(members), n_closed, len(areas), (
            fmean(years) if years else None
        )


def area_mixing_by_distance(tables):
    area_by_id = {m.id: m.home_area for m in tables.members if m.home_area is not None}
    same_area_flags = defaultdict(list)
    for (a, b), hops in all_pairs_distances(tables.edges("friendships"), 3).items():
        if hops and a in area_by_id and b in area_by_id:
            same_area_flags[area_by_id[a], hops].append(area_by_id[a] == area_by_id[b])
    return [
        (*key, len(flags), sum(flags), fmean(flags))
        for key, flags in same_area_flags.items()
    ]


def neighborhood_top_interests(tables):
    graph = tables.graph("friendships")
    interests = defaultdict(
        set, {m.id: set(m.interests or []) - {None} for m in tables.members}
    )
    for vertex in graph:
        scores = Counter()
        for neighbor, hops in _neighbors_within(graph, vertex, 2).items():
            scores.update(
                dict.fromkeys(interests[neighbor] - interests[vertex], 1 / hops)
            )
        top_interests = sorted(
            scores, key=lambda interest: (-scores[interest], interest)
        )[:3]
        yield from (
            (vertex, rank, name, scores[name])
            for rank, name in enumerate(top_interests, 1)
        )


def top_reach_per_area(tables):
    graph = defaultdict(set, tables.graph("friendships"))
    by_area = defaultdict(list)
    for member in tables.people().values():
        by_area[member.home_area].append(
            (-len(_neighbors_within(graph, member.id, 2)), member.id)
        )
    for area in by_area.keys() - {None}:
        yield from (
            (area, rank, v, -neg_reach)
            for rank, (neg_reach, v) in enumerate(sorted(by_area[area])[:10], 1)
        )


def edge_file_audit(tables):
    def classify_line(line):
        if not line.strip(" \t"):
            return "blank"
        (fields,) = csv.reader([line], delimiter="\t")
        if len(fields) != 2:
            return "short" if len(fields) < 2 else "long"
        return "good" if all(fields) else "empty end"

    lines_by_file = defaultdict(list)
    for row in sorted(tables.edge_lines, key=lambda row: row.line_id):
        lines_by_file[row.file_name].append(row.line)
    for file_name, lines in lines_by_file.items():
        kind_counts = Counter(map(classify_line, lines))
        counts = [
            kind_counts[kind]
            for kind in ("blank", "short", "long", "empty end", "good")
        ]
        yield file_name, *counts, lines[0] == "src\tdst", kind_counts.keys() <= {
            "blank",
            "good",
        }


def distance_report_export(tables):
    reported = defaultdict(lambda: defaultdict(list))
    for report in tables.distance_reports:
        for entry in report.entries or ():
            if entry and None not in (report.id, *entry.values()):
                reported[report.id][entry["neighbor"]].append(entry["distance"])
    for vertex, distances in reported.items():
        tokens = [f"{v},{min(distances[v])}" for v in sorted(distances) if v != vertex]
        record = vertex + "\t" + "\t".join(tokens)
        yield from ((line,) for line in record.split("\n"))


def edge_table_profile(tables):
    for name in ("friendships", "alias_links", "contacts"):
        rows = tables.edges(name)
        non_null = [row for row in rows if None not in row]
        non_loop = [(a, b) for a, b in non_null if a != b]
        row_counts = [
            len(rows),
            len(non_null),
            len(non_loop),
            len(set(non_loop)),
            len({*map(frozenset, non_loop)}),
        ]
        dropped_counts = [
            before - after for before, after in zip(row_counts, row_counts[1:])
        ]
        yield name, len(rows), *dropped_counts, row_counts[-1], len(tables.graph(name))


def vertex_table_check(tables):
    graph = tables.graph("friendships")
    members_by_id = tables.people()
    yield from (
        (v, "unlisted", len(graph[v])) for v in graph.keys() - members_by_id.keys()
    )
    yield from ((v, "isolated", 0) for v in members_by_id.keys() - graph.keys())


def degree_distribution(tables):
    counts = Counter(map(len, tables.graph("contacts").values()))
    path_counts = {
        degree: count * degree * (degree - 1) for degree, count in counts.items()
    }
    for degree, count in counts.items():
        tail_sum = sum(path_counts[d] for d in path_counts if d >= degree)
        yield degree, count, path_counts[degree], tail_sum / sum(path_counts.values())


def distance_report_audit(tables):
    reported = defaultdict(list)
    distances = all_pairs_distances(tables.edges("friendships"), 4)
    for report in tables.distance_reports:
        for entry in filter(None, report.entries or []):
            if None not in (report.id, *entry.values()):
                reported[report.id, entry["neighbor"]].append(entry["distance"])
    for (a, b), claimed in zip(reported, map(min, reported.values())):
        actual = 0 if a == b else distances.get((a, b))
        if actual is None:
            status = "too_short" if claimed <= 4 else "unchecked"
        else:
            status = ("too_short", "right", "too_long")[
                (claimed >= actual) + (claimed > actual)
            ]
        yield a, b, claimed, actual, status


def core_numbers(tables):
    graph = tables.graph("contacts")
    remaining, core_number = set(graph), 0
    while remaining:
        min_degree, vertex = min((len(graph[v] & remaining), v) for v in remaining)
        core_number = max(core_number, min_degree)
        remaining.remove(vertex)
        yield vertex, len(graph[vertex]), core_number


def cut_vertex_impact(tables):
    graph = tables.graph("friendships")
    for vertex in graph:
        subgraph = {v: neighbors - {vertex} for v, neighbors in graph.items()}
        sizes = [
            len(component)
            for component in {
                frozenset(bfs_distances(subgraph, v)) for v in graph[vertex]
            }
        ]
        if len(sizes) > 1:
            disconnected_pairs = sum(a * b for a, b in combinations(sizes, 2))
            yield vertex, len(sizes), sum(sizes) - max(sizes), disconnected_pairs


def neighborhood_anonymity_audit(tables):
    graph = tables.graph("friendships")
    levels = [{v: len(graph[v]) for v in graph}]
    for _ in range(2):
        levels.append({v: sorted(levels[-1][u] for u in graph[v]) for v in graph})
    for vertex in graph:
        class_sizes = [
            list(signatures.values()).count(signatures[vertex]) for signatures in levels
        ]
        yield vertex, *class_sizes, (
            class_sizes.index(1) + 1 if 1 in class_sizes else None
        )


def tie_strength_distances(tables):
    contact_counts = Counter(
        frozenset((c.src, c.dst)) for c in tables.personal_contacts()
    )
    costs = defaultdict(dict)
    for (a, b), n_contacts in contact_counts.items():
        costs[a][b] = costs[b][a] = math.ceil(6 / n_contacts)
    for source in costs:
        frontier, candidates = {(source, 0)}, defaultdict(list)
        for hops in range(1, 7):
            frontier = {
                (u, path_cost + cost)
                for v, path_cost in frontier
                for u, cost in costs[v].items()
            }
            for vertex, path_cost in frontier:
                candidates[vertex].append((path_cost, hops))
        yield from (
            (source, v, *min(candidates[v]))
            for v in candidates
            if v != source and min(candidates[v])[0] <= 6
        )


def distance_history_table(tables):
    edges = {
        tuple(sorted(edge)) for edge in tables.edges("friendships") if None not in edge
    }
    snapshots = {None: all_pairs_distances(edges, 2)}
    for change in sorted(
        tables.friendship_changes, key=lambda c: (c.changed_at, c.change_id)
    ):
        if None not in (change.src, change.dst) and change.change_type in (
            "add",
            "remove",
        ):
            edge = {tuple(sorted((change.src, change.dst)))}
            edges = edges | edge if change.change_type == "add" else edges - edge
            snapshots[change.changed_at] = all_pairs_distances(edges, 2)
    for pair in {
        (a, b) for snapshot in snapshots.values() for a, b in snapshot if a < b
    }:
        runs = [
            (hops, next(times))
            for hops, times in groupby(snapshots, lambda t: snapshots[t].get(pair))
        ]
        end_times = [start for _, start in runs[1:]] + [None]
        periods = [
            (hops, start, end) for (hops, start), end in zip(runs, end_times) if hops
        ]
        yield from (
            (*pair, version, *period) for version, period in enumerate(periods, 1)
        )
