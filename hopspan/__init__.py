"""Compute k-hop neighborhoods of large undirected graphs with Spark DataFrames."""

from hopspan.file_job import run_neighborhood_job
from hopspan.operators.edges import (
    collect_neighbor_values,
    graph_vertices,
    undirected_edges,
)
from hopspan.operators.graph import Graph
from hopspan.operators.neighborhoods import (
    distance_maps,
    hop_distances,
    neighbor_lists,
    neighborhood_maps,
    neighborhoods,
    source_distances,
)
from hopspan.operators.stepwise import expand_hop, merge_distances, seed_distances
from hopspan.plans.staging import staging_scope
from hopspan.sources.edge_files import read_edge_list, write_edge_list
from hopspan.sources.neighborhood_files import (
    format_lines,
    read_neighborhoods,
    write_neighborhoods,
)

__all__ = [
    "Graph",
    "collect_neighbor_values",
    "distance_maps",
    "expand_hop",
    "format_lines",
    "graph_vertices",
    "hop_distances",
    "merge_distances",
    "neighbor_lists",
    "neighborhood_maps",
    "neighborhoods",
    "read_edge_list",
    "read_neighborhoods",
    "run_neighborhood_job",
    "seed_distances",
    "source_distances",
    "staging_scope",
    "undirected_edges",
    "write_edge_list",
    "write_neighborhoods",
]
