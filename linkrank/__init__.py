"""Link analysis of large directed graphs on Apache Spark.

This module exports the core operators. See ``linkrank.operators`` for the full set,
``linkrank.jobs`` for jobs that read and write storage paths, and ``linkrank.queries`` for queries
over a data directory.
"""

from linkrank.operators.graph import (
    adjacency_to_edges,
    edges_to_adjacency,
    route_dangling_to_sink,
    source_vertices,
)
from linkrank.operators.pagerank import (
    dangling_mass_trace,
    pagerank,
    pagerank_adjacency,
    pagerank_converged,
    pagerank_undamped,
)
from linkrank.operators.propagation import (
    attach_incoming,
    damped_update,
    dangling_mass,
    dangling_vertices,
    edge_contributions,
    incoming_rank,
    pagerank_step,
    restore_sources,
    spread_dangling_mass,
    total_rank,
    uniform_ranks,
)
from linkrank.operators.rank_reports import lookup_rank, ranks_up_to
from linkrank.operators.triangles import triangle_count, triangle_count_broadcast
from linkrank.sources.adjacency import read_adjacency, write_adjacency
from linkrank.sources.chains import chain_adjacency, chain_edges
from linkrank.sources.rank_tuples import read_rank_tuples, write_rank_tuples
from linkrank.sources.text import MalformedInputError

__all__ = [
    "MalformedInputError",
    "adjacency_to_edges",
    "attach_incoming",
    "chain_adjacency",
    "chain_edges",
    "damped_update",
    "dangling_mass",
    "dangling_mass_trace",
    "dangling_vertices",
    "edge_contributions",
    "edges_to_adjacency",
    "incoming_rank",
    "lookup_rank",
    "pagerank",
    "pagerank_adjacency",
    "pagerank_converged",
    "pagerank_step",
    "pagerank_undamped",
    "ranks_up_to",
    "read_adjacency",
    "read_rank_tuples",
    "restore_sources",
    "route_dangling_to_sink",
    "source_vertices",
    "spread_dangling_mass",
    "total_rank",
    "triangle_count",
    "triangle_count_broadcast",
    "uniform_ranks",
    "write_adjacency",
    "write_rank_tuples",
]
