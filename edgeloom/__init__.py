"""Graph analytics on Spark DataFrames.

The top-level API covers loading, message passing, shortest paths and ranking. More algorithms are
in :mod:`edgeloom.operators`, :mod:`edgeloom.learning` and :mod:`edgeloom.streaming`.
"""

from edgeloom.graph import Graph, build_graph, fill_missing_vertices, triplets
from edgeloom.operators.messages import aggregate_messages, pregel
from edgeloom.operators.pagerank import damping_sweep, pagerank, top_ranked
from edgeloom.operators.paths import (
    drop_unusable_edges,
    shortest_path_costs,
    shortest_paths,
)
from edgeloom.operators.propagation import max_value, propagate_max
from edgeloom.operators.rank_statistics import rank_distribution_stats
from edgeloom.operators.rank_tuning import ranking_stability
from edgeloom.operators.reports import cost_report, path_report
from edgeloom.sources.graph_text import read_edges, read_vertices
from edgeloom.sources.rank_files import (
    read_rank_distributions,
    write_rank_distributions,
)

__all__ = [
    "Graph",
    "aggregate_messages",
    "build_graph",
    "cost_report",
    "damping_sweep",
    "drop_unusable_edges",
    "fill_missing_vertices",
    "max_value",
    "pagerank",
    "path_report",
    "pregel",
    "propagate_max",
    "rank_distribution_stats",
    "ranking_stability",
    "read_edges",
    "read_rank_distributions",
    "read_vertices",
    "shortest_path_costs",
    "shortest_paths",
    "top_ranked",
    "triplets",
    "write_rank_distributions",
]
