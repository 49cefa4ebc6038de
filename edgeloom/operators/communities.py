"""K-core decomposition and community detection, ignoring edge direction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, least

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.plans.adjacency import Adjacency, last
from edgeloom.plans.blocks import Block, argmax_per_vertex, partition_into_blocks
from edgeloom.plans.joins import lookup_join
from edgeloom.plans.ordering import with_row_numbers
from edgeloom.plans.sizing import is_small
from edgeloom.plans.storage import materialize, tidy


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``(id, core)``: the largest k such that the vertex is in a subgraph of min degree k.

    Starting from the degrees, every vertex repeatedly takes the h-index of its neighbours' values
    (Montresor, De Pellegrini and Miorandi, "Distributed k-core decomposition", 2013).
    """
    receiver = expr("coalesce(dst, id) AS id")
    vote_aggs = [expr("count(dst) AS votes"), expr("bool_or(dst IS NULL) AS own")]
    # E edges allow only about sqrt(2E) distinct values, which bounds the window size for a hub.
    support = F.sum("votes").over(Window.partitionBy("id").orderBy(desc("core")))
    h_index = "int(max(least(core, support)))"
    core_aggs = [
        expr(f"{h_index} AS core"),
        expr(f"{h_index} < max(IF(own, core, 0)) AS fell"),
    ]

    with Adjacency(symmetrize_edges(graph.undirected_pairs())) as adjacency:
        scatter = adjacency.scatter()

        def step(state: DataFrame) -> DataFrame:
            vote_counts = scatter(state).groupBy(receiver, "core").agg(*vote_aggs)
            return (
                vote_counts.withColumn("support", support).groupBy("id").agg(*core_aggs)
            )

        initial_state = adjacency.lists.groupBy("id").agg(
            F.max("out_degree").alias("core")
        )
        _, state = last(adjacency.settle(initial_state, step, col("fell")))
    return graph.ids.join(state.frame, "id", "left").selectExpr(
        "id", "coalesce(core, 0) AS core"
    )


def label_communities(graph: Graph, iterations: int = 5) -> DataFrame:
    """Return ``(id, community, members)`` by synchronous label propagation, seeded with the ids.

    Each vertex takes the most frequent label among its own and its neighbours', breaking ties by
    the smallest. Votes are pre-aggregated per label, so no task holds all of a hub's labels.
    """
    use_blocks = iterations > 0 and not is_small(graph.edges)
    labels = _propagate_labels_in_blocks(graph, iterations) if use_blocks else None
    if labels is None:
        labels = _propagate_labels_on_adjacency(graph, iterations)
    community_sizes = labels.groupBy("community").agg(count("*").alias("members"))
    return lookup_join(labels, community_sizes, "community")


@tidy
def _propagate_labels_in_blocks(graph: Graph, iterations: int) -> DataFrame | None:
    """Return ``(id, community)``, or None if the graph is unsuitable for block partitioning.

    Labels are propagated as positions in the sorted list of ids.
    """
    # Keep one of each pair's original directions, so a high in-degree vertex does not skew a block.
    pairs = (
        graph.pairs.groupBy(
            least("src", "dst").alias("a"), greatest("src", "dst").alias("b")
        )
        .agg(expr("bool_or(src < dst) AS forward"))
        .selectExpr("IF(forward, a, b) AS src", "IF(forward, b, a) AS dst")
    )
    indexed_graph = Graph(with_row_numbers(graph.ids, [], ["id"]), pairs)
    if not (
        blocks := partition_into_blocks(
            indexed_graph, simple=True, seed=col("position")
        )
    ):
        return None

    def select_labels(iteration: int, block: Block) -> np.ndarray:
        if not iteration:
            return block.read("seeds")
        vertices, labels, votes = block.count_votes(own_votes=1)
        return labels[argmax_per_vertex(vertices, votes)]

    with blocks:
        state = blocks.loop(
            lambda iteration, block: block.cast_votes(select_labels(iteration, block)),
            lambda iteration, block: {
                "place": block.read("seeds"),
                "label": select_labels(iteration, block),
            },
            f"id {blocks.id_type}, place bigint, label bigint",
            limit=iterations,
        ).frame
    label_lookup = state.selectExpr("place AS label", "id AS community")
    return materialize(
        lookup_join(state, label_lookup, "label").select("id", "community")
    ).frame


def _propagate_labels_on_adjacency(graph: Graph, iterations: int) -> DataFrame:
    receiver = expr("coalesce(dst, id) AS id")
    most_frequent_label = expr(
        "min(struct(-`count`, community)).community AS community"
    )
    with Adjacency(symmetrize_edges(graph.undirected_pairs())) as adjacency:
        scatter = adjacency.scatter()

        def step(state: DataFrame) -> DataFrame:
            return (
                scatter(state)
                .groupBy(receiver, "community")
                .count()
                .groupBy("id")
                .agg(most_frequent_label)
            )

        initial_state = graph.vertices.selectExpr("id", "id AS community")
        return adjacency.repeat(initial_state, step, iterations).frame
