"""Link analysis: PageRank contributors, HITS, click depth and bow-tie structure."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from edgeloom.functions.ranks import rank_sort_order
from edgeloom.graph import Graph, symmetrize_edges, reverse_edges
from edgeloom.operators.degrees import find_max_in_degree_vertex
from edgeloom.operators.pagerank import (
    ITERATIONS,
    RankingSpec,
    PageRankRunner,
    pagerank,
)
from edgeloom.operators.paths import breadth_first_tree
from edgeloom.operators.propagation import propagate_until_converged
from edgeloom.plans.adjacency import Adjacency, own_state_value, sent
from edgeloom.plans.blocks import Block, Blocks, BlockMessage, partition_into_blocks
from edgeloom.plans.ordering import top_k_per_group
from edgeloom.plans.storage import materialize, tidy

# Scores grow by at most the squared edge count per iteration, so three are far from overflowing.
ITERATIONS_PER_RESCALE = 3


@tidy
def rank_contributors(
    graph: Graph, k: int = 3, iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``(id, position, src, contribution)`` for a vertex's top ``k`` rank contributors."""
    with PageRankRunner(graph) as runner:
        ranks = runner.ranks({"pagerank": RankingSpec()}, iterations)
        contributions = (
            runner.adjacency.scatter()(ranks)
            .filter("dst IS NOT NULL")
            .groupBy(col("id").alias("src"), "dst")
            .agg(expr("max(pagerank) * count(1) / max(out_degree) AS contribution"))
        )
        top_contributors = top_k_per_group(
            contributions, ["dst"], rank_sort_order("contribution", "src"), k
        )
        return materialize(
            top_contributors.selectExpr("dst AS id", "position", "src", "contribution")
        ).frame


@tidy
def hubs_and_authorities(graph: Graph, iterations: int = ITERATIONS) -> DataFrame:
    """Return HITS scores ``(id, hub, authority)``, each summing to 1, or all 0 without edges.

    Good hubs link to good authorities, and good authorities are linked from good hubs (Kleinberg,
    "Authoritative sources in a hyperlinked environment", 1999).
    """
    if iterations < 1:
        raise ValueError(f"iterations must be positive, got {iterations}")
    if blocks := partition_into_blocks(graph):
        with blocks:
            return _compute_hits_in_blocks(blocks, iterations)

    def sum_messages(score_column: str) -> Column:
        return coalesce(F.sum(sent(score_column)), lit(0.0))

    pairs = materialize(graph.pairs)
    scores = graph.ids.withColumn("hub", lit(1.0))
    previous = None
    sums = {"hub": F.sum("hub"), "authority": F.sum("authority")}
    with Adjacency(pairs.frame) as outgoing, Adjacency(
        reverse_edges(pairs.frame)
    ) as incoming:
        pairs.release()
        update_authorities = outgoing.superstep(
            [sum_messages("hub").alias("authority")]
        )
        update_hubs = incoming.superstep(
            [
                sum_messages("authority").alias("hub"),
                own_state_value("authority").alias("authority"),
            ]
        )
        for iteration in range(0, iterations, ITERATIONS_PER_RESCALE):
            steps = min(ITERATIONS_PER_RESCALE, iterations - iteration)
            state = outgoing.repeat(
                scores, lambda df: update_hubs(update_authorities(df)), steps, **sums
            )
            if previous:
                previous.release()
            previous = state
            scores = state.frame.select(
                "id",
                *(
                    (col(name) / (state.metrics[name] or 1.0)).alias(name)
                    for name in sums
                ),
            )
    return scores


def _compute_hits_in_blocks(blocks: Blocks, iterations: int) -> DataFrame:
    """Compute HITS scores on a block-partitioned graph.

    Hub scores are sent along the edges and authority scores in reverse, so a single copy of the
    edges serves both directions.
    """

    def compute_hub_scores(step: int, block: Block) -> np.ndarray:
        if not step:
            return np.ones(block.size)
        return np.bincount(block.sources, block.offered("credits"), block.size).astype(
            float
        )

    def run_half_step(step: int, block: Block) -> list[BlockMessage]:
        if step % 2 == 0:
            hub = compute_hub_scores(step, block)
            return block.push_sums("praise", hub) + block.tell_all(
                "total", hub.sum(keepdims=True)
            )
        authority = block.pushed_sums("praise") / (block.read("total").sum() or 1)
        state_messages = (
            block.keep(authority=authority) if step == 2 * iterations - 1 else []
        )
        return block.offer("credits", authority) + state_messages

    sums = {"hub": F.sum("hub"), "authority": F.sum("authority")}
    state = blocks.loop(
        run_half_step,
        lambda step, block: {
            "hub": compute_hub_scores(step, block),
            "authority": block.read("authority"),
        },
        f"id {blocks.id_type}, hub double, authority double",
        limit=2 * iterations,
        **sums,
    )
    normalized_scores = (
        (col(name) / (state.metrics[name] or 1.0)).alias(name) for name in sums
    )
    return state.frame.select("id", *normalized_scores)


@tidy
def click_depth(graph: Graph) -> DataFrame:
    """Return ``(id, depth, via)``: the BFS tree rooted at the vertex with the highest in-degree."""
    graph = Graph(graph.ids, materialize(graph.pairs).frame)
    return breadth_first_tree(graph, find_max_in_degree_vertex(graph))


def bow_tie_regions(graph: Graph) -> DataFrame:
    """Return ``(id, region)`` relative to the vertex with the highest in-degree (Broder et al.,
    "Graph structure in the Web", 2000).

    ``core`` vertices both reach that vertex and are reachable from it, ``in`` vertices only reach
    it, and ``out`` vertices are only reachable from it. ``fringe`` vertices are connected to it
    only if direction is ignored, and ``island`` vertices are disconnected from it.
    """
    is_centre = when(col("id") == lit(find_max_in_degree_vertex(graph)), True)
    messages = {
        "reached": expr("IF(forward, reached, NULL)"),
        "reaches": expr("IF(forward, NULL, reaches)"),
        "joined": col("joined"),
    }
    initial_state = graph.ids.withColumns(dict.fromkeys(messages, is_centre))
    with Adjacency(symmetrize_edges(graph.pairs, "forward")) as adjacency:
        _, state = propagate_until_converged(adjacency, initial_state, messages)
    return state.frame.selectExpr(
        "id",
        """CASE WHEN reached AND reaches THEN 'core'
                WHEN reaches THEN 'in'
                WHEN reached THEN 'out'
                WHEN joined THEN 'fringe'
                ELSE 'island' END AS region""",
    )


@tidy
def bow_tie_rank_shares(graph: Graph, iterations: int = ITERATIONS) -> DataFrame:
    """Return ``(region, vertices, rank_share)`` per non-empty region of :func:`bow_tie_regions`."""
    graph = Graph(graph.ids, materialize(graph.pairs).frame)
    ranks = pagerank(graph, iterations)
    regions = (
        bow_tie_regions(graph)
        .join(ranks, "id")
        .groupBy("region")
        .agg(count("*").alias("vertices"), F.sum("pagerank").alias("rank"))
    )
    # There are at most five regions, so collecting them into one row is safe.
    regions_with_total = regions.selectExpr(
        "collect_list(struct(*)) AS regions", "sum(rank) AS total"
    )
    return regions_with_total.selectExpr("inline(regions)", "total").selectExpr(
        "region", "vertices", "rank / total AS rank_share"
    )
