"""Graph metrics based on mergeable sketches, for cases where exact computation is too expensive."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    xxhash64,
)

from edgeloom.functions.rows import create_summary_df
from edgeloom.graph import Graph
from edgeloom.operators import block_balls
from edgeloom.plans.adjacency import Adjacency, IterationState, last, own_state_value
from edgeloom.plans.unions import union_all
from edgeloom.plans.storage import tidy

# HyperLogLog with 2^precision registers has a standard error of 1.04 / sqrt(2^precision).
LINKER_PRECISION = 13
REACH_PRECISION = 9


def approx_distinct_linkers(
    edges: DataFrame, precision: int = LINKER_PRECISION
) -> DataFrame:
    """Count the edges (exactly) and distinct sources (approximately) of each target.

    Returns ``(dst, link_count, linkers)``.
    """
    # Hash the sources first because the sketch ignores empty strings.
    approx_source_count = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("src"), precision)
    )
    return (
        edges.filter("src IS NOT NULL AND dst IS NOT NULL")
        .groupBy("dst")
        .agg(
            count("*").alias("link_count"),
            least(approx_source_count, count("*")).alias("linkers"),
        )
    )


def heavy_vertices(edges: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return ``(side, id, link_count)`` for the heavy hitters in ``src`` and ``dst``.

    A heavy hitter accounts for at least ``min_share`` of a column's non-null values. A
    frequent-items sketch yields at most 2 / ``min_share`` candidates per side, with no false
    negatives, and a second scan counts them exactly. Neither scan shuffles the edges.
    """
    side_dfs = []
    for side in ("src", "dst"):
        ids = edges.select(col(side).alias("id")).filter("id IS NOT NULL")
        candidates = ids.freqItems(["id"], min_share / 2).selectExpr(
            "explode(id_freqItems) AS proposed"
        )
        matched = ids.join(broadcast(candidates), expr("id = proposed"), "left")
        side_dfs.append(
            matched.select(lit(side).alias("side"), col("proposed").alias("id"))
        )
    total = F.sum("link_count").over(Window.partitionBy("side"))
    return (
        union_all(side_dfs)
        .groupBy("side", "id")
        .agg(count("*").alias("link_count"))
        .withColumn("total", total)
        .filter(isnotnull("id") & (col("link_count") >= min_share * col("total")))
        .drop("total")
    )


def approx_closeness(graph: Graph, precision: int = REACH_PRECISION) -> DataFrame:
    """Estimate the harmonic centrality of each vertex and return ``(id, reached_by, closeness)``.

    ``reached_by`` counts the other vertices that can reach the vertex, and ``closeness`` is the sum
    of 1 / distance over them (Boldi and Vigna, "In-core computation of geometric centralities with
    HyperBall", 2013).
    """
    if blocks := block_balls.init_sketch_blocks(graph, precision):
        with blocks:
            estimates = block_balls.closeness(blocks, precision)
    else:
        estimates = last(
            _run_hyperball(graph, precision, stride=3, limit=None)
        ).state.frame
    return estimates.selectExpr("id", "size - 1 AS reached_by", "closeness")


@tidy
def approx_hop_distribution(
    graph: Graph, max_hops: int = 10, precision: int = REACH_PRECISION
) -> DataFrame:
    """Return ``(hops, pairs)``, the estimated number of ordered vertex pairs within each distance.

    Every vertex counts as reaching itself (Boldi, Rosa and Vigna, "HyperANF", 2011).
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be at least 1, got {max_hops}")
    if blocks := block_balls.init_sketch_blocks(graph, precision):
        with blocks:
            pair_counts = block_balls.count_pairs_by_hops(blocks, precision, max_hops)
    else:
        iterations = _run_hyperball(graph, precision, stride=1, limit=max_hops)
        pair_counts = [int(state.metrics["pairs"] or 0) for _, state in iterations]
    pair_counts += pair_counts[-1:] * (max_hops - len(pair_counts))
    rows = enumerate(accumulate(pair_counts, max), start=1)
    return create_summary_df(
        graph.vertices.sparkSession, rows, "hops int, pairs bigint"
    )


def _run_hyperball(
    graph: Graph, precision: int, stride: int, limit: int | None
) -> Iterator[IterationState]:
    """Run HyperBall and yield its iteration states.

    Each vertex's ``ball`` is a HyperLogLog sketch of the vertices that can reach it. Every
    superstep increases its radius by one hop.
    """
    initial_state = graph.ids.groupBy("id").agg(
        hll_sketch_agg(xxhash64("id"), precision).alias("ball")
    )
    initial_state = initial_state.selectExpr(
        "*",
        "1L AS estimate",
        "1L AS size",
        "0 AS radius",
        "0D AS closeness",
        "true AS grew",
    )
    merged_sketch = hll_union_agg("ball")
    estimate = hll_sketch_estimate(merged_sketch)
    size = greatest(estimate, own_state_value("size"))
    radius = own_state_value("radius") + 1
    aggregates = [
        merged_sketch.alias("ball"),
        estimate.alias("estimate"),
        size.alias("size"),
        radius.alias("radius"),
        (
            own_state_value("closeness") + (size - own_state_value("size")) / radius
        ).alias("closeness"),
        (estimate != own_state_value("estimate")).alias("grew"),
    ]
    changed = col("grew")
    pair_count = F.sum(col("size").cast("double"))
    with Adjacency(graph.distinct_pairs(), message_bytes=2**precision) as adjacency:
        step = adjacency.superstep(aggregates, changed)
        yield from adjacency.settle(
            initial_state, step, changed, stride=stride, limit=limit, pairs=pair_count
        )
