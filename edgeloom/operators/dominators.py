"""Dominators: the vertices that lie on every path from a source to another vertex."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from edgeloom.graph import Graph
from edgeloom.operators.paths import shortest_paths
from edgeloom.plans.adjacency import Adjacency, last
from edgeloom.plans.joins import join_vertex_attributes
from edgeloom.plans.storage import materialize, tidy

STOPS_PER_MASK = 63


@tidy
def single_points_of_failure(graph: Graph, source: Any) -> DataFrame:
    """Return ``(id, gateway, dependants)`` for every vertex reachable from ``source``.

    ``gateway`` is the immediate dominator of ``id``, and ``dependants`` is the number of vertices
    that ``id`` strictly dominates.

    A vertex's dominators lie on every path to it, so each vertex stores one bit per candidate on
    its shortest path. Each edge clears the candidates that are not on its source's path or that
    its source has already cleared, until convergence. The messages are these bitmasks, which are
    combined before the shuffle.
    """
    pairs = materialize(graph.distinct_pairs()).frame
    paths = shortest_paths(Graph(graph.ids, pairs.withColumn("weight", lit(0))), source)
    reachable = materialize(paths.filter("hops >= 0").drop("cost"), depth=F.max("hops"))
    offsets = range(0, (reachable.metrics["depth"] or 0) + 1, STOPS_PER_MASK)
    masks = {f"mask_{offset}": offset for offset in offsets}

    prefix_length_sql = "size(filter(zip_with(src_path, dst_path, (a, b) -> a = b), same -> same)) AS common"
    edges = join_vertex_attributes(pairs, reachable.frame, "src", "dst").selectExpr(
        "src", "dst", prefix_length_sql, "dst_hops AS depth"
    )
    initial_state = reachable.frame.selectExpr(
        "id", "true AS changed", *(f"-1L AS {mask}" for mask in masks)
    )
    # An edge never clears its target's own bit or the unused higher bits.
    messages = {
        mask: f"({mask} & {_low_bits_mask_sql('common', offset)}) | ~{_low_bits_mask_sql('depth', offset)}"
        for mask, offset in masks.items()
    }
    merged = {
        mask: f"bit_and(IF(dst IS NULL, {mask}, {message}))"
        for mask, message in messages.items()
    }
    changed_sql = " OR ".join(
        f"{merged[m]} <> max(IF(dst IS NULL, {m}, NULL))" for m in masks
    )
    aggregates = [
        expr(sql).alias(name)
        for name, sql in {"changed": changed_sql, **merged}.items()
    ]
    with Adjacency(edges) as adjacency:
        step = adjacency.superstep(aggregates, col("changed"))
        _, state = last(adjacency.settle(initial_state, step, col("changed")))

    bit_sql = f"getbit(array({', '.join(masks)})[n DIV {STOPS_PER_MASK}], n % {STOPS_PER_MASK})"
    dominators = reachable.frame.join(state.frame, "id").selectExpr(
        "id", f"filter(path, (stop, n) -> n < hops AND {bit_sql} = 1) AS stops"
    )
    dominated_counts = (
        dominators.select(explode("stops").alias("id")).groupBy("id").count()
    )
    return dominators.join(dominated_counts, "id", "left").selectExpr(
        "id", "try_element_at(stops, -1) AS gateway", "coalesce(count, 0) AS dependants"
    )


def _low_bits_mask_sql(count: str, offset: int) -> str:
    """Return SQL for the mask starting at path position ``offset``, set below ``count``."""
    return (
        f"(~shiftleft(-1L, least(greatest({count} - {offset}, 0), {STOPS_PER_MASK})))"
    )
