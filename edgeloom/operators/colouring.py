"""Graph colouring in which no two neighbours share a colour (Jones and Plassmann, 1993).

Each vertex proposes the lowest colour that no neighbour has taken, and is assigned it unless a
neighbour with a higher random priority proposes it too. Colours are encoded as bitmasks, so a
vertex's incoming messages are combined into two integers before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.plans.adjacency import Adjacency, last
from edgeloom.plans.joins import join_vertex_attributes
from edgeloom.plans.storage import Materialized, materialize, tidy
from edgeloom.plans.unions import union_all

COLOURS_PER_PALETTE = 62


@tidy
def colour_vertices(graph: Graph) -> DataFrame:
    """Return ``(id, neighbours, colour)``, ignoring direction, duplicate edges and self-loops.

    Colours start at 0, and every vertex has a neighbour of each colour below its own. Vertices
    whose neighbours exhaust a palette are retried with the next one, on their induced subgraph.
    """
    src_has_priority = expr(
        "struct(xxhash64(src), src AS id) < struct(xxhash64(dst), dst AS id)"
    )
    edges = materialize(
        symmetrize_edges(graph.undirected_pairs()).withColumn(
            "outranks", src_has_priority
        )
    ).frame
    degrees = edges.groupBy(col("src").alias("id")).count()
    uncoloured_ids, coloured_dfs = graph.ids, []
    while True:
        state = _assign_palette_colours(uncoloured_ids, edges)
        colour_sql = (
            f"{len(coloured_dfs) * COLOURS_PER_PALETTE} + bit_count(bit - 1) AS colour"
        )
        coloured_dfs.append(state.frame.filter("settled").selectExpr("id", colour_sql))
        if not state.metrics["unserved"]:
            break
        uncoloured_ids = state.frame.filter("NOT settled").select("id")
        edges = materialize(
            join_vertex_attributes(edges, uncoloured_ids, "src", "dst", how="left_semi")
        ).frame
    with_degrees = union_all(coloured_dfs).join(degrees, "id", "left")
    return with_degrees.selectExpr("id", "coalesce(count, 0) AS neighbours", "colour")


def _assign_palette_colours(ids: DataFrame, edges: DataFrame) -> Materialized:
    """Return ``(id, settled, bit)``: whether each vertex got a colour of this palette, and which."""
    proposed_bit = "max(IF(dst IS NULL, bit, 0))"
    was_settled = "bool_or(dst IS NULL AND settled)"
    taken_mask = "bit_or(CASE WHEN dst IS NULL THEN taken WHEN settled THEN bit END)"
    conflict_mask = "bit_or(IF(outranks, bit, 0))"
    is_settled = (
        f"({was_settled} OR {proposed_bit} & ({taken_mask} | {conflict_mask}) = 0)"
    )
    free_mask = f"(~{taken_mask} & {2**COLOURS_PER_PALETTE - 1})"
    next_state_sql = {
        "settled": f"{is_settled} AND {proposed_bit} > 0",
        "bit": f"IF({is_settled}, {proposed_bit}, {free_mask} & -{free_mask})",
        "taken": taken_mask,
        # A vertex stays active for one more superstep after settling, to notify its neighbours.
        "speaks": f"NOT {was_settled} AND {proposed_bit} > 0",
    }
    initial_state = ids.selectExpr(
        "id", "false AS settled", "1L AS bit", "0L AS taken", "true AS speaks"
    )
    is_active = col("speaks")
    aggregates = [expr(sql).alias(name) for name, sql in next_state_sql.items()]
    with Adjacency(edges) as adjacency:
        step = adjacency.superstep(aggregates, is_active)
        checkpoints = adjacency.settle(
            initial_state, step, is_active, unserved=expr("count_if(NOT settled)")
        )
        return last(checkpoints).state
