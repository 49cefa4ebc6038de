"""Random walks along the edges of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from edgeloom.graph import Graph
from edgeloom.plans.joins import join_vertex_attributes, lookup_join
from edgeloom.plans.ordering import with_row_numbers
from edgeloom.plans.storage import materialize, tidy

STEPS_PER_CHECKPOINT = 10
MOVES_PER_PAGE = 32


@tidy
def random_walks(
    graph: Graph, walks: int = 2, steps: int = 10, seed: int = 0
) -> DataFrame:
    """Generate ``walks`` random walks from every vertex as ``(start_id, walk, step, id)`` rows.

    Step 0 is the start vertex. Each step follows a uniformly sampled out-edge, and a walk ends
    early only at a vertex without out-edges. Sampling hashes the seed, the walk and the step, so
    results are deterministic across retries and reruns. Edges are numbered per source and split
    into small pages, so each step is a single lookup regardless of out-degree.
    """
    if walks < 1 or steps < 0:
        raise ValueError(
            f"walks must be positive and steps not negative, got {walks} and {steps}"
        )
    edges = materialize(graph.pairs).frame
    out_degrees = materialize(
        edges.groupBy(col("src").alias("id")).agg(count("*").alias("degree")),
        largest=F.max("degree"),
    )
    numbered_edges = with_row_numbers(
        join_vertex_attributes(edges, out_degrees.frame, "dst", how="left"),
        ["src"],
        ["dst"],
        largest_group=out_degrees.metrics["largest"],
    )
    adjacency_pages = materialize(
        numbered_edges.groupBy(
            "src", expr(f"(position - 1) div {MOVES_PER_PAGE} AS page")
        ).agg(
            expr(
                "sort_array(collect_list(struct(dst AS id, dst_degree AS degree))) AS moves"
            )
        )
    ).frame

    def build_walker_exprs(vertex: str, degree: str, path: str) -> list[str]:
        """Return the select expressions for a walker at ``vertex``, including its next edge."""
        edge_index = f"pmod(xxhash64({seed}L, start_id, walk, size({path})), {degree})"
        return [
            "start_id",
            "walk",
            f"{path} AS path",
            f"{vertex} AS src",
            f"{edge_index} div {MOVES_PER_PAGE} AS page",
            f"int(pmod({edge_index}, {MOVES_PER_PAGE})) AS slot",
        ]

    walkers = (
        graph.ids.join(out_degrees.frame, "id", "left")
        .selectExpr(
            "id AS start_id", f"explode(sequence(1, {walks})) AS walk", "degree"
        )
        .selectExpr(*build_walker_exprs("start_id", "degree", "array(start_id)"))
    )
    # A finished walk matches no page; use its start vertex as the join key to avoid skew.
    next_step_exprs = build_walker_exprs(
        "coalesce(moves[slot].id, start_id)",
        "moves[slot].degree",
        "IF(moves IS NULL, path, array_append(path, moves[slot].id))",
    )
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            walkers = materialize(walkers).frame
        walkers = lookup_join(
            walkers, adjacency_pages, ["src", "page"], "left"
        ).selectExpr(*next_step_exprs)
    return walkers.selectExpr("start_id", "walk", "posexplode(path) AS (step, id)")
