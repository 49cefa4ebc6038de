"""Low-dimensional vertex embeddings that place adjacent vertices close together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.plans.adjacency import Adjacency, last
from edgeloom.plans.storage import tidy

# Each edge sends one value per dimension, so process dimensions in batches to limit shuffle size.
AXES_PER_PASS = 8


@tidy
def embed_vertices(
    graph: Graph, dimensions: int = 32, iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``(id, embedding)`` with an L2-normalized vector for every vertex with a neighbor.

    Random vectors are multiplied ``iterations`` times by the degree-normalized adjacency matrix
    with self-loops. This is power iteration towards its leading eigenvectors, stopped early to
    preserve local structure (Chen et al., "Fast and accurate network embeddings via very sparse
    random projection", 2019). The model is the vertex table itself, so it scales with the cluster.
    """
    if dimensions < 1 or iterations < 1:
        raise ValueError(
            f"dimensions and iterations must be positive: {dimensions}, {iterations}"
        )
    dim_cols = [f"axis_{index}" for index in range(dimensions)]
    init_exprs = [
        f"xxhash64(id, {seed}L, {index}) / pow(2, 63) AS {col}"
        for index, col in enumerate(dim_cols)
    ]
    # Normalizing by source degree only matches symmetric normalization up to vector magnitude.
    agg_exprs = [expr(f"sum({col} / (out_degree + 1)) AS {col}") for col in dim_cols]
    edges = symmetrize_edges(graph.undirected_pairs())
    with Adjacency(edges, message_bytes=16 * AXES_PER_PASS) as adjacency:
        vectors = ids = adjacency.save(adjacency.lists.select("id").distinct()).frame
        for offset in range(0, dimensions, AXES_PER_PASS):
            batch = slice(offset, offset + AXES_PER_PASS)
            initial_df, step = ids.selectExpr(
                "id", *init_exprs[batch]
            ), adjacency.superstep(agg_exprs[batch])
            _, propagated = last(
                adjacency.iterate(initial_df, step, limit=iterations, stride=1)
            )
            vectors = vectors.join(propagated.frame.hint("merge"), "id")
        state = adjacency.save(vectors)
    norm_sql = "sqrt(" + " + ".join(f"{col} * {col}" for col in dim_cols) + ")"
    normalized_sql = ", ".join(f"{col} / length" for col in dim_cols)
    return state.frame.selectExpr("*", f"{norm_sql} AS length").selectExpr(
        "id", f"array({normalized_sql}) AS embedding"
    )
