"""Weighted shortest paths from multiple origins.

``landmarks`` is a DataFrame with an ``id`` column; ids that are not vertices are ignored. Origins
in the same block share supersteps, with one column each, so the state has one row per vertex.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, greatest, lit, struct, when

from edgeloom.functions.rows import explode_records
from edgeloom.graph import Graph, reverse_edges
from edgeloom.operators.paths import validate_edge_weights, zero_cost
from edgeloom.operators.propagation import age_column_name, propagate_until_converged
from edgeloom.plans.adjacency import Adjacency
from edgeloom.plans.joins import join_vertex_attributes
from edgeloom.plans.storage import materialize, tidy
from edgeloom.plans.unions import union_all

ORIGINS_PER_BLOCK = 12
MESSAGE_BYTES = 24 * ORIGINS_PER_BLOCK


def iter_origin_blocks(graph: Graph, landmarks: DataFrame) -> Iterator[list[Column]]:
    """Yield the landmarks that are vertices, as blocks of up to ``ORIGINS_PER_BLOCK`` literals.

    If there are none, yield a single block containing a null, which matches no vertex.
    """
    id_type = graph.vertices.schema["id"].dataType
    valid_landmarks = graph.ids.join(
        landmarks.select("id").distinct(), "id", "left_semi"
    )
    remaining = origins = materialize(valid_landmarks).frame
    while True:
        page = [
            row["id"] for row in remaining.orderBy("id").take(ORIGINS_PER_BLOCK + 1)
        ]
        yield [
            lit(origin).cast(id_type) for origin in page[:ORIGINS_PER_BLOCK] or [None]
        ]
        if len(page) <= ORIGINS_PER_BLOCK:
            return
        remaining = origins.filter(col("id") >= page[-1])


def origins_to_df(graph: Graph, origins: Sequence[Column]) -> DataFrame:
    """Convert one block from :func:`iter_origin_blocks` to a DataFrame with an ``id`` column."""
    single_row = graph.vertices.sparkSession.range(0, 1, 1, 1)
    return single_row.select(explode(array(*origins)).alias("id")).filter(
        "id IS NOT NULL"
    )


@tidy
def landmark_costs(
    graph: Graph, landmarks: DataFrame, weight: str = "weight"
) -> DataFrame:
    """Return ``(landmark, id, cost, hops)`` for each vertex reachable from each landmark.

    ``hops`` is the minimum edge count among the minimum-cost paths.
    """
    block_results = []
    with Adjacency(
        validate_edge_weights(graph, weight), message_bytes=MESSAGE_BYTES
    ) as adjacency:
        for origins in iter_origin_blocks(graph, landmarks):
            rows_by_origin = explode_records(
                {
                    "landmark": origin,
                    "id": col("id"),
                    "cost": col(f"cost_{i}"),
                    "hops": col(f"hops_{i}"),
                }
                for i, origin in enumerate(origins)
            )
            block_results.append(
                _compute_distances(graph, adjacency, origins, weight).select(
                    rows_by_origin
                )
            )
    return union_all(block_results).filter("cost IS NOT NULL")


def nearest_landmark(
    graph: Graph, landmarks: DataFrame, weight: str = "weight"
) -> DataFrame:
    """Return ``(id, landmark, cost)`` for every vertex, breaking ties by the smallest landmark id.

    A single search handles any number of landmarks.
    """
    initial_nearest = struct(
        zero_cost(graph, weight).alias("cost"), col("id").alias("landmark")
    )
    origins = landmarks.select("id").distinct().withColumn("nearest", initial_nearest)
    message = expr(
        "struct(nearest.cost + weight AS cost, nearest.landmark AS landmark)"
    )
    with Adjacency(validate_edge_weights(graph, weight)) as adjacency:
        _, state = propagate_until_converged(
            adjacency, graph.ids.join(origins, "id", "left"), {"nearest": message}
        )
    return state.frame.select("id", "nearest.landmark", "nearest.cost")


@tidy
def landmark_betweenness(
    graph: Graph, landmarks: DataFrame, weight: str = "weight"
) -> DataFrame:
    """Return ``(id, betweenness)``, the betweenness centrality with the landmarks as sources.

    Shortest paths minimize total weight, then edge count. The fraction of them that pass through
    each vertex is summed over all landmarks and targets without enumerating any paths (Brandes,
    "A faster algorithm for betweenness centrality", 2001).
    """
    partial_scores = [graph.ids.withColumn("betweenness", lit(0.0))]
    with Adjacency(
        validate_edge_weights(graph, weight), message_bytes=MESSAGE_BYTES
    ) as adjacency:
        for origins in iter_origin_blocks(graph, landmarks):
            distances = _compute_distances(graph, adjacency, origins, weight)
            partial_scores.append(
                _accumulate_dependencies(adjacency.edges, distances, origins)
            )
    total = F.sum("betweenness").alias("betweenness")
    return union_all(partial_scores).groupBy("id").agg(total)


def _compute_distances(
    graph: Graph, adjacency: Adjacency, origins: Sequence[Column], weight: str
) -> DataFrame:
    """Return ``id`` with the ``cost_N`` and ``hops_N`` from the N-th origin."""
    zero = zero_cost(graph, weight)
    cost_columns = [f"cost_{i}" for i in range(len(origins))]
    initial_state = origins_to_df(graph, origins).withColumns(
        {
            name: when(col("id") == origin, zero)
            for name, origin in zip(cost_columns, origins)
        }
    )
    steps, state = propagate_until_converged(
        adjacency,
        initial_state,
        {name: expr(f"{name} + weight") for name in cost_columns},
    )
    # The superstep in which a cost last decreased is the minimum hop count of a minimum-cost path.
    hop_exprs = [
        f"{steps} - {age_column_name(name)} AS hops_{i}"
        for i, name in enumerate(cost_columns)
    ]
    return state.frame.selectExpr("id", *cost_columns, *hop_exprs)


def _accumulate_dependencies(
    edges: DataFrame, distances: DataFrame, origins: Sequence[Column]
) -> DataFrame:
    """Return ``(id, betweenness)`` for one block of origins."""
    origin_indices = range(len(origins))
    max_hops = F.max(greatest(lit(0), *(f"hops_{i}" for i in origin_indices)))
    stored_distances = materialize(distances, depth=max_hops)
    depth = stored_distances.metrics["depth"] or 0
    path_edges = materialize(
        _shortest_path_edges(edges, stored_distances.frame, origin_indices)
    )

    # Forward pass: count the shortest paths from each origin.
    initial_counts = [(col("id") == origin).cast("double") for origin in origins]
    path_counts = _sum_by_level(
        path_edges.frame, stored_distances.frame, initial_counts, range(depth)
    )
    # Backward pass: sum (paths from this vertex to t) / (paths to t) over all targets t.
    inverse_counts = [expr(f"try_divide(1D, total_{i})") for i in origin_indices]
    backward_sums = _sum_by_level(
        reverse_edges(path_edges.frame),
        path_counts,
        inverse_counts,
        range(depth - 1, 0, -1),
    )
    path_edges.release()
    stored_distances.release()

    def compute_dependency(i: int) -> Column:
        path_count = col(f"paths.total_{i}")
        backward_sum = col(f"onward.total_{i}")
        is_reachable_non_origin = (path_count > 0) & (col("id") != origins[i])
        return when(
            is_reachable_non_origin, path_count * (backward_sum - 1 / path_count)
        ).otherwise(0.0)

    joined = path_counts.alias("paths").join(backward_sums.alias("onward"), "id")
    return joined.select(
        "id", sum(map(compute_dependency, origin_indices)).alias("betweenness")
    )


def _shortest_path_edges(
    edges: DataFrame, distances: DataFrame, origin_indices: range
) -> DataFrame:
    """Return ``(src, dst, levels)`` for the edges that lie on a shortest path.

    For each origin, ``levels`` holds the hop count to ``src``, or null if the edge is not on a
    shortest path from that origin.
    """
    levels_sql = ", ".join(
        f"""IF(src_cost_{i} + weight = dst_cost_{i}
               AND src_hops_{i} + 1 = dst_hops_{i}, src_hops_{i}, NULL)"""
        for i in origin_indices
    )
    min_weight_edges = edges.groupBy("src", "dst").agg(F.min("weight").alias("weight"))
    return (
        join_vertex_attributes(min_weight_edges, distances, "src", "dst")
        .selectExpr("src", "dst", f"array({levels_sql}) AS levels")
        .filter("array_max(levels) IS NOT NULL")
    )


def _sum_by_level(
    edges: DataFrame,
    vertices: DataFrame,
    initial_values: Sequence[Column],
    levels: range,
) -> DataFrame:
    """Accumulate ``total_N`` per ``id``, level by level, starting from the N-th initial value.
    Each edge adds its source's total to its target when the edge's N-th level is processed.
    """
    total_columns = [f"total_{i}" for i in range(len(initial_values))]
    initial_state = vertices.select("id", lit(levels.start), *initial_values).toDF(
        "id", "level", *total_columns
    )
    sums = (
        expr(f"sum(IF(dst IS NULL OR levels[{i}] = level, {name}, NULL)) AS {name}")
        for i, name in enumerate(total_columns)
    )
    with Adjacency(edges) as adjacency:
        step = adjacency.superstep(
            [(F.max("level") + levels.step).alias("level"), *sums]
        )
        return adjacency.repeat(initial_state, step, len(levels)).frame
