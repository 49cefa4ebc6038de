"""The metric backbone: edges with no cheaper alternative path, which preserve all shortest paths.

This requires the shortest-path cost between the endpoints of every edge. Costs to and from a few
hubs give each edge an upper bound (its best path through a hub) and, by the triangle inequality, a
lower bound (Goldberg and Harrelson, 2005). The bounds are equal for most edges. For the rest, a
bidirectional search finds the paths that avoid all hubs. Each direction only searches up to half
of the upper bound, so it visits far fewer vertices than one search over the full distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, expr, least, lit, when

from edgeloom.graph import Graph, symmetrize_edges, reverse_edges
from edgeloom.operators.landmarks import landmark_costs
from edgeloom.operators.paths import is_valid_weight
from edgeloom.operators.propagation import STEPS_PER_CHECKPOINT
from edgeloom.plans.adjacency import Adjacency, own_state_value, sent
from edgeloom.plans.joins import join_vertex_attributes, lookup_join, tiled_join
from edgeloom.plans.storage import materialize, tidy
from edgeloom.plans.unions import union_all

HUBS = 24
# A vertex is visited by searches from many sources, so each edge carries many messages.
MESSAGE_BYTES = 1024
# Bidirectional search joins two halves per edge, so a source with more unresolved edges than this
# runs a full forward search instead.
OPEN_EDGE_THRESHOLD = 16


@tidy
def route_backbone(edges: DataFrame, hubs: int = HUBS) -> DataFrame:
    """Return ``(src, dst, weight, cost, kept)`` per pair with a valid edge, excluding self-loops.

    ``weight`` is the pair's minimum edge weight and ``cost`` is its shortest-path cost. ``kept`` is
    true unless ``cost`` is strictly lower. The number of ``hubs`` only affects performance.
    """
    if hubs < 1:
        raise ValueError(f"there must be at least one hub, got {hubs}")
    valid_edges = edges.filter(is_valid_weight("weight") & (col("src") != col("dst")))
    pairs = materialize(
        valid_edges.groupBy("src", "dst").agg(F.min("weight").alias("weight"))
    ).frame

    def build_bound_sql(agg: str, left: str, op: str, right: str) -> str:
        return f"array_{agg}(zip_with({left}, {right}, (a, b) -> a {op} b))"

    lower_bounds = (
        build_bound_sql("max", "dst_from", "-", "src_from"),
        build_bound_sql("max", "src_to", "-", "dst_to"),
    )
    hub_ids, distances = _compute_hub_distances(pairs, hubs)
    bounds_df = materialize(
        join_vertex_attributes(pairs, distances, "src", "dst", how="left").selectExpr(
            *pairs.columns,
            f"least(weight, {build_bound_sql('min', 'src_to', '+', 'dst_from')}) AS at_most",
            f"greatest(0, {', '.join(lower_bounds)}) AS at_least",
        )
    ).frame
    unresolved_pairs = bounds_df.filter("at_least < at_most").select(
        "src", "dst", "at_most"
    )
    non_hub_edges = pairs.filter(~col("src").isin(hub_ids) & ~col("dst").isin(hub_ids))
    return (
        bounds_df.join(
            _find_alternative_paths(non_hub_edges, unresolved_pairs),
            ["src", "dst"],
            "left",
        )
        .withColumn("cost", least("at_most", "cost"))
        .selectExpr(*pairs.columns, "cost", "cost = weight AS kept")
    )


def _compute_hub_distances(pairs: DataFrame, num_hubs: int) -> tuple[list, DataFrame]:
    """Return the top hub ids by degree product, and each ``id``'s costs ``from`` and ``to`` them."""
    hub_score = expr(
        "double(1 + count_if(leaving)) * (1 + count_if(NOT leaving)) AS through"
    )
    scores_df = (
        symmetrize_edges(pairs, "leaving")
        .groupBy(col("src").alias("id"))
        .agg(hub_score)
    )
    hubs = materialize(
        scores_df.orderBy(desc("through"), "id").limit(num_hubs).select("id")
    ).frame
    hub_ids = [row["id"] for row in hubs.collect()]
    costs = union_all(
        landmark_costs(Graph(hubs, edges), hubs).withColumn("way", lit(direction))
        for direction, edges in (("from", pairs), ("to", reverse_edges(pairs)))
    )
    cost_arrays = (
        array(*(F.min(when(col("landmark") == hub, cost)) for hub in hub_ids or [None]))
        for cost in (
            expr(f"IF(way = '{direction}', cost, NULL)") for direction in ("from", "to")
        )
    )
    return (
        hub_ids,
        materialize(
            costs.groupBy("id").agg(*cost_arrays).toDF("id", "from", "to")
        ).frame,
    )


@tidy
def _find_alternative_paths(edges: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return path costs ``(src, dst, cost)`` for the ``wanted`` pairs, minimal if below ``at_most``.

    That bound is split into a forward radius (``ahead``) from the source and a backward radius
    (``behind``) from the target. A cheaper path either ends within the forward radius, or leaves it
    by an edge that ends within the backward radius.
    """
    search_modes = wanted.groupBy("src").agg(
        expr(f"count(1) <= {OPEN_EDGE_THRESHOLD} AS halved")
    )
    backward_radius = expr("IF(halved, at_most / 2, 0)").cast(
        wanted.schema["at_most"].dataType
    )
    split_bounds = materialize(
        lookup_join(wanted, search_modes, "src")
        .withColumn("behind", backward_radius)
        .selectExpr("src", "dst", "at_most", "at_most - behind AS ahead", "behind")
    ).frame
    bidirectional_pairs = split_bounds.filter("behind > 0")
    forward_costs = _compute_costs_within_radius(
        edges, split_bounds.groupBy("src").agg(expr("max(ahead) AS radius"))
    )
    radii = (
        reverse_edges(bidirectional_pairs)
        .groupBy("src")
        .agg(expr("max(behind) AS radius"))
    )
    backward_costs = _compute_costs_within_radius(reverse_edges(edges), radii)

    path_prefixes = bidirectional_pairs.join(
        forward_costs.toDF("src", "via", "cost"), "src"
    ).filter("cost < ahead")
    next_hops = edges.selectExpr("src AS via", "dst AS beyond", "weight")
    crossing_paths = (
        tiled_join(materialize(path_prefixes).frame, next_hops, "via")
        .filter("ahead <= cost + weight AND cost + weight < at_most")
        .selectExpr("src", "dst", "beyond", "cost + weight AS cost")
    )
    joined_paths = lookup_join(
        crossing_paths, backward_costs.toDF("dst", "beyond", "rest"), ["dst", "beyond"]
    )
    paths = union_all(
        [forward_costs, joined_paths.selectExpr("src", "dst", "cost + rest")]
    )
    return materialize(
        paths.groupBy("src", "dst").agg(F.min("cost").alias("cost"))
    ).frame


@tidy
def _compute_costs_within_radius(edges: DataFrame, radii: DataFrame) -> DataFrame:
    """Return ``(src, dst, cost)`` for every vertex each ``src`` reaches at a cost below ``radius``.

    All searches run in the same supersteps. Finished ones leave the state at the next checkpoint.
    """
    state = radii.selectExpr(
        "src", "radius", "src AS id", "radius - radius cost", "true AS fresh"
    )
    min_cost = least(own_state_value("cost"), F.min(sent(expr("cost + weight"))))
    aggregates = min_cost.alias("cost"), (
        ~min_cost.eqNullSafe(own_state_value("cost"))
    ).alias("fresh")
    finished_dfs = []
    with Adjacency(edges, message_bytes=MESSAGE_BYTES) as adjacency:
        scatter = adjacency.scatter(col("fresh"))

        def step(searches: DataFrame) -> DataFrame:
            within_radius = scatter(searches).filter(
                "dst IS NULL OR cost + weight < radius"
            )
            return within_radius.groupBy(
                "src", "radius", expr("coalesce(dst, id) AS id")
            ).agg(*aggregates)

        while True:
            checkpoint = adjacency.repeat(
                state, step, STEPS_PER_CHECKPOINT, fresh=count_if("fresh")
            )
            if not checkpoint.metrics["fresh"]:
                reached_df = union_all([*finished_dfs, checkpoint.frame])
                return materialize(
                    reached_df.selectExpr("src", "id AS dst", "cost")
                ).frame
            active_sources = (
                checkpoint.frame.filter("fresh")
                .selectExpr("src", "true AS running")
                .distinct()
            )
            flagged_df = materialize(
                lookup_join(checkpoint.frame, active_sources, "src", "left")
            ).frame
            checkpoint.release()
            finished_dfs.append(flagged_df.filter("running IS NULL").drop("running"))
            state = flagged_df.filter("running").drop("running")
