"""Single-source shortest paths over weighted, directed edges (frontier-based Bellman-Ford).

Every search takes the name of the ``weight`` column and fails on a null, negative or NaN weight;
use :func:`drop_unusable_edges` to filter those out first. A ``source`` that is not in the graph
raises an error, and a source of ``None`` reaches no vertices. Unreachable vertices have a null cost.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    isnan,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from edgeloom.functions.rows import explode_records
from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.operators.propagation import (
    age_column_name,
    propagate_until_converged,
    propagate_in_stages,
)
from edgeloom.operators.routes import Routes, select_best_routes, edge_loads
from edgeloom.plans.adjacency import Adjacency, own_state_value
from edgeloom.plans.joins import join_vertex_attributes
from edgeloom.plans.savepoints import Savepoints
from edgeloom.plans.sizing import is_small
from edgeloom.plans.storage import Materialized, materialize, tidy


def is_valid_weight(weight: str) -> Column:
    """Return a predicate that is true when the weight is not null, NaN or negative."""
    return coalesce((col(weight) >= 0) & ~isnan(weight), lit(False))


def drop_unusable_edges(graph: Graph, weight: str = "weight") -> Graph:
    """Filter out edges whose weight is null, negative or NaN."""
    return graph.where_edges(is_valid_weight(weight))


def zero_cost(graph: Graph, weight: str) -> Column:
    """Return a zero literal of the cost type: ``bigint`` for integral weights, else ``double``."""
    is_integral = isinstance(graph.edges.schema[weight].dataType, IntegralType)
    return expr("0L" if is_integral else "0D")


def validate_edge_weights(graph: Graph, weight: str) -> DataFrame:
    """Return ``(src, dst, weight)`` with weights cast to the cost type; invalid ones fail the job."""
    error = raise_error(
        format_string("edge %s -> %s has the weight %s", "src", "dst", weight)
    )
    validated_weight = when(
        is_valid_weight(weight), col(weight) + zero_cost(graph, weight)
    ).otherwise(error)
    return graph.edges.select("src", "dst", validated_weight.alias("weight"))


def shortest_path_costs(graph: Graph, source: Any, weight: str = "weight") -> DataFrame:
    """Return ``(id, cost)`` with the minimum total path weight from ``source`` to every vertex."""
    initial_state = _initial_state(graph, source, {"cost": zero_cost(graph, weight)})
    return _search(
        validate_edge_weights(graph, weight), initial_state, _cost_messages(), source
    ).select("id", "cost")


@tidy
def shortest_paths(graph: Graph, source: Any, weight: str = "weight") -> DataFrame:
    """Return ``(id, cost, hops, path)`` for every vertex; ``path`` lists the ids from ``source``.

    Ties on cost are broken by fewest hops, then by the lexicographically smallest id sequence.
    The search propagates only costs; see :mod:`routes` for how paths are reconstructed. If the
    graph is small enough to broadcast, paths are propagated directly, as that is cheaper.
    """
    if is_small(graph.edges):
        return _search_with_paths(graph, source, weight)
    costs, tight_edges = _run_shortest_path_search(graph, source, weight)
    return _build_routes(costs, tight_edges).paths(costs)


@tidy
def resumable_shortest_paths(
    graph: Graph,
    source: Any,
    progress_folder: str,
    weight: str = "weight",
    stop_after: int | None = None,
) -> DataFrame | None:
    """Run :func:`shortest_paths`, writing savepoints and resuming from the latest one.

    If ``stop_after`` is set, this call runs at most that many supersteps and returns ``None`` if
    the search has not converged by then.
    """
    with Adjacency(validate_edge_weights(graph, weight)) as adjacency:
        savepoints = Savepoints(
            progress_folder, [graph.ids, adjacency.edges], ("costs", source)
        )
        completed_steps, initial_state = savepoints.latest()
        if initial_state is None:
            initial_state = _initial_state(
                graph, source, {"cost": zero_cost(graph, weight)}
            )
        for steps, state in propagate_in_stages(
            adjacency, initial_state, _cost_messages(), limit=stop_after
        ):
            _require_source(state, source)
            savepoints.save(completed_steps + steps, state.frame)
        if state.metrics["active"]:
            return None
        costs, tight_edges = _tight_edges(
            adjacency, state.frame, completed_steps + steps
        )
    return _build_routes(costs, tight_edges).paths(costs)


def round_trip_costs(graph: Graph, source: Any, weight: str = "weight") -> DataFrame:
    """Return ``(id, cost_out, cost_back, round_trip)`` from ``source`` to each vertex and back."""
    zero = zero_cost(graph, weight)
    initial_state = _initial_state(graph, source, {"cost_out": zero, "cost_back": zero})
    messages = {
        "cost_out": expr("IF(forward, cost_out + weight, NULL)"),
        "cost_back": expr("IF(forward, NULL, cost_back + weight)"),
    }
    costs = _search(
        symmetrize_edges(validate_edge_weights(graph, weight), "forward"),
        initial_state,
        messages,
        source,
    )
    return costs.selectExpr(
        "id", "cost_out", "cost_back", "cost_out + cost_back AS round_trip"
    )


def hop_limited_costs(
    graph: Graph, source: Any, max_hops: int = 5, weight: str = "weight"
) -> DataFrame:
    """Return ``(max_hops, id, cost)``: the minimum cost for each hop limit up to ``max_hops``.

    A vertex that is unreachable within a limit has no row for that limit.
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be at least 1, got {max_hops}")
    cost_columns = [f"within_{hops}" for hops in range(1, max_hops + 1)]
    initial_state = _initial_state(
        graph, source, dict.fromkeys(cost_columns, zero_cost(graph, weight))
    ).dropna()
    with Adjacency(validate_edge_weights(graph, weight)) as adjacency:
        # The last column is the running cost; each superstep shifts the earlier ones left.
        shifted = [
            own_state_value(next_name).alias(name)
            for name, next_name in pairwise(cost_columns)
        ]
        min_cost = F.min(col(cost_columns[-1]) + coalesce("weight", lit(0))).alias(
            cost_columns[-1]
        )
        step = adjacency.superstep([*shifted, min_cost])
        state = adjacency.repeat(initial_state, step, max_hops)
    if source is not None and not state.rows:
        raise _unknown_source_error(source)
    costs_by_hop_limit = explode_records(
        {"max_hops": lit(hops), "id": col("id"), "cost": col(name)}
        for hops, name in enumerate(cost_columns, start=1)
    )
    return state.frame.select(costs_by_hop_limit).filter("cost IS NOT NULL")


def reroute_after_outage(
    graph: Graph, source: Any, failed_vertices: DataFrame, weight: str = "weight"
) -> DataFrame:
    """Return ``(id, cost_before, cost_after)`` for vertices that become costlier or unreachable.

    Vertices whose ``id`` is in ``failed_vertices`` lose their edges; the source never fails.
    """
    failed_ids = (
        failed_vertices.select("id").filter(col("id") != lit(source)).distinct()
    )
    # A vertex that receives no messages sends none either, so only ``dst`` needs to be checked.
    edges = join_vertex_attributes(
        validate_edge_weights(graph, weight),
        failed_ids.withColumn("failed", lit(True)),
        "dst",
        how="left",
    )
    zero = zero_cost(graph, weight)
    initial_state = _initial_state(
        graph, source, {"cost_before": zero, "cost_after": zero}
    )
    messages = {
        "cost_before": expr("cost_before + weight"),
        "cost_after": expr("IF(dst_failed, NULL, cost_after + weight)"),
    }
    return (
        _search(edges, initial_state, messages, source)
        .filter("cost_before IS DISTINCT FROM cost_after")
        .select("id", "cost_before", "cost_after")
    )


@tidy
def route_load(graph: Graph, source: Any, weight: str = "weight") -> DataFrame:
    """Return ``(src, dst, weight, routes)``, counting the :func:`shortest_paths` using each edge."""
    if is_small(graph.edges):
        edges = validate_edge_weights(graph, weight)
        loads = edge_loads(
            _search_with_paths(graph, source, weight).withColumn("routes", lit(1))
        )
    else:
        costs, tight_edges = _run_shortest_path_search(graph, source, weight)
        edges = tight_edges.frame
        loads = _build_routes(costs, tight_edges).loads()
    min_weight = (
        F.min("weight").cast(graph.edges.schema[weight].dataType).alias("weight")
    )
    return edges.groupBy("src", "dst").agg(min_weight).join(loads, ["src", "dst"])


def breadth_first_tree(graph: Graph, source: Any) -> DataFrame:
    """Return ``(id, depth, via)``: the BFS depth from ``source`` and the smallest parent id."""
    zero_weight_graph = Graph(graph.ids, graph.pairs.withColumn("weight", lit(0)))
    costs, tight_edges = _run_shortest_path_search(zero_weight_graph, source, "weight")
    parents = tight_edges.frame.groupBy(col("dst").alias("id")).agg(
        F.min("src").alias("via")
    )
    return costs.selectExpr("id", "hops AS depth").join(parents, "id", "left")


def _initial_state(
    graph: Graph, source: Any, source_values: Mapping[str, Column]
) -> DataFrame:
    is_source = col("id") == lit(source)
    state_columns = (
        when(is_source, value).alias(name) for name, value in source_values.items()
    )
    return graph.vertices.select("id", *state_columns)


def _search(
    edges: DataFrame,
    initial_state: DataFrame,
    messages: Mapping[str, Column],
    source: Any,
) -> DataFrame:
    with Adjacency(edges) as adjacency:
        _, state = propagate_until_converged(adjacency, initial_state, messages)
    _require_source(state, source)
    return state.frame


def _search_with_paths(graph: Graph, source: Any, weight: str) -> DataFrame:
    route_fields = (
        zero_cost(graph, weight).alias("cost"),
        expr("0 AS hops"),
        expr("array(id) AS path"),
    )
    extended_route_sql = "route.cost + weight AS cost, route.hops + 1 AS hops, route.path || array(dst) AS path"
    initial_state = _initial_state(graph, source, {"route": struct(*route_fields)})
    messages = {"route": expr(f"struct({extended_route_sql})")}
    return _search(
        validate_edge_weights(graph, weight), initial_state, messages, source
    ).select("id", "route.*")


def _cost_messages() -> dict[str, Column]:
    return {"cost": expr("cost + weight")}


def _run_shortest_path_search(
    graph: Graph, source: Any, weight: str
) -> tuple[DataFrame, Materialized]:
    """Search from ``source`` and return the result of :func:`_tight_edges`."""
    initial_state = _initial_state(graph, source, {"cost": zero_cost(graph, weight)})
    with Adjacency(validate_edge_weights(graph, weight)) as adjacency:
        steps, state = propagate_until_converged(
            adjacency, initial_state, _cost_messages()
        )
        _require_source(state, source)
        return _tight_edges(adjacency, state.frame, steps)


def _tight_edges(
    adjacency: Adjacency, state: DataFrame, steps: int
) -> tuple[DataFrame, Materialized]:
    """Return ``(id, cost, hops)`` after ``steps`` supersteps, and the edges on any optimal path."""
    # The superstep in which a cost last decreased equals the minimum hop count of a shortest path.
    costs = state.selectExpr(
        "id", "cost", f"{steps} - {age_column_name('cost')} AS hops"
    )
    messages = (
        adjacency.scatter(isnotnull("cost"))(costs)
        .filter("dst IS NOT NULL")
        .selectExpr(
            "id AS src", "dst", "weight", "cost + weight AS cost", "hops + 1 AS hops"
        )
    )
    tight_edges = join_vertex_attributes(messages, costs, "dst").filter(
        "cost = dst_cost AND hops = dst_hops"
    )
    deduplicated_edges = tight_edges.groupBy("src", "dst", "hops").agg(
        F.min("weight").alias("weight")
    )
    return costs, materialize(deduplicated_edges, depth=F.max("hops"))


def _build_routes(costs: DataFrame, tight_edges: Materialized) -> Routes:
    return select_best_routes(
        costs.filter("hops = 0"), tight_edges.frame, tight_edges.metrics["depth"] or 0
    )


def _require_source(state: Materialized, source: Any) -> None:
    if source is not None and not state.metrics["reached"]:
        raise _unknown_source_error(source)


def _unknown_source_error(source: Any) -> ValueError:
    return ValueError(f"the source {source!r} is not a vertex")
