"""PageRank (Page et al., "The PageRank citation ranking", 1999) and its variants.

Ranks start at 1. Each iteration sets them to ``1 - d + d * inflow``, where d is the damping factor
and every vertex divides its rank among its out-edges. Rank at dangling vertices is lost, and a
final rescale restores a mean of 1. Parallel edges and self-loops count like any other edge.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnan,
    lit,
    sort_array,
    struct,
    when,
)

from edgeloom.functions.ranks import (
    rank_sort_order,
    round_score,
    damping_literal,
    damping_value,
)
from edgeloom.functions.rows import explode_records
from edgeloom.graph import Graph
from edgeloom.operators import block_ranks
from edgeloom.operators.landmarks import iter_origin_blocks, origins_to_df
from edgeloom.plans.adjacency import (
    STEPS_PER_CHECKPOINT,
    Adjacency,
    IterationState,
    last,
    own_state_value,
    sent,
)
from edgeloom.plans.blocks import partition_into_blocks
from edgeloom.plans.numbering import encode_vertex_ids, unchanged
from edgeloom.plans.savepoints import Savepoints
from edgeloom.plans.sizing import is_small
from edgeloom.plans.storage import Materialized, tidy
from edgeloom.plans.unions import union_all

# Defaults for a single run and for the damping factor sweep.
ITERATIONS = 11
RESET_PROBABILITY = 0.15
DAMPINGS = (0.70, 0.75, 0.80, 0.85, 0.90, 0.95)


@dataclass(frozen=True)
class RankingSpec:
    """Parameters for one rank column. Several rankings can share the same supersteps.

    ``weight`` names an edge attribute in proportion to which rank is divided. With an ``origin``,
    rank starts and resets only at that vertex, and is null for vertices not yet reached. Ranks from
    the previous ``remember`` iterations are kept as well; see :func:`lagged_column_name`.
    """

    damping: float = 1 - RESET_PROBABILITY
    weight: str | None = None
    origin: Column | None = None
    remember: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError(
                f"damping, 1 - reset probability, must be in [0, 1): {self.damping}"
            )

    def first_rank(self) -> Column:
        """Return the expression for a vertex's initial rank."""
        return lit(1.0) if self.origin is None else when(col("id") == self.origin, 1.0)

    def next_rank(self, name: str) -> Column:
        """Return the aggregate that computes a vertex's next rank from the rank column ``name``."""
        share = (
            f"try_divide({self.weight}, out_{self.weight})"
            if self.weight
            else "1 / out_degree"
        )
        inflow = self.damping * F.sum(sent(expr(f"{name} * {share}")))
        reset = lit(1 - self.damping)
        if self.origin is None:
            return reset + coalesce(inflow, lit(0.0))
        reset *= own_state_value(self.first_rank())
        return coalesce(reset + inflow, reset, inflow)


def lagged_column_name(name: str, iterations: int) -> str:
    """Return the name of the column that holds the rank ``name`` lagged by ``iterations``."""
    return f"{name}_before_{iterations}" if iterations else name


def rescale_by_mean(state: Materialized, name: str) -> Column:
    """Return the rank column ``name`` of ``state``, divided by its mean."""
    mean = state.metrics[name] / state.rows if state.rows else 1.0
    return col(name) / mean


def build_damping_specs(
    dampings: Sequence[float], remember: int = 0
) -> dict[str, RankingSpec]:
    """Build one :class:`RankingSpec` per damping factor, keyed by rank column name."""
    if not dampings or len({damping_value(damping) for damping in dampings}) < len(
        dampings
    ):
        raise ValueError(
            f"dampings must be one or more different values, got {dampings}"
        )
    specs = (RankingSpec(float(damping), remember=remember) for damping in dampings)
    return {f"rank_{index}": spec for index, spec in enumerate(specs)}


def ranks_by_damping(
    state: Materialized, specs: Mapping[str, RankingSpec]
) -> DataFrame:
    """Unpivot the rank columns of :func:`build_damping_specs` into ``(damping, id, pagerank)``."""
    records = (
        {
            "damping": damping_literal(spec.damping),
            "id": col("id"),
            "pagerank": rescale_by_mean(state, name),
        }
        for name, spec in specs.items()
    )
    return state.frame.select(explode_records(records))


class PageRankRunner:
    """A context manager that partitions a graph's edges once for any number of PageRank runs.

    ``weights`` defines the edge attributes that specs may reference, as expressions over the edges.
    With ``on_numbers``, a large graph's string ids are encoded as integers, and ``restore`` maps a
    result back to the original ids. With ``in_blocks``, a large graph is partitioned into
    ``blocks`` instead, which are used for runs without weights, origins or a custom initial state.
    """

    def __init__(
        self,
        graph: Graph,
        weights: Mapping[str, Column] | None = None,
        on_numbers: bool = False,
        in_blocks: bool = False,
    ):
        weights = weights or {}
        weight_cols = (
            value.cast("double").alias(name) for name, value in weights.items()
        )
        self.graph = graph
        self.blocks = partition_into_blocks(graph) if in_blocks else None
        on_numbers = on_numbers and not self.blocks
        working_graph, self.restore = (
            encode_vertex_ids(graph) if on_numbers else (graph, unchanged)
        )
        self._ids = working_graph.ids
        self._weights = list(weights)
        self._edges = working_graph.edges.select("src", "dst", *weight_cols)
        self._adjacency = None if self.blocks else Adjacency(self._edges, self._weights)

    def __enter__(self) -> PageRankRunner:
        return self

    def __exit__(self, *_exc_info) -> None:
        for resource in filter(None, (self.blocks, self._adjacency)):
            resource.release()

    @property
    def adjacency(self) -> Adjacency:
        """The adjacency lists, built lazily if the graph is partitioned into blocks."""
        self._adjacency = self._adjacency or Adjacency(self._edges, self._weights)
        return self._adjacency

    def iterate(
        self,
        specs: Mapping[str, RankingSpec],
        iterations: int,
        *,
        start: DataFrame | None = None,
        stride: int = STEPS_PER_CHECKPOINT,
        **metrics: Column,
    ) -> Iterator[IterationState]:
        """Yield the unnormalized ranks after every ``stride`` iterations, and after the last.

        The sum of each rank column is recorded as a metric under the column's name. ``start``
        provides the initial vertices, and the initial ranks for any rank columns it contains.
        """
        if iterations < 0:
            raise ValueError(f"iterations must not be negative, got {iterations}")
        is_standard = start is None and all(
            not s.weight and s.origin is None for s in specs.values()
        )
        start = self._ids if start is None else start
        initial_cols, next_cols = {}, {}
        for name, spec in specs.items():
            initial_cols[name] = (
                col(name) if name in start.columns else spec.first_rank()
            )
            next_cols[name] = spec.next_rank(name)
            for lag in range(1, spec.remember + 1):
                initial_cols[lagged_column_name(name, lag)] = expr(
                    "CAST(NULL AS double)"
                )
                next_cols[lagged_column_name(name, lag)] = own_state_value(
                    lagged_column_name(name, lag - 1)
                )
        sums = {name: F.sum(name) for name in next_cols}
        if is_standard and iterations and self.blocks:
            columns = {
                lagged_column_name(name, lag): (spec.damping, lag)
                for name, spec in specs.items()
                for lag in range(spec.remember + 1)
            }
            all_metrics = sums | metrics
            states = block_ranks.iter_ranks_from_flows(
                self.blocks, columns, iterations, stride, all_metrics
            )
            return starmap(IterationState, states)
        if (
            is_standard
            and len(next_cols) > 1
            and iterations
            and not is_small(self.graph.edges)
        ):
            state = start.withColumns(initial_cols)
            return self._follow_flow(specs, state, iterations, stride, sums | metrics)
        needs_own_row = None
        if all(spec.origin is None and not spec.remember for spec in specs.values()):
            # Vertices with in-edges get a message every iteration, so they need no state row.
            initial_cols["_unlinked"], next_cols["_unlinked"] = lit(True), expr(
                "count(dst) = 0"
            )
            needs_own_row = col("_unlinked")
        aggregates = [value.alias(name) for name, value in next_cols.items()]
        step = self.adjacency.superstep(aggregates, stays=needs_own_row)
        return self.adjacency.iterate(
            start.withColumns(initial_cols),
            step,
            limit=iterations,
            stride=stride,
            **sums,
            **metrics,
        )

    def final(
        self, specs: Mapping[str, RankingSpec], iterations: int = ITERATIONS
    ) -> Materialized:
        """Return the final state of :meth:`iterate`."""
        (name, spec), *other_specs = specs.items()
        is_single_standard = not (other_specs or spec.weight) and spec.origin is None
        if self.blocks and is_single_standard and iterations > spec.remember:
            names = [lagged_column_name(name, lag) for lag in range(spec.remember + 1)]
            return block_ranks.compute_final_ranks(
                self.blocks, names, spec.damping, iterations
            )
        # A block-based run saves every flow, so it needs no intermediate checkpoints.
        stride = max(iterations, 1) if self.blocks else STEPS_PER_CHECKPOINT
        return last(self.iterate(specs, iterations, stride=stride)).state

    def ranks(
        self, specs: Mapping[str, RankingSpec], iterations: int = ITERATIONS
    ) -> DataFrame:
        """Return ``id`` and each spec's rank after ``iterations``, rescaled to a mean of 1."""
        state = self.final(specs, iterations)
        rank_cols = (rescale_by_mean(state, name).alias(name) for name in specs)
        return self.restore(state.frame.select("id", *rank_cols))

    def _follow_flow(
        self,
        specs: Mapping[str, RankingSpec],
        state: DataFrame,
        iterations: int,
        stride: int,
        metrics: Mapping[str, Column],
    ) -> Iterator[IterationState]:
        """Run :meth:`iterate` with one value per message, for specs that differ only in damping.

        The flow is the result of propagating the initial ranks without damping or reset. For
        damping d, iteration k changes a rank by d^k times the change in its vertex's flow. Only
        the flow is shuffled; all ranks, including lagged ones, are updated within their partition.
        """
        scatter = self.adjacency.scatter()
        inflow = expr("sum(_flow / out_degree) AS _flow")
        state = state.withColumn("_flow", lit(1.0))
        flow, to_release = state.select("id", "_flow"), []
        for iteration in range(1, iterations + 1):
            messages = scatter(flow).filter("dst IS NOT NULL")
            saved_flow = self.adjacency.save(
                messages.groupBy(expr("dst AS id")).agg(inflow)
            )
            flow = saved_flow.frame
            new_flow = expr("coalesce(_inflow, 0D)")
            updates = {"_flow": new_flow}
            for name, spec in specs.items():
                updates[name] = col(name) + spec.damping**iteration * (
                    new_flow - col("_flow")
                )
                for lag in range(1, spec.remember + 1):
                    updates[lagged_column_name(name, lag)] = col(
                        lagged_column_name(name, lag - 1)
                    )
            inflow_df = flow.toDF("id", "_inflow").hint("merge")
            state = (
                state.join(inflow_df, "id", "left").withColumns(updates).drop("_inflow")
            )
            if iteration % stride and iteration < iterations:
                to_release.append(saved_flow)
                continue
            saved_state = self.adjacency.save(state, **metrics)
            for table in (
                to_release if iteration < iterations else [*to_release, saved_flow]
            ):
                table.release()
            state = saved_state.frame
            to_release = [saved_state, saved_flow]
            yield IterationState(iteration, saved_state)


@tidy
def pagerank(
    graph: Graph,
    iterations: int = ITERATIONS,
    reset_prob: float = RESET_PROBABILITY,
    weight: str | None = None,
) -> DataFrame:
    """Return the vertices with their ``pagerank`` after a fixed number of iterations.

    With ``weight``, rank is divided in proportion to that edge column, and edges without a
    positive weight are ignored.
    """
    weights = {}
    if weight:
        graph = graph.where_edges((col(weight) > 0) & ~isnan(weight))
        weights = {"weight": col(weight)}
    spec = RankingSpec(1 - reset_prob, "weight" if weight else None)
    with PageRankRunner(
        graph, weights, on_numbers=True, in_blocks=not weight
    ) as runner:
        ranks = runner.ranks({"pagerank": spec}, iterations)
    return _join_vertex_attributes(ranks, graph)


@tidy
def pagerank_by_edge_set(
    graph: Graph,
    edge_sets: Mapping[str, Column],
    iterations: int = ITERATIONS,
    reset_prob: float = RESET_PROBABILITY,
) -> DataFrame:
    """Rank the same vertices on several subsets of the edges in a single run.

    ``edge_sets`` maps each output column to the predicate that selects its edges.
    """
    weights = {
        f"in_{name}": when(predicate, 1).otherwise(0)
        for name, predicate in edge_sets.items()
    }
    specs = {name: RankingSpec(1 - reset_prob, f"in_{name}") for name in edge_sets}
    subgraph = graph.where_edges(reduce(or_, edge_sets.values()))
    with PageRankRunner(subgraph, weights, on_numbers=True) as runner:
        return runner.ranks(specs, iterations)


@tidy
def damping_sweep(
    graph: Graph, dampings: Sequence[float] = DAMPINGS, iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``(damping, id, pagerank)`` for every vertex and damping factor."""
    specs = build_damping_specs(dampings)
    with PageRankRunner(graph, on_numbers=True, in_blocks=True) as runner:
        state = runner.final(specs, iterations)
    return ranks_by_damping(replace(state, frame=runner.restore(state.frame)), specs)


def converged_pagerank(
    graph: Graph, tolerance: float = 1e-3, reset_prob: float = RESET_PROBABILITY
) -> DataFrame:
    """Return the vertices with a ``pagerank`` whose relative error is bounded by ``tolerance``.

    Ranks start at the reset probability and only increase. A vertex propagates its accumulated
    delta once it exceeds ``tolerance`` times the reset probability, so converged regions stop
    sending messages. If every residual is at most that fraction of the initial rank, every rank is
    below its limit by at most that fraction. The mean is also underestimated, so rescaling
    preserves the bound.
    """
    if not 0 < tolerance < 1:
        raise ValueError(f"tolerance must lie between 0 and 1, got {tolerance}")
    damping = RankingSpec(1 - reset_prob).damping
    if blocks := partition_into_blocks(graph):
        with blocks:
            state = block_ranks.compute_converged_ranks(blocks, tolerance, reset_prob)
        return _join_vertex_attributes(_final_ranks(state), graph)
    is_active = col("gained") > reset_prob * tolerance / (1 + tolerance)
    inflow = damping * coalesce(F.sum(sent(expr("gained / out_degree"))), lit(0.0))
    residual = own_state_value(when(is_active, 0.0).otherwise(col("gained")))
    aggregates = [
        (own_state_value("pagerank") + inflow).alias("pagerank"),
        (residual + inflow).alias("gained"),
    ]
    start = graph.ids.withColumns(
        dict.fromkeys(["pagerank", "gained"], lit(float(reset_prob)))
    )
    with Adjacency(graph.pairs) as adjacency:
        step = adjacency.superstep(aggregates, is_active)
        _, state = last(
            adjacency.settle(start, step, is_active, pagerank=F.sum("pagerank"))
        )
    return _join_vertex_attributes(_final_ranks(state), graph)


def resumable_pagerank(
    graph: Graph,
    savepoint_dir: str,
    iterations: int = ITERATIONS,
    reset_prob: float = RESET_PROBABILITY,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Compute ``(id, pagerank)``, writing savepoints and resuming from the latest one.

    With ``stop_after``, this call runs at most that many iterations and returns ``None`` if
    more remain.
    """
    with PageRankRunner(graph) as runner:
        inputs = [graph.ids, runner.adjacency.edges]
        savepoints = Savepoints(savepoint_dir, inputs, ("pagerank", reset_prob))
        completed, start = savepoints.latest(at_most=iterations)
        remaining = iterations - completed
        steps_to_run = remaining if stop_after is None else min(remaining, stop_after)
        specs = {"pagerank": RankingSpec(1 - reset_prob)}
        for steps, state in runner.iterate(specs, steps_to_run, start=start):
            savepoints.save(completed + steps, state.frame.select("id", "pagerank"))
    return _final_ranks(state) if steps_to_run == remaining else None


@tidy
def personalized_pagerank(
    graph: Graph,
    landmarks: DataFrame,
    iterations: int = ITERATIONS,
    reset_prob: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return ``(landmark, id, pagerank)``, with ranks that start and reset at each landmark.

    Each landmark's ranks sum to 1, with one row per vertex within ``iterations`` hops of it.
    """
    batch_results = []
    with PageRankRunner(graph) as runner:
        for origins in iter_origin_blocks(graph, landmarks):
            specs = {
                f"rank_{index}": RankingSpec(1 - reset_prob, origin=origin)
                for index, origin in enumerate(origins)
            }
            _, state = last(
                runner.iterate(specs, iterations, start=origins_to_df(graph, origins))
            )
            by_origin = explode_records(
                {
                    "landmark": spec.origin,
                    "id": col("id"),
                    "pagerank": col(name) / (state.metrics[name] or 1.0),
                }
                for name, spec in specs.items()
            )
            batch_results.append(state.frame.select(by_origin))
    return union_all(batch_results).filter("pagerank IS NOT NULL")


def top_ranked(ranks: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by ``pagerank``, with a leading 1-based ``position`` column.

    Ties go to the smaller ``id``. Each task keeps only its local top ``k``, avoiding a global sort.
    """
    entry = struct(
        -round_score("pagerank"), "id", struct(*ranks.columns).alias("vertex")
    )
    top_k = ranks.orderBy(*rank_sort_order()).limit(k)
    return (
        top_k.agg(sort_array(collect_list(entry))["vertex"].alias("leaders"))
        .selectExpr("posexplode(leaders) AS (place, vertex)")
        .selectExpr("place + 1 AS position", "vertex.*")
    )


def top_vertices(
    graph: Graph,
    k: int = 10,
    iterations: int = ITERATIONS,
    reset_prob: float = RESET_PROBABILITY,
) -> DataFrame:
    """Apply :func:`top_ranked` to :func:`pagerank`, reading attributes only for the top ``k``."""
    ranks = pagerank(graph, iterations, reset_prob)
    top_rows = ranks.select("id", "pagerank").orderBy(*rank_sort_order()).take(k)
    return top_ranked(ranks.filter(col("id").isin([row["id"] for row in top_rows])), k)


def _join_vertex_attributes(ranks: DataFrame, graph: Graph) -> DataFrame:
    """Prepend the vertex columns to the scores. Spark drops the join if no attribute is used."""
    score_cols = [name for name in ranks.columns if name != "id"]
    vertices = graph.vertices.drop(*score_cols)
    return ranks.join(vertices, "id", "left").select(*vertices.columns, *score_cols)


def _final_ranks(state: Materialized) -> DataFrame:
    return state.frame.select(
        "id", rescale_by_mean(state, "pagerank").alias("pagerank")
    )
