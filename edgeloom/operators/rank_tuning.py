"""PageRank parameter tuning: iterations to convergence and sensitivity to the damping factor.

Every analysis uses a single run. Each checkpoint retains the ranks of the iterations since the
previous one, and all damping factors share the same supersteps. Large graphs are ranked on numeric
ids; the original ids are restored only for top-k candidates, where they break ties.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import chain, combinations, islice, pairwise
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, inline, struct, when

from edgeloom.functions.ranks import (
    DAMPING_TYPE,
    TIE_DECIMALS,
    rank_sort_order,
    round_score,
    damping_literal,
    damping_value,
)
from edgeloom.functions.rows import create_summary_df
from edgeloom.graph import Graph
from edgeloom.operators.block_ranks import trace_rank_convergence
from edgeloom.operators.pagerank import (
    DAMPINGS,
    ITERATIONS,
    RESET_PROBABILITY,
    RankingSpec,
    PageRankRunner,
    build_damping_specs,
    damping_sweep,
    lagged_column_name,
    ranks_by_damping,
    rescale_by_mean,
)
from edgeloom.plans.adjacency import STEPS_PER_CHECKPOINT, IterationState, last
from edgeloom.plans.ordering import with_row_numbers, top_k_per_group
from edgeloom.plans.storage import Materialized, tidy

# Maximum number of iterations to wait for a stable top-k list.
MAX_ITERATIONS = 19
# Rank changes below this threshold are treated as zero.
RANK_TOLERANCE = 1e-9
# Lagged rank columns widen every shuffled row, so a sweep that keeps them checkpoints more often.
SWEEP_STRIDE = 3

TopList = list[tuple[Any, float]]


class TuningResult(NamedTuple):
    """The :func:`ranking_stability` output, its stable iteration if any, and a damping sweep."""

    listing: DataFrame
    stable_iteration: int | None
    sweep: DataFrame


@tidy
def ranking_stability(
    graph: Graph,
    k: int = 10,
    max_iter: int = MAX_ITERATIONS,
    reset_prob: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return the top ``k`` per iteration, until the ordered ids match the previous iteration's.

    The columns are ``iteration``, ``position``, the vertex columns, ``pagerank`` and ``is_stable``,
    which is true only for the matching iteration. The order may still change in later iterations.
    """
    specs = {"pagerank": RankingSpec(1 - reset_prob, remember=STEPS_PER_CHECKPOINT - 1)}
    with PageRankRunner(graph, on_numbers=True, in_blocks=True) as runner:
        return _collect_top_k_until_stable(
            runner, runner.iterate(specs, max_iter), k, max_iter
        )[0]


def stability_and_sweep(
    runner: PageRankRunner,
    k: int = 10,
    max_iter: int = MAX_ITERATIONS,
    dampings: Sequence[float] = DAMPINGS,
    sweep_iterations: int = ITERATIONS,
) -> TuningResult:
    """Compute :func:`ranking_stability` and a damping sweep in shared supersteps.

    The stability search continues separately only if the sweep ends before the top ``k`` is stable.
    """
    stability_specs = {"pagerank": RankingSpec(remember=STEPS_PER_CHECKPOINT - 1)}
    sweep_specs = build_damping_specs(dampings)
    shared_run = runner.iterate(stability_specs | sweep_specs, sweep_iterations)
    consumed_checkpoints: list[IterationState] = []

    def iter_checkpoints() -> Iterator[IterationState]:
        for checkpoint in shared_run:
            consumed_checkpoints.append(checkpoint)
            yield checkpoint
        initial_state = consumed_checkpoints[-1].state.frame.select("id", "pagerank")
        for extra_iterations, state in runner.iterate(
            stability_specs, max_iter - sweep_iterations, start=initial_state
        ):
            yield IterationState(sweep_iterations + extra_iterations, state)

    listing, stable_iteration = _collect_top_k_until_stable(
        runner, iter_checkpoints(), k, max_iter
    )
    # If the stability search ended first, run the remaining shared iterations to finish the sweep.
    _, final_state = last(chain(consumed_checkpoints, shared_run))
    restored_state = replace(final_state, frame=runner.restore(final_state.frame))
    return TuningResult(
        listing, stable_iteration, ranks_by_damping(restored_state, sweep_specs)
    )


@tidy
def stability_by_damping(
    graph: Graph,
    dampings: Sequence[float] = DAMPINGS,
    k: int = 10,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return ``(damping, stable_iteration, last_change)`` for each damping factor.

    ``stable_iteration`` is the first iteration whose top ``k`` matches the previous one, and
    ``last_change`` is the last that differs. Either is null if there is no such iteration.
    """
    specs = build_damping_specs(dampings, remember=SWEEP_STRIDE - 1)
    with PageRankRunner(graph, on_numbers=True, in_blocks=True) as runner:
        checkpoints = runner.iterate(specs, max_iter, stride=SWEEP_STRIDE)
        history = list(_iter_top_k(runner, checkpoints, specs, k))
    rows = []
    for name, spec in specs.items():
        stable_by_iteration = {
            iteration: _ids(current[name]) == _ids(previous[name])
            for (_, previous), (iteration, current) in pairwise(history)
        }
        stable_iteration = min(
            (i for i, is_stable in stable_by_iteration.items() if is_stable),
            default=None,
        )
        last_change = max(
            (i for i, is_stable in stable_by_iteration.items() if not is_stable),
            default=None,
        )
        rows.append((damping_value(spec.damping), stable_iteration, last_change))
    schema = f"damping {DAMPING_TYPE}, stable_iteration int, last_change int"
    return create_summary_df(graph.vertices.sparkSession, rows, schema)


@tidy
def convergence_trace(
    graph: Graph,
    iterations: int = MAX_ITERATIONS,
    reset_prob: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return ``(iteration, total_rank, mean_change, max_change)`` for the ranks before rescaling.

    ``total_rank`` equals the vertex count minus the rank mass lost at dangling vertices.
    """
    spec = RankingSpec(1 - reset_prob, remember=STEPS_PER_CHECKPOINT)
    with PageRankRunner(graph, on_numbers=True, in_blocks=True) as runner:
        if runner.blocks and iterations > 0:
            trace = trace_rank_convergence(
                runner.blocks, spec.damping, iterations, RANK_TOLERANCE
            )
            rows = sorted(map(tuple, trace.filter("mean_change IS NOT NULL").collect()))
        else:
            rows = _trace_from_checkpoints(runner, spec, iterations)
    schema = "iteration int, total_rank double, mean_change double, max_change double"
    return create_summary_df(graph.vertices.sparkSession, rows, schema)


def _trace_from_checkpoints(
    runner: PageRankRunner, spec: RankingSpec, iterations: int
) -> list[tuple]:
    """Compute the rows of :func:`convergence_trace` from a run's checkpoint metrics."""
    change_metrics = {}
    for lag in range(STEPS_PER_CHECKPOINT):
        delta_sql = f"abs({lagged_column_name('pagerank', lag)} - {lagged_column_name('pagerank', lag + 1)})"
        change_sql = f"IF({delta_sql} < {RANK_TOLERANCE}, 0D, {delta_sql})"
        change_metrics[f"mean_change_{lag}"] = expr(f"avg({change_sql})")
        change_metrics[f"max_change_{lag}"] = expr(f"max({change_sql})")

    rows = []
    for completed_iterations, state in runner.iterate(
        {"pagerank": spec}, iterations, **change_metrics
    ):
        if not state.rows:
            break
        for iteration in range(len(rows) + 1, completed_iterations + 1):
            lag = completed_iterations - iteration
            metric_names = (
                lagged_column_name("pagerank", lag),
                f"mean_change_{lag}",
                f"max_change_{lag}",
            )
            rows.append((iteration, *(state.metrics[name] for name in metric_names)))
    return rows


def sweep_positions(sweep: DataFrame) -> DataFrame:
    """Return ``(damping, id, position)``: the full ranking per damping, with no gaps or ties."""
    scores = sweep.select("damping", "id", round_score("pagerank").alias("score"))
    return with_row_numbers(scores, ["damping"], [desc("score"), "id"]).drop("score")


@tidy
def position_shift(
    graph: Graph,
    dampings: Sequence[float] = DAMPINGS,
    baseline: float = 1 - RESET_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return ``(id, position, best_position, worst_position)`` for every vertex.

    ``position`` uses the ``baseline`` damping; the best and worst are taken over all ``dampings``.
    """
    if damping_value(baseline) not in map(damping_value, dampings):
        raise ValueError(
            f"the baseline {baseline} is not among the dampings {dampings}"
        )
    baseline_position = when(
        col("damping") == damping_literal(baseline), col("position")
    )
    return (
        sweep_positions(damping_sweep(graph, dampings, iterations))
        .groupBy("id")
        .agg(
            F.max(baseline_position).alias("position"),
            F.min("position").alias("best_position"),
            F.max("position").alias("worst_position"),
        )
    )


@tidy
def rank_agreement(
    graph: Graph,
    dampings: Sequence[float] = DAMPINGS,
    k: int = 10,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return ``(damping_a, damping_b, correlation, top_overlap)`` for every pair of dampings.

    ``correlation`` is the Pearson correlation of all positions, and ``top_overlap`` is the number
    of vertices in the top ``k`` of both rankings.
    """
    dampings = sorted(dampings)
    if len(dampings) < 2:
        raise ValueError(f"agreement needs at least two dampings, got {dampings}")
    position_columns = (
        F.max(when(col("damping") == damping_literal(damping), col("position")))
        for damping in dampings
    )
    pivoted_positions = (
        sweep_positions(damping_sweep(graph, dampings, iterations))
        .groupBy("id")
        .agg(
            *(
                column.alias(f"place_{index}")
                for index, column in enumerate(position_columns)
            )
        )
    )
    pair_stats = [
        struct(
            damping_literal(dampings[a]).alias("damping_a"),
            damping_literal(dampings[b]).alias("damping_b"),
            expr(f"corr(place_{a}, place_{b}) AS correlation"),
            expr(
                f"int(count_if(greatest(place_{a}, place_{b}) <= {k})) AS top_overlap"
            ),
        )
        for a, b in combinations(range(len(dampings)), 2)
    ]
    return pivoted_positions.agg(array(*pair_stats).alias("pairs")).select(
        inline("pairs")
    )


def _collect_top_k_until_stable(
    runner: PageRankRunner, checkpoints: Iterable[IterationState], k: int, max_iter: int
) -> tuple[DataFrame, int | None]:
    rows, previous_ids, stable_iteration = [], None, None
    for iteration, top_lists in islice(
        _iter_top_k(runner, checkpoints, ["pagerank"], k), max_iter
    ):
        top_list = top_lists["pagerank"]
        is_stable = _ids(top_list) == previous_ids
        rows += [
            (iteration, position, *entry, is_stable)
            for position, entry in enumerate(top_list, start=1)
        ]
        if is_stable:
            stable_iteration = iteration
            break
        previous_ids = _ids(top_list)

    vertices = runner.graph.vertices.drop("pagerank")
    id_type = vertices.schema["id"].dataType.simpleString()
    schema = (
        f"iteration int, position int, id {id_type}, pagerank double, is_stable boolean"
    )
    listing = create_summary_df(vertices.sparkSession, rows, schema)
    top_vertices = vertices.filter(col("id").isin(list({row[2] for row in rows})))
    columns = ["iteration", "position", *vertices.columns, "pagerank", "is_stable"]
    return listing.join(top_vertices, "id").select(columns), stable_iteration


def _iter_top_k(
    runner: PageRankRunner,
    checkpoints: Iterable[IterationState],
    rank_columns: Collection[str],
    k: int,
) -> Iterator[tuple[int, dict[str, TopList]]]:
    """Yield each 1-based iteration with the top ``k`` ``(id, pagerank)`` of every rank column."""
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    last_yielded = 0
    for completed_iterations, state in checkpoints:
        if completed_iterations == last_yielded:
            continue
        columns = [
            lagged_column_name(name, lag)
            for name in rank_columns
            for lag in range(completed_iterations - last_yielded)
        ]
        top_lists = _top_k_per_column(runner, state, columns, k)
        for iteration in range(last_yielded + 1, completed_iterations + 1):
            yield iteration, {
                name: top_lists[
                    lagged_column_name(name, completed_iterations - iteration)
                ]
                for name in rank_columns
            }
        last_yielded = completed_iterations


def _top_k_per_column(
    runner: PageRankRunner, state: Materialized, columns: Sequence[str], k: int
) -> dict[str, TopList]:
    """Return the top ``k`` of several rank columns at once.

    In each column, the minimum over any ``k`` vertices is a lower bound for the top ``k``. Taking
    the bounds from the first column's top ``k`` prunes nearly every vertex before the unpivot.
    """
    top_lists = {name: [] for name in columns}
    reference_rows = state.frame.orderBy(desc(columns[0])).take(k)
    if not reference_rows:
        return top_lists
    tie_tolerance = 2 * 10**-TIE_DECIMALS
    lower_bound_filters = (
        f"{name} >= {min(row[name] for row in reference_rows) - tie_tolerance!r}D"
        for name in columns
    )
    candidates = (
        runner.restore(state.frame.filter(" OR ".join(lower_bound_filters)))
        .select("id", *(rescale_by_mean(state, name).alias(name) for name in columns))
        .unpivot("id", list(columns), "ranking", "pagerank")
    )
    top_rows = top_k_per_group(candidates, ["ranking"], rank_sort_order(), k).collect()
    for top_row in sorted(top_rows, key=lambda row: row["position"]):
        top_lists[top_row["ranking"]].append((top_row["id"], top_row["pagerank"]))
    return top_lists


def _ids(top_list: TopList) -> list:
    return [vertex_id for vertex_id, _ in top_list]
