"""Propagate minimum or maximum values along edges until convergence.

The same loop computes maxima, path costs, depths, reachability and component labels. Messages never
depend on the receiver's state, so messages to a high-degree vertex are combined before the shuffle.

While the frontier is dense, the full vertex state is shuffled with the messages. Once it is sparse,
the last checkpoint stays in place, and only the messages and the changes since then are shuffled.
The longer the frontier stays sparse, the less often those changes are merged into the full state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, when

from edgeloom.graph import Graph
from edgeloom.plans.adjacency import (
    Adjacency,
    IterationState,
    Step,
    last,
    own_state_value,
)
from edgeloom.plans.storage import Materialized, drop_size_estimate

# Convergence is only detected at checkpoints, so checkpoint more often than in a fixed-length loop.
STEPS_PER_CHECKPOINT = 4
# The frontier is sparse when at most this fraction of the vertices is active.
SPARSE_FRONTIER_FRACTION = 1 / 16
# Maximum supersteps between full-state merges, as each one shuffles all accumulated changes.
MAX_BACKOFF = 32


def age_column_name(name: str) -> str:
    """Return the name of the column that counts supersteps since column ``name`` last changed."""
    return f"{name}_age"


def propagate_in_stages(
    adjacency: Adjacency,
    initial_state: DataFrame,
    messages: Mapping[str, Column],
    *,
    greatest: bool = False,
    limit: int | None = None,
) -> Iterator[IterationState]:
    """Propagate as in :func:`propagate_until_converged`, yielding each full-state checkpoint.

    Any checkpoint can be passed back as ``initial_state`` to resume. Its metrics are ``active``,
    the number of vertices with messages left to send, and ``reached``, the number with a value.
    """
    initial_ages = {
        age_column_name(name): expr(f"IF({name} IS NULL, NULL, 0)")
        for name in messages
        if age_column_name(name) not in initial_state.columns
    }
    runner = _StageRunner(adjacency, messages, greatest)
    max_steps = math.inf if limit is None else limit
    completed_steps, state = runner.wide(
        initial_state.withColumns(initial_ages), min(STEPS_PER_CHECKPOINT, max_steps)
    )
    yield IterationState(completed_steps, state)
    sparse_steps = 0
    while state.metrics["active"] and completed_steps < max_steps:
        previous = state
        if previous.metrics["active"] > SPARSE_FRONTIER_FRACTION * previous.rows:
            steps, state = runner.wide(
                previous.frame, min(STEPS_PER_CHECKPOINT, max_steps - completed_steps)
            )
            sparse_steps = 0
        else:
            stage_limit = min(
                max(sparse_steps, STEPS_PER_CHECKPOINT),
                MAX_BACKOFF,
                max_steps - completed_steps,
            )
            steps, state = runner.narrow(previous, stage_limit)
            sparse_steps += steps
        previous.release()
        completed_steps += steps
        yield IterationState(completed_steps, state)


def propagate_until_converged(
    adjacency: Adjacency,
    initial_state: DataFrame,
    messages: Mapping[str, Column],
    *,
    greatest: bool = False,
    limit: int | None = None,
) -> IterationState:
    """Update each vertex to the least (or ``greatest``) value it has seen until nothing changes.

    ``initial_state`` has ``id`` and one column per key of ``messages``; null means no value yet.
    Each message is an expression over the sender and edge columns, and is sent only in the
    superstep after the sender's value changed. All columns propagate in the same supersteps.
    The final state contains the vertices of ``initial_state`` and any others reached, with an age
    column for each value (see :func:`age_column_name`).
    """
    return last(
        propagate_in_stages(
            adjacency, initial_state, messages, greatest=greatest, limit=limit
        )
    )


def propagate_max(graph: Graph, value_column: str) -> DataFrame:
    """Assign each vertex the maximum value among itself and all vertices that can reach it.

    Nulls are not propagated and are replaced by any incoming value. Returns ``id`` and
    ``value_column``.
    """
    initial_state = graph.vertices.select("id", col(value_column).alias("largest"))
    with Adjacency(graph.pairs) as adjacency:
        converged = propagate_until_converged(
            adjacency, initial_state, {"largest": col("largest")}, greatest=True
        )
    return converged.state.frame.select("id", col("largest").alias(value_column))


def max_value(graph: Graph, value_column: str) -> DataFrame:
    """Return the maximum of ``value_column`` as one row ``(max_value)``, without propagation."""
    return graph.vertices.agg(F.max(value_column).alias("max_value"))


class _StageRunner:
    """Advance between full-state checkpoints with a dense or a sparse frontier strategy."""

    def __init__(
        self, adjacency: Adjacency, messages: Mapping[str, Column], greatest: bool
    ):
        aggregates = []
        for name, message in messages.items():
            incoming = when(
                expr(f"dst IS NOT NULL AND {age_column_name(name)} = 0"), message
            )
            current = own_state_value(name)
            best = (
                F.greatest(current, F.max(incoming))
                if greatest
                else least(current, F.min(incoming))
            )
            age = when(
                best.eqNullSafe(current), own_state_value(age_column_name(name)) + 1
            ).otherwise(0)
            aggregates += [best.alias(name), age.alias(age_column_name(name))]
        self._adjacency = adjacency
        self._ages = {name: age_column_name(name) for name in messages}
        self._better, self._best = (">", F.max) if greatest else ("<", F.min)
        self._active = expr(" OR ".join(f"{age} = 0" for age in self._ages.values()))
        self._step = adjacency.superstep(aggregates, self._active)

    def wide(self, state: DataFrame, steps: int) -> IterationState:
        """Run ``steps`` dense supersteps, each of which shuffles all of ``state``."""
        return IterationState(steps, self._save(_repeat_step(self._step, state, steps)))

    def narrow(self, state: Materialized, steps: int) -> IterationState:
        """Run up to ``steps`` sparse supersteps without shuffling or sorting ``state``.

        The full state is written once, at the end. A long stage caches the checkpointed values,
        and its intermediate checkpoints hold only the changes. It stops early once the changed
        rows exceed the sparse frontier threshold.
        """
        base_state = drop_size_estimate(state.frame)
        old_values = base_state.selectExpr(
            "id", *(f"{name} AS old_{name}" for name in self._ages)
        )
        frontier = base_state.filter(self._active)
        step = self._step_beside(old_values)
        if steps <= STEPS_PER_CHECKPOINT:
            return self._merge(base_state, _repeat_step(step, frontier, steps), steps)
        old_values.persist()
        try:
            for completed_steps, changes in self._adjacency.settle(
                frontier, step, self._active, stride=STEPS_PER_CHECKPOINT, limit=steps
            ):
                if changes.rows > SPARSE_FRONTIER_FRACTION * state.rows:
                    break
        finally:
            old_values.unpersist()
        merged = self._merge(base_state, changes.frame, completed_steps)
        changes.release()
        return merged

    def _step_beside(self, old_values: DataFrame) -> Step:
        """Build a superstep over the vertices that improved on their checkpointed ``old_values``.

        The receivers are co-partitioned with the checkpoint, so the join needs no extra shuffle.
        Vertices that did not improve are filtered out, and only improved values have an age.
        """
        improvement_conditions, columns = [], []
        for name, age in self._ages.items():
            is_improved = f"nvl({name} {self._better} old_{name}, {name} IS NOT NULL)"
            improvement_conditions.append(is_improved)
            columns.append(f"IF({is_improved}, {name}, old_{name}) AS {name}")
            columns.append(f"IF({is_improved}, {age}, NULL) AS {age}")

        def sparse_step(changes: DataFrame) -> DataFrame:
            joined = self._step(changes).join(old_values.hint("merge"), "id", "left")
            return joined.filter(" OR ".join(improvement_conditions)).selectExpr(
                "id", *columns
            )

        return sparse_step

    def _merge(
        self, base_state: DataFrame, changes: DataFrame, steps: int
    ) -> IterationState:
        aged_state = base_state.withColumns(
            {age: col(age) + steps for age in self._ages.values()}
        )
        aggregates = []
        for name, age in self._ages.items():
            aggregates += [self._best(name).alias(name), F.min(age).alias(age)]
        # Checkpoint plans do not use AQE, so this union safely preserves its inputs' partitioning.
        return IterationState(
            steps, self._save(aged_state.union(changes).groupBy("id").agg(*aggregates))
        )

    def _save(self, state: DataFrame) -> Materialized:
        is_reached = expr(" OR ".join(f"{name} IS NOT NULL" for name in self._ages))
        metrics = {"active": count_if(self._active), "reached": count_if(is_reached)}
        # Sort once here so that later supersteps can join the state without re-sorting it.
        return self._adjacency.save(state.sortWithinPartitions("id"), **metrics)


def _repeat_step(step: Step, state: DataFrame, num_steps: int) -> DataFrame:
    for _ in range(num_steps):
        state = step(state)
    return state
