"""PageRank iterations on a large graph that is partitioned into blocks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from edgeloom.plans.blocks import Block, Blocks, BlockMessage
from edgeloom.plans.storage import Materialized, materialize
from edgeloom.plans.unions import union_all

# The fraction of the tolerance reserved for rounding error, and the maximum error per step. A
# single-precision step rounds each sum of positive numbers twice, which bounds how far a rank can
# drift relative to the mean.
ROUNDING_BUDGET_FRACTION = 0.05
ROUNDING_ERROR_PER_STEP = 2.0**-22


def compute_converged_ranks(
    blocks: Blocks, tolerance: float, reset_prob: float
) -> Materialized:
    """Return unnormalized ``(id, pagerank)`` once no residual is large enough to propagate.

    Values are sent in single precision for as many steps as the tolerance allows.
    """
    float32_steps = int(
        tolerance * ROUNDING_BUDGET_FRACTION / (1 + tolerance) / ROUNDING_ERROR_PER_STEP
    )
    tolerance *= 1 - ROUNDING_BUDGET_FRACTION
    max_residual = reset_prob * tolerance / (1 + tolerance)

    def compute_state(iteration: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
        if not iteration:
            return np.zeros(block.size), np.full(block.size, float(reset_prob))
        inflow = (1 - reset_prob) * block.pushed_sums("shares")
        return block.read("passed"), block.read("held") + inflow

    def propagate_residuals(iteration: int, block: Block) -> Iterator[BlockMessage]:
        propagated, residual = compute_state(iteration, block)
        outflow = np.where(residual > max_residual, residual, 0)
        dtype = np.float32 if iteration < float32_steps else np.float64
        yield from block.keep(
            passed=dtype(propagated + outflow), held=dtype(residual - outflow)
        )
        if outflow.any():
            yield from _scatter_ranks(block, outflow, dtype)

    return blocks.loop(
        propagate_residuals,
        lambda iteration, block: {"pagerank": sum(compute_state(iteration, block))},
        f"id {blocks.id_type}, pagerank double",
        while_sent="shares",
        pagerank=F.sum("pagerank"),
    )


def compute_final_ranks(
    blocks: Blocks, rank_cols: Sequence[str], damping: float, iterations: int
) -> Materialized:
    """Return ``id`` and the raw ranks of the last iterations, latest first, with sums as metrics.

    The number of ``rank_cols`` must not exceed ``iterations``.
    """

    def iterate(iteration: int, block: Block) -> list[BlockMessage]:
        rank = _rank(block, damping, iteration)
        lag = iterations - iteration
        snapshot = block.keep(**dict.fromkeys(rank_cols[lag : lag + 1], rank))
        return _scatter_ranks(block, rank) + snapshot + block.keep_unread(*rank_cols)

    def finalize(iteration: int, block: Block) -> dict[str, np.ndarray]:
        return {rank_cols[0]: _rank(block, damping, iteration)} | {
            c: block.read(c) for c in rank_cols[1:]
        }

    schema = ", ".join(
        [f"id {blocks.id_type}", *(f"{name} double" for name in rank_cols)]
    )
    return blocks.loop(
        iterate, finalize, schema, limit=iterations, **{c: F.sum(c) for c in rank_cols}
    )


def iter_ranks_from_flows(
    blocks: Blocks,
    columns: Mapping[str, tuple[float, int]],
    iterations: int,
    stride: int,
    metrics: Mapping[str, Column],
) -> Iterator[tuple[int, Materialized]]:
    """Yield the raw ranks after every ``stride`` iterations, and after the last.

    ``columns`` maps each output column to its damping factor and its lag in iterations. Only the
    undamped flow is sent along edges; each rank is a weighted sum of its vertex's saved flows.
    """

    def read_flow(iteration: int, block: Block) -> np.ndarray:
        return block.read(f"flow_{iteration}") if iteration else np.ones(block.size)

    def send_flow(iteration: int, block: Block) -> list[BlockMessage]:
        return _scatter_ranks(block, read_flow(iteration, block))

    def receive_flow(iteration: int, block: Block) -> list[BlockMessage]:
        return block.keep(**{f"flow_{iteration}": block.pushed_sums("shares")})

    def compute_ranks(iteration: int, block: Block) -> dict[str, np.ndarray]:
        sums = {name: np.zeros(block.size) for name in columns}
        for step in range(iteration + 1):
            inflow = read_flow(step, block)
            for name, (damping, lag) in columns.items():
                if step <= iteration - lag:
                    sums[name] += (
                        damping**step
                        * (1 - damping * (step < iteration - lag))
                        * inflow
                    )
        unavailable_cols = (
            name for name, (_, lag) in columns.items() if lag > iteration
        )
        return sums | dict.fromkeys(unavailable_cols, np.full(block.size, None))

    schema = ", ".join(
        [f"id {blocks.id_type}", *(f"{name} double" for name in columns)]
    )
    flows, state = [], None
    for iteration in range(1, iterations + 1):
        messages = blocks.step(
            flows[-1].frame if flows else None, partial(send_flow, iteration - 1)
        )
        flows.append(
            materialize(blocks.step(messages, partial(receive_flow, iteration)))
        )
        if iteration % stride and iteration < iterations:
            continue
        stale_states = [state] if state else []
        flows_df = union_all(table.frame for table in flows)
        state = blocks.rows(
            flows_df, partial(compute_ranks, iteration), schema, **metrics
        )
        for table in stale_states if iteration < iterations else stale_states + flows:
            table.release()
        yield iteration, state


def trace_rank_convergence(
    blocks: Blocks, damping: float, iterations: int, noise_floor: float
) -> DataFrame:
    """Return ``(iteration, total_rank, mean_change, max_change)`` for one or more iterations.

    Each block aggregates its own vertices at every iteration, so no rank history has to be stored.
    """

    def compute_rank_and_trace(
        iteration: int, block: Block
    ) -> tuple[np.ndarray, np.ndarray]:
        rank = _rank(block, damping, iteration)
        if not iteration:
            return rank, np.zeros(0)
        change = np.abs(rank - block.read("rank"))
        change[change < noise_floor] = 0
        stats = iteration, block.size, rank.sum(), change.sum(), change.max(initial=0)
        return rank, np.append(block.read("trace"), stats)

    def iterate(iteration: int, block: Block) -> list[BlockMessage]:
        rank, trace = compute_rank_and_trace(iteration, block)
        return block.keep(rank=rank, trace=trace) + _scatter_ranks(block, rank)

    stat_cols = ["iteration", "vertices", "rank", "change", "largest"]
    block_stats = blocks.loop(
        iterate,
        lambda iteration, block: dict(
            zip(
                stat_cols,
                compute_rank_and_trace(iteration, block)[1].reshape(iteration, -1).T,
            )
        ),
        ", ".join(f"{name} double" for name in stat_cols),
        limit=iterations,
    )
    return block_stats.frame.groupBy(expr("int(iteration) AS iteration")).agg(
        expr("sum(rank) AS total_rank"),
        expr("try_divide(sum(change), sum(vertices)) AS mean_change"),
        expr("max(largest) AS max_change"),
    )


def _rank(block: Block, damping: float, iteration: int) -> np.ndarray:
    return (
        1 - damping + damping * block.pushed_sums("shares")
        if iteration
        else np.ones(block.size)
    )


def _scatter_ranks(
    block: Block, ranks: np.ndarray, dtype: type = np.float64
) -> list[BlockMessage]:
    return block.push_sums("shares", ranks / np.maximum(block.out_degree, 1), dtype)
