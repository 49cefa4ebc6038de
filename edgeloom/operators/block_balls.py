"""HyperLogLog sketches of each vertex's ball (the vertices that reach it), on a partitioned graph.

A block's sketches are the rows of one register matrix. Registers have few distinct values and
large balls are similar, so the rows compress far better together than individually.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from edgeloom.graph import Graph
from edgeloom.plans.blocks import (
    Block,
    Blocks,
    BlockMessage,
    partition_into_blocks,
    encode_message,
)

# Bytes of sketch data to copy at a time when processing edges or vertices.
CHUNK_BYTES = 2**22
# Registers per vertex that fit in a block of the default size.
TYPICAL_REGISTERS = 128


def init_sketch_blocks(graph: Graph, precision: int) -> Blocks | None:
    """Partition the graph into blocks sized for this sketch ``precision``; None if unsuitable."""
    weight = math.ceil(2**precision / TYPICAL_REGISTERS)
    return partition_into_blocks(graph, simple=True, seed=xxhash64("id"), weight=weight)


def closeness(blocks: Blocks, precision: int) -> DataFrame:
    """Expand the balls until convergence and return ``(id, size, closeness)``."""
    return blocks.loop(
        lambda radius, block: _spread(block, *_expand_balls(block, precision, radius)),
        lambda radius, block: _expand_balls(block, precision, radius)[0],
        f"id {blocks.id_type}, size bigint, closeness double",
        while_sent="offers",
    ).frame


def count_pairs_by_hops(blocks: Blocks, precision: int, max_hops: int) -> list[int]:
    """Return the estimated total size of all balls for each radius from 1 to ``max_hops``."""

    def compute_totals(radius: int, block: Block) -> dict[str, np.ndarray]:
        return _expand_balls(block, precision, radius)[0] | {
            "hops": np.arange(radius) + 1
        }

    block_totals = blocks.loop(
        lambda radius, block: _spread(block, *_expand_balls(block, precision, radius)),
        compute_totals,
        "hops int, pairs bigint",
        limit=max_hops,
    )
    return [
        pair_count
        for _, pair_count in sorted(
            block_totals.frame.groupBy("hops").sum("pairs").collect()
        )
    ]


def _expand_balls(
    block: Block, precision: int, radius: int
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the block's state at ``radius`` and a mask of the sketches that changed."""
    num_registers = 2**precision
    if not radius:
        seeds = block.read("seeds").view(np.uint64)
        rank_bits = seeds >> precision | np.uint64(2 ** (64 - precision))
        sketches = np.zeros((block.size, num_registers), np.uint8)
        sketches[np.arange(block.size), seeds % num_registers] = (
            np.log2(rank_bits & ~(rank_bits - 1)) + 1
        )
        size = np.ones(block.size, np.int64)
        zeros = np.zeros(block.size)
        return {
            "balls": sketches,
            "size": size,
            "closeness": zeros,
            "pairs": size[:0],
        }, size > 0

    sketches = block.read("balls").reshape(-1, num_registers)
    is_updated = np.zeros(block.size, bool)
    for (receivers, reached), (_, incoming) in zip(
        block.pushed("reached"), block.pushed("offers")
    ):
        receivers = receivers[reached]
        incoming = incoming.reshape(-1, num_registers)
        for chunk in _iter_row_chunks(len(receivers), num_registers):
            previous = sketches[receivers[chunk]]
            is_updated[receivers[chunk]] |= (incoming[chunk] > previous).any(axis=1)
            sketches[receivers[chunk]] = np.maximum(previous, incoming[chunk])
    size = block.read("size")
    changed = np.flatnonzero(is_updated)
    size_delta = np.zeros_like(size)
    for chunk in _iter_row_chunks(len(changed), num_registers):
        size_delta[changed[chunk]] = np.maximum(
            _estimate_cardinalities(sketches[changed[chunk]]) - size[changed[chunk]], 0
        )
    state = {
        "balls": sketches,
        "size": size + size_delta,
        "closeness": block.read("closeness") + size_delta / radius,
        "pairs": np.append(block.read("pairs"), (size + size_delta).sum()),
    }
    return state, is_updated


def _spread(
    block: Block, state: dict[str, np.ndarray], is_updated: np.ndarray
) -> Iterator[BlockMessage]:
    """Save ``state`` and send each target the union of its sources' updated sketches."""
    yield from block.keep(**state)
    sketches = state["balls"]
    is_active = is_updated[block.sources]
    sources = block.sources[is_active]
    targets = block.targets[is_active]
    for peer, (start, end) in enumerate(pairwise(block.target_bounds)):
        edge_slice = slice(*np.searchsorted(targets, [start, end]))
        reached = np.bincount(targets[edge_slice] - start, minlength=end - start) > 0
        if not reached.any():
            continue
        rows = (np.cumsum(reached) - 1)[targets[edge_slice] - start]
        outgoing = np.zeros((rows[-1] + 1, sketches.shape[1]), np.uint8)
        for chunk in _iter_row_chunks(len(rows), sketches.shape[1]):
            _merge_sketches(outgoing, rows[chunk], sketches[sources[edge_slice][chunk]])
        yield encode_message(peer, "reached", reached)
        yield encode_message(peer, "offers", outgoing)


def _merge_sketches(merged: np.ndarray, rows: np.ndarray, sketches: np.ndarray) -> None:
    """Tree-reduce ``sketches`` into the sorted ``rows`` of ``merged``, in place.

    Only the first of those rows may already contain data.
    """
    np.maximum(sketches[0], merged[rows[0]], out=sketches[0])
    group_offsets = np.arange(len(rows)) - np.searchsorted(rows, rows)
    stride = 1
    while len(right_indices := np.flatnonzero(group_offsets % (2 * stride) == stride)):
        sketches[right_indices - stride] = np.maximum(
            sketches[right_indices - stride], sketches[right_indices]
        )
        stride *= 2
    merged[rows[0] : rows[-1] + 1] = sketches[group_offsets == 0]


def _estimate_cardinalities(sketches: np.ndarray) -> np.ndarray:
    """Estimate the cardinality of each sketch. All sketches must be non-empty.

    See Ertl, "New cardinality estimation algorithms for HyperLogLog sketches", 2017.
    """
    num_registers = sketches.shape[1]
    zero_counts = (sketches == 0).sum(axis=1, dtype=np.int32)
    unique_counts, inverse = np.unique(zero_counts, return_inverse=True)
    zero_fractions = unique_counts / num_registers
    powers = 2.0 ** np.arange(1, 32)
    sigma = zero_fractions + (zero_fractions[:, None] ** powers * powers / 2).sum(
        axis=1
    )
    # Compute 2^-r by writing 127 - r into the exponent bits of a float32.
    weights = ((127 - sketches).astype(np.uint32) << 23).view(np.float32).sum(
        axis=1
    ) - zero_counts
    return np.rint(
        num_registers**2 / math.log(4) / (num_registers * sigma[inverse] + weights)
    )


def _iter_row_chunks(num_rows: int, num_registers: int) -> Iterator[slice]:
    chunk_size = max(1, CHUNK_BYTES // num_registers)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )
