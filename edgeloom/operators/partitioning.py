"""Balanced graph partitioning into shards with a small edge cut.

Uses label propagation with a fixed number of labels (Martella et al., "Spinner", 2017). Starting
from a random assignment, vertices move to the shard that holds most of their neighbours, with a
penalty that grows as a shard exceeds the mean size.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.plans.adjacency import Adjacency
from edgeloom.plans.blocks import (
    Block,
    Blocks,
    BlockMessage,
    argmax_per_vertex,
    partition_into_blocks,
)
from edgeloom.plans.joins import join_vertex_attributes
from edgeloom.plans.numbering import encode_vertex_ids, unchanged
from edgeloom.plans.ordering import with_row_numbers
from edgeloom.plans.storage import Materialized, tidy
from edgeloom.plans.unions import union_all

NUM_SWEEPS = 20
# Votes for a shard that exceeds the mean size by fraction x are scaled by exp(-OVERLOAD_PENALTY * x).
OVERLOAD_PENALTY = 4
# Fraction of vertices that skip each sweep. If all moved at once, neighbours would just swap shards.
INACTIVE_FRACTION = 0.25

# XXH64 primes 1, 2, 3 and 5.
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x27D4EB2F165667C5,
)


@tidy
def partition_graph(
    graph: Graph, shards: int, imbalance: float = 1.1, sweeps: int = NUM_SWEEPS
) -> DataFrame:
    """Assign each vertex to a shard and return ``(id, shard)``, with shards numbered from 0.

    No shard is larger than ``imbalance`` times the mean shard size, rounded up.
    """
    if shards < 1 or imbalance < 1 or sweeps < 1:
        raise ValueError("need shards >= 1, imbalance >= 1 and sweeps >= 1")
    has_string_ids = isinstance(graph.vertices.schema["id"].dataType, StringType)
    numeric_id = xxhash64("id") if has_string_ids else col("id")
    if blocks := partition_into_blocks(graph, simple=True, seed=xxhash64(numeric_id)):
        with blocks:
            saved, restore_ids = (
                _partition_with_blocks(blocks, shards, sweeps),
                unchanged,
            )
    else:
        encoded_graph, restore_ids = encode_vertex_ids(graph)
        saved = _partition_with_adjacency(encoded_graph, shards, sweeps)
        numeric_id = col("id")
    capacity = math.ceil(Fraction(str(imbalance)) * saved.rows / shards)
    balanced = _enforce_capacity(
        saved.frame, _partition_sizes(saved.frame, shards), capacity, numeric_id
    )
    return restore_ids(balanced.toDF("id", "shard"))


def shard_edges(graph: Graph, assignments: DataFrame) -> DataFrame:
    """Return ``(src, dst, shard, dst_shard)`` for each distinct edge, excluding self-loops.

    Each edge belongs to the shard of its source vertex.
    """
    pairs = graph.listed_pairs.filter("src <> dst").distinct()
    sharded = join_vertex_attributes(
        pairs, assignments.select("id", "shard"), "src", "dst"
    )
    return sharded.withColumnRenamed("src_shard", "shard")


def cut_counts(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each vertex's ``out_edges`` and ``cut_edges`` counts, from :func:`shard_edges` output."""
    counts = edges.groupBy(col("src").alias("id")).agg(
        count("*").alias("out_edges"), expr("count_if(shard <> dst_shard) AS cut_edges")
    )
    return assignments.join(counts, "id", "left").fillna(0, ["out_edges", "cut_edges"])


def _partition_with_adjacency(graph: Graph, shards: int, sweeps: int) -> Materialized:
    """Return ``(id, part, votes)`` after ``sweeps`` iterations, using one row per vote."""
    state = graph.ids.selectExpr(
        "id", f"int(pmod(xxhash64(id), {shards})) part", "0 AS sweep"
    )
    sizes, saved = [0] * shards, None
    with Adjacency(symmetrize_edges(graph.distinct_pairs())) as adjacency:
        scatter = adjacency.scatter()
        for _ in range(sweeps):
            if previous := saved:
                state, sizes[:] = saved.frame, _partition_sizes(saved.frame, shards)
            saved = adjacency.repeat(
                state, lambda df: _reassign_vertices(scatter(df), sizes), 1
            )
            if previous:
                previous.release()
    return saved


def _partition_with_blocks(blocks: Blocks, shards: int, sweeps: int) -> Materialized:
    """Run :func:`_partition_with_adjacency`'s algorithm on vote arrays, with identical draws."""

    def assign_shards(superstep: int, block: Block) -> dict[str, np.ndarray]:
        seeds = block.read("seeds")
        if not superstep:
            return {"part": seeds % shards}
        sizes = block.read("sizes").reshape(-1, shards).sum(axis=0) * (superstep > 1)
        vertices, parts, votes = block.count_votes(own_votes=0)
        hashes = _xxhash64_int32(
            seeds.view(np.uint64), np.full(block.size, superstep - 1)
        )[vertices]
        jitter = (_xxhash64_int32(hashes, parts) >> 11) / 2.0**53
        scores = (
            votes
            * np.array(_balance_weights(sizes.tolist()))[parts]
            * (1 + jitter / 100)
        )
        is_current = parts == block.read("labels")[vertices]
        scores[is_current & ((hashes >> 11) / 2.0**53 < INACTIVE_FRACTION)] = math.inf
        best_indices = argmax_per_vertex(vertices, scores)
        return {"part": parts[best_indices], "votes": votes[best_indices]}

    def send_votes(superstep: int, block: Block) -> list[BlockMessage]:
        parts = assign_shards(superstep, block)["part"]
        sizes = np.bincount(parts, minlength=shards)
        return block.cast_votes(parts) + block.tell_all("sizes", sizes)

    return blocks.loop(
        send_votes,
        assign_shards,
        f"id {blocks.id_type}, part int, votes bigint",
        limit=sweeps,
    )


def _partition_sizes(state: DataFrame, shards: int) -> list[int]:
    counts = dict(state.groupBy("part").count().collect())
    return [counts.get(part, 0) for part in range(shards)]


def _balance_weights(sizes: list[int]) -> list[float]:
    mean = max(sum(sizes), 1) / len(sizes)
    return [math.exp(-OVERLOAD_PENALTY * max(0, size / mean - 1)) for size in sizes]


def _reassign_vertices(messages: DataFrame, sizes: list[int]) -> DataFrame:
    """Choose each vertex's next ``part``, with its neighbour count in that shard as ``votes``."""
    weights = lit(_balance_weights(sizes))
    weighted_votes = (
        col("votes")
        * weights[col("part")]
        * (1 + _deterministic_uniform("id", "sweep", "part") / 100)
    )
    keep_current = col("is_own") & (
        _deterministic_uniform("id", "sweep") < INACTIVE_FRACTION
    )
    score = when(keep_current, math.inf).otherwise(weighted_votes)
    best_cols = (max_by(name, score).alias(name) for name in ("part", "votes"))
    return (
        messages.groupBy(expr("coalesce(dst, id) AS id"), "part", "sweep")
        .agg(count("dst").alias("votes"), expr("bool_or(dst IS NULL) AS is_own"))
        .groupBy("id")
        .agg(*best_cols, expr("max(sweep) + 1 AS sweep"))
    )


def _enforce_capacity(
    state: DataFrame, sizes: list[int], capacity: int, tiebreaker: Column | str = "id"
) -> DataFrame:
    """Return ``(id, part)``, rebalanced so that no shard exceeds ``capacity``.

    In each oversized shard, the vertices with the fewest votes move to shards with spare capacity.
    """
    excess = [max(0, size - capacity) for size in sizes]
    if not any(excess):
        return state.select("id", "part")
    num_to_move, offset = (
        lit(n)[col("part")] for n in (excess, [0, *accumulate(excess)])
    )
    cumulative_slots = lit(list(accumulate(max(0, capacity - size) for size in sizes)))
    target_shard = F.size(
        F.filter(cumulative_slots, lambda slots: slots < offset + col("position"))
    )
    rebalanced = with_row_numbers(
        state.filter(num_to_move > 0), ["part"], ["votes", tiebreaker]
    ).select(
        "id", when(col("position") <= num_to_move, target_shard).otherwise(col("part"))
    )
    return union_all([state.filter(num_to_move == 0).select("id", "part"), rebalanced])


def _deterministic_uniform(*keys: str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1), so that task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def _xxhash64_int32(seeds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute XXH64 of 32-bit ``values`` with ``seeds``, as in :func:`_deterministic_uniform`."""
    prime1, prime2, prime3, prime5 = map(np.uint64, _XXH64_PRIMES)
    acc = (seeds + prime5 + 4) ^ (values.astype(np.uint64) * prime1)
    acc = (acc << 23 | acc >> 41) * prime2 + prime3
    acc = (acc ^ acc >> 33) * prime2
    acc = (acc ^ acc >> 29) * prime3
    return acc ^ acc >> 32
