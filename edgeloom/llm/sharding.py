"""Deterministic shuffling into shards with equal row counts, using built-in Spark functions.

Rows are numbered in key order, and the numbers are permuted by a keyed Feistel network with cycle
walking (Black and Rogaway, 2002). A row's position can be computed from its row number and vice
versa, so the permutation is never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from edgeloom.llm.tasks import working_name
from edgeloom.plans.storage import materialize

# monotonically_increasing_id() has the row number in these low bits and the partition id above.
_ROW_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``0, ..., size - 1``, determined by ``seed``."""

    size: int
    seed: int = 0
    stages: int = 6

    def forward(self, index: Column) -> Column:
        """Return the permuted position of ``index``."""
        return self._walk(index, self._network(range(self.stages), +1))

    def backward(self, position: Column) -> Column:
        """Return the original index at ``position``; the inverse of :meth:`forward`."""
        return self._walk(position, self._network(range(self.stages)[::-1], -1))

    @property
    def _side(self) -> int:
        """The radix of the network, which permutes the two-digit numbers in this base."""
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _network(self, stages: Sequence[int], sign: int) -> Callable[[Column], Column]:
        """Build the Feistel network.

        Even stages add a hash of the low digit to the high digit, and odd stages do the reverse.
        """
        radix = lit(self._side).cast("bigint")
        seed = lit(self.seed).cast("bigint")

        def apply_stage(value: Column, stage: Column) -> Column:
            high = call_function("div", value, radix)
            low = value % radix

            def add_hash(digit: Column, other: Column) -> Column:
                return pmod(
                    digit + sign * (xxhash64(seed, stage, other) % radix), radix
                )

            return when(stage % 2 == 0, add_hash(high, low) * radix + low).otherwise(
                high * radix + add_hash(low, high)
            )

        return lambda value: aggregate(
            lit(list(stages)), value.cast("bigint"), apply_stage
        )

    def _walk(self, start: Column, permute: Callable[[Column], Column]) -> Column:
        """Apply ``permute`` until the value is below ``size`` again (cycle walking).

        A cycle visits each out-of-range value at most once, so their count bounds the extra steps.
        There are fewer than ``2 * sqrt(size)`` of them, and at most that many rows need to walk.
        """
        extra_steps = array_repeat(lit(0), lit(self._side**2 - self.size))

        def advance(value: Column, _step: Column) -> Column:
            return when(value < self.size, value).otherwise(permute(value))

        def walk_into_range(initial: Column) -> Column:
            walked = aggregate(extra_steps, initial, advance)
            return when(initial < self.size, initial).otherwise(walked)

        return transform(array(permute(start)), walk_into_range)[0]


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, all zero-based and contiguous.

    Shard sizes differ by at most one row. The result depends only on the data and ``seed``, not on
    the physical layout: rows are numbered by ``order_by``, nulls first, with ties broken by the
    other columns. Duplicate rows each get their own slot, and empty input gives empty output.
    Existing columns with any of the three names are overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, num_rows = number_rows(df, order_by, "row_number")
    position_col = working_name("position")
    return (
        numbered_df.withColumn(
            position_col, FeistelPermutation(num_rows, seed).forward(col("row_number"))
        )
        .withColumn("shard", expr(f"int({position_col} % {shards})"))
        .withColumn("slot", expr(f"{position_col} DIV {shards}"))
        .drop(position_col)
    )


def row_number_at(
    shard: Column, slot: Column, num_rows: int, shards: int, seed: int = 0
) -> Column:
    """Return the row number that :func:`assign_shards` maps to ``shard`` and ``slot``."""
    return FeistelPermutation(num_rows, seed).backward(
        slot.cast("bigint") * shards + shard
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files partitioned by shard and sorted by slot. ``path`` must not exist.

    A large shard is written by multiple tasks, each handling a range of slots.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with zero-based row numbers in ``output_col``, and its row count.

    Sorted range partitions are numbered independently and materialized, so task retries cannot
    change the numbering. The table of start offsets has one row per partition and is broadcast.
    """
    hash_col, salt_col, id_col, partition_col, offset_col = map(
        working_name, ("row", "copy", "n", "part", "start")
    )
    # Avoid skew: the row hash spreads a hot key, and the input partition id spreads duplicate rows.
    salted_df = df.withColumns(
        {hash_col: xxhash64(to_json(struct("*"))), salt_col: spark_partition_id()}
    )
    sort_cols = [*order_by, hash_col, salt_col]
    sorted_df = (
        salted_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(hash_col, salt_col)
    )
    materialized = materialize(
        sorted_df.withColumn(id_col, monotonically_increasing_id())
    )
    partitioned_df = materialized.frame.withColumn(
        partition_col, shiftright(id_col, _ROW_BITS)
    )
    running_total = F.sum("count").over(Window.orderBy(partition_col))
    offsets_df = (
        partitioned_df.groupBy(partition_col)
        .count()
        .select(partition_col, (running_total - col("count")).alias(offset_col))
    )
    numbered_df = partitioned_df.join(broadcast(offsets_df), partition_col).withColumn(
        output_col, col(offset_col) + col(id_col).bitwiseAND(2**_ROW_BITS - 1)
    )
    return numbered_df.drop(id_col, partition_col, offset_col), materialized.rows
