"""Adjacency lists, grouped by source once and reused for iterative message passing.

A superstep is ``state JOIN lists``, ``explode`` and ``GROUP BY receiver``. Its result is
partitioned by vertex id like the lists, so the next superstep's join is co-partitioned: the edges
are never reshuffled, and the only shuffle carries messages already combined on the map side.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode_outer,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from edgeloom.plans.joins import lookup_join
from edgeloom.plans.sizing import (
    ROW_BYTES,
    ROWS_PER_CORE,
    estimated_bytes,
    is_file_scan,
    is_small,
    parallelism,
    width_for,
)
from edgeloom.plans.storage import Materialized, checkpoint, materialize

MAX_ADJACENCY_LIST_LENGTH = 250_000
SHORTEST_SPLIT_LIST = 50_000
STEPS_PER_CHECKPOINT = 6
FEWEST_PARTITIONS = 2
# Approximate lower bound on the stored size of an edge.
STORED_EDGE_BYTES = 4

Step = Callable[[DataFrame], DataFrame]


class IterationState(NamedTuple):
    """The checkpointed state of a loop after ``steps`` supersteps."""

    steps: int
    state: Materialized


def own_state_value(value: Column | str) -> Column:
    """Return a superstep aggregate that reads ``value`` from the receiver's own state row."""
    return F.max(when(isnull("dst"), col(value) if isinstance(value, str) else value))


def sent(value: Column | str) -> Column:
    """Select ``value`` on each incoming edge of a superstep, for the caller to aggregate."""
    return when(isnotnull("dst"), col(value) if isinstance(value, str) else value)


def last(iterations: Iterable[IterationState]) -> IterationState:
    """Run a loop to completion and return its final state."""
    return deque(iterations, maxlen=1)[0]


class Adjacency:
    """The checkpointed and cached adjacency lists of a graph. Use it as a context manager.

    ``edges`` has non-null ``src`` and ``dst`` and any attributes that messages need. Each list
    also carries its vertex's ``out_degree`` and, for every attribute named in ``sum_columns``, the
    sum ``out_<attribute>`` over the vertex's edges.

    A hub, meaning a vertex with more than half a partition's share of the edges or more than
    ``MAX_ADJACENCY_LIST_LENGTH`` of them, has its list sharded across partitions. Its state is
    then replicated to each shard, at the cost of one extra vertex-sized shuffle per step.

    The partition count is derived from the number of edges and the estimated ``message_bytes``.
    Pass ``edge_count`` if it is already known.
    """

    def __init__(
        self,
        edges: DataFrame,
        sum_columns: Sequence[str] = (),
        message_bytes: int = ROW_BYTES,
        edge_count: int | None = None,
    ):
        cores = parallelism(edges.sparkSession)
        self._width_for = partial(width_for, cores, row_bytes=message_bytes)
        # Task overhead recurs in every superstep, so use few partitions for a small graph.
        estimated_edges = edge_count or estimated_bytes(edges) // STORED_EDGE_BYTES
        cores_needed = -(
            -estimated_edges * message_bytes // (ROWS_PER_CORE * ROW_BYTES)
        )
        self.partitions = min(self._width_for(0), max(FEWEST_PARTITIONS, cores_needed))
        self._attributes = [
            name for name in edges.columns if name not in ("src", "dst")
        ]
        self._hubs: Materialized | None = None
        self._keys = ["id"]
        sums = {
            "out_degree": expr("count(1)"),
            **{f"out_{c}": F.sum(c) for c in sum_columns},
        }

        edges = edges.withColumnRenamed("src", "id")
        self._lists = self._place_small(edges, sums) or self._place(edges, sums)
        self._sorted_lists = self._lists.frame.persist().hint("merge")

    def __enter__(self) -> Adjacency:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist the lists and delete their files. Checkpointed loop states stay readable."""
        self._lists.frame.unpersist()
        self._lists.release()
        if self._hubs:
            self._hubs.release()

    @property
    def lists(self) -> DataFrame:
        """The stored lists: ``id``, the array ``targets``, the totals and, with hubs, ``shard``."""
        return self._lists.frame

    @property
    def edges(self) -> DataFrame:
        """The lists exploded to one row per edge: ``src``, ``dst`` and the attributes."""
        return self.lists.select(col("id").alias("src"), self._unpack(col("targets")))

    def hot_targets(self) -> list:
        """Return the ids with more than half a partition's share of the incoming edges.

        The result therefore has fewer than two ids per partition.
        """
        edge_count = self._lists.metrics["edges"] or 0
        threshold = max(SHORTEST_SPLIT_LIST, edge_count / (2 * self.partitions))
        if edge_count <= threshold:
            return []
        hot_keys = self.edges.groupBy("dst").count().filter(col("count") > threshold)
        return [row["dst"] for row in hot_keys.collect()]

    def scatter(
        self, active: Column | None = None, stays: Column | None = None
    ) -> Step:
        """Return a function that emits each state row once per out-edge and once for the vertex.

        The rows have the state's columns, the totals, and the edge's ``dst`` and attributes,
        which are null on the vertex's own row. Only ``active`` vertices emit edge rows.
        Where ``stays`` is false, a sending vertex's own row is omitted, so it appears in the next
        state only if it receives a message.
        """
        targets = expr("array_append(targets, NULL)")
        if stays is not None:
            targets = when(stays, targets).otherwise(col("targets"))
        edge = self._unpack(targets if active is None else when(active, targets))
        all_columns = expr("*")

        def join_and_explode(state: DataFrame) -> DataFrame:
            return state.join(self._sorted_lists, self._keys, "left").select(
                all_columns, edge
            )

        if not self._hubs:
            return join_and_explode
        shard_counts = self._hubs.frame.select("id", "shards")
        shard = expr("explode(sequence(0, coalesce(shards, 1) - 1)) AS shard")
        is_first_shard_or_edge = expr("shard = 0 OR dst IS NOT NULL")

        def scatter_sharded(state: DataFrame) -> DataFrame:
            replicated = state.join(shard_counts, "id", "left").select(
                all_columns, shard
            )
            return join_and_explode(replicated).filter(is_first_shard_or_edge)

        return scatter_sharded

    def superstep(
        self,
        aggregates: Sequence[Column],
        active: Column | None = None,
        stays: Column | None = None,
    ) -> Step:
        """Return a function that computes the next state: ``id`` and the named ``aggregates``.

        The aggregates run over a vertex's own row and its incoming edges; see
        :func:`own_state_value` and :func:`sent`.
        """
        scatter = self.scatter(active, stays)
        receiver = expr("coalesce(dst, id) AS id")
        return lambda state: scatter(state).groupBy(receiver).agg(*aggregates)

    def save(self, state: DataFrame, **metrics: Column) -> Materialized:
        """Checkpoint ``state``, co-partitioned with the lists, and collect its ``metrics``."""
        return checkpoint(state, self.partitions, **metrics)

    def iterate(
        self,
        state: DataFrame,
        step: Step,
        *,
        limit: int | None = None,
        stride: int = STEPS_PER_CHECKPOINT,
        **metrics: Column,
    ) -> Iterator[IterationState]:
        """Apply ``step`` up to ``limit`` times, checkpointing every ``stride`` steps.

        Each checkpoint is yielded with its ``metrics`` and deleted once the next one is
        complete. At least one checkpoint is yielded, and the last one is retained.
        """
        completed, previous = 0, None
        while previous is None or limit is None or completed < limit:
            steps = stride if limit is None else min(stride, limit - completed)
            for _ in range(steps):
                state = step(state)
            current = self.save(state, **metrics)
            if previous:
                previous.release()
            completed = completed + steps
            previous = current
            state = current.frame
            yield IterationState(completed, current)

    def settle(
        self, state: DataFrame, step: Step, active: Column, **options
    ) -> Iterator[IterationState]:
        """Run :meth:`iterate` until no row is ``active``; the ``active`` metric counts them."""
        for iteration in self.iterate(state, step, active=count_if(active), **options):
            yield iteration
            if not iteration.state.metrics["active"]:
                return

    def repeat(
        self, state: DataFrame, step: Step, num_steps: int, **metrics: Column
    ) -> Materialized:
        """Apply ``step`` exactly ``num_steps`` times and return the final state."""
        return last(self.iterate(state, step, limit=num_steps, **metrics)).state

    def _longest_list(self, edge_count: int) -> int:
        half_partition_size = math.ceil(edge_count / (2 * self.partitions))
        return max(
            SHORTEST_SPLIT_LIST, min(MAX_ADJACENCY_LIST_LENGTH, half_partition_size)
        )

    def _place_small(
        self, edges: DataFrame, sums: dict[str, Column]
    ) -> Materialized | None:
        """Group edges that fit in one task without counting them; return ``None`` on a hub."""
        if not is_small(edges):
            return None
        lists = self._group(edges, sums)
        if not lists.rows or lists.metrics["longest"] <= self._longest_list(
            lists.metrics["edges"]
        ):
            return lists
        lists.release()
        return None

    def _place(self, edges: DataFrame, sums: dict[str, Column]) -> Materialized:
        """Build the lists, deriving the partition count from the edge count and sharding hubs."""
        temp_tables = [] if is_file_scan(edges) else [materialize(edges)]
        edges, edge_count = (
            (temp_tables[0].frame, temp_tables[0].rows)
            if temp_tables
            else (edges, edges.count())
        )
        self.partitions = self._width_for(edge_count)
        max_length = self._longest_list(edge_count)
        hubs = materialize(
            edges.groupBy("id")
            .agg(*(total.alias(name) for name, total in sums.items()))
            .withColumn("shards", ceil(col("out_degree") / max_length).cast("int"))
            .filter("shards > 1")
        )
        if hubs.rows:
            self._hubs, self._keys = hubs, ["id", "shard"]
            sums = {name: coalesce(F.max(name), total) for name, total in sums.items()}
            # Row ids of a stored table are stable across retries and also spread duplicate edges.
            salted = edges.withColumn("shard", F.hash(monotonically_increasing_id()))
            shard = expr("pmod(shard, coalesce(shards, 1))")
            edges = lookup_join(salted, hubs.frame, "id", "left").withColumn(
                "shard", shard
            )
            if not is_small(hubs.frame):
                # Without a broadcast, the join needs adaptive execution to split skewed partitions.
                temp_tables.append(materialize(edges))
                edges = temp_tables[-1].frame
        else:
            temp_tables.append(hubs)
        lists = self._group(edges, sums)
        for table in temp_tables:
            table.release()
        return lists

    def _group(self, edges: DataFrame, sums: dict[str, Column]) -> Materialized:
        target = struct("dst", *self._attributes) if self._attributes else col("dst")
        lists = (
            edges.repartition(self.partitions, *self._keys)
            .groupBy(*self._keys)
            .agg(
                collect_list(target).alias("targets"),
                *(total.alias(name) for name, total in sums.items()),
            )
            .sortWithinPartitions(*self._keys)
        )
        length = size("targets")
        return checkpoint(
            lists, self.partitions, edges=F.sum(length), longest=F.max(length)
        )

    def _unpack(self, targets: Column) -> Column:
        if self._attributes:
            return inline_outer(targets)
        return explode_outer(targets).alias("dst")
