"""Message passing with user-defined logic, written as column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from edgeloom.graph import Graph, triplets
from edgeloom.plans.adjacency import Adjacency
from edgeloom.plans.storage import checkpoint, drop_size_estimate

MergeFunction = Callable[[Column], Column]


def aggregate_messages(graph: Graph, send: Column, merge: MergeFunction) -> DataFrame:
    """Send at most one message along each edge and aggregate the messages by destination vertex.

    ``send`` reads the structs ``src``, ``edge`` and ``dst``; null sends nothing. ``merge`` is an
    aggregate function such as ``F.max``. Returns ``(id, msg, messages)`` for each receiver, where
    ``messages`` is the number of messages it received.
    """
    return _send_and_aggregate(
        triplets(graph).withColumn("id", col("edge.dst")), send, merge
    )


def pregel(
    graph: Graph,
    initial: Column,
    send: Column,
    merge: MergeFunction,
    update: Column,
    max_iter: int | None = None,
) -> DataFrame:
    """Run a vertex program in supersteps until no message is sent or ``max_iter`` is reached.

    ``initial`` computes each vertex's ``state`` from its columns. ``send`` and ``merge`` are as in
    :func:`aggregate_messages`, with ``src.state`` and ``dst.state`` also available. ``update``
    computes a receiver's new state from its columns, ``state`` and ``msg``. All vertices are active
    in the first superstep; after that, only those that received a message in the previous one.

    Returns ``(id, state, last_change)``, where ``last_change`` is the last superstep (1-based)
    that changed the state, or 0 if it never changed.

    Edges and vertices are partitioned once. Each superstep shuffles the out-edges of active
    vertices by destination, with only the fields that ``send`` reads. The few hot destinations are
    broadcast instead to avoid skew. Programs that only propagate a minimum or maximum do not need
    the destination's state, and run faster with
    :func:`edgeloom.operators.propagation.propagate_until_converged`.
    """
    if max_iter is not None and max_iter < 0:
        raise ValueError(f"max_iter must not be negative, got {max_iter}")
    initial_state = graph.vertices.withColumns(
        {"state": initial, "last_change": lit(0), "_active": lit(True)}
    )
    src_cols, edge_cols, dst_cols = _fields_read_by(send, initial_state, graph.edges)
    with Adjacency(graph.edges.select("src", "dst", *edge_cols)) as adjacency:
        scatter = adjacency.scatter()
        hot_ids = adjacency.hot_targets()
        partitioned = initial_state.repartition(
            adjacency.partitions, "id"
        ).sortWithinPartitions("id")
        state = checkpoint(partitioned, adjacency.partitions)
        for superstep in count(1) if max_iter is None else range(1, max_iter + 1):
            vertices = drop_size_estimate(state.frame)
            outgoing = scatter(
                vertices.filter("_active").select("id", *src_cols)
            ).filter("dst IS NOT NULL")
            incoming = outgoing.drop("id").withColumnRenamed("dst", "id")
            targets, is_hot = vertices.select("id", *dst_cols), col("id").isin(hot_ids)
            inboxes = _send_and_aggregate(
                incoming.filter(~is_hot).join(targets, "id"), send, merge
            )
            received = vertices.join(inboxes, "id", "left")
            if hot_ids:
                hot_triplets = incoming.join(broadcast(targets.filter(is_hot)), "id")
                received = _merge_inboxes(
                    received, _send_and_aggregate(hot_triplets, send, merge)
                )
            previous, updated = state, _apply_vertex_update(received, update, superstep)
            state = checkpoint(
                updated, adjacency.partitions, active=count_if("_active")
            )
            previous.release()
            if not state.metrics["active"]:
                break
    return state.frame.select("id", "state", "last_change")


def _fields_read_by(
    send: Column, vertices: DataFrame, edges: DataFrame
) -> list[list[Column]]:
    """Return ``src``, ``edge`` and ``dst`` structs pruned to the fields that ``send`` reads.

    Each struct is wrapped in a list, which is empty if the struct is unused. The fields come from
    Spark's schema pruning on a planned Parquet scan, which works even without input files.
    """
    struct_schemas = {
        "src": vertices.schema,
        "edge": edges.schema,
        "dst": vertices.schema,
    }
    schema = StructType()
    for name, fields in struct_schemas.items():
        schema.add(name, fields)
    probe = vertices.sparkSession.read.schema(schema).parquet().select(send)
    scan = probe._jdf.queryExecution().sparkPlan().collectLeaves().head()
    pruned = StructType.fromJson(json.loads(scan.requiredSchema().json()))
    return [
        (
            [struct(*pruned[name].dataType.names).alias(name)]
            if name in pruned.names
            else []
        )
        for name in struct_schemas
    ]


def _merge_inboxes(received: DataFrame, inboxes: DataFrame) -> DataFrame:
    joined = received.join(inboxes.toDF("id", "_msg", "_messages"), "id", "left")
    merged = {name: coalesce(name, f"_{name}") for name in ("msg", "messages")}
    return joined.withColumns(merged).drop("_msg", "_messages")


def _apply_vertex_update(
    vertices: DataFrame, update: Column, superstep: int
) -> DataFrame:
    has_messages = isnotnull("messages")
    new_state = when(has_messages, update).otherwise(col("state"))
    is_unchanged = new_state.eqNullSafe(col("state"))
    updates = {
        "state": new_state,
        "last_change": when(is_unchanged, col("last_change")).otherwise(superstep),
        "_active": has_messages,
    }
    return vertices.withColumns(updates).drop("msg", "messages")


def _send_and_aggregate(
    edge_triplets: DataFrame, send: Column, merge: MergeFunction
) -> DataFrame:
    return (
        edge_triplets.select("id", send.alias("msg"))
        .filter("msg IS NOT NULL")
        .groupBy("id")
        .agg(merge(col("msg")).alias("msg"), F.count("*").alias("messages"))
    )
