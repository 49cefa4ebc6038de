"""Reconstruct one shortest path per vertex, breaking ties by the smallest id sequence.

The input is the tight edges ``(src, dst)`` of a completed search, i.e. those on some optimal path.
Most vertices have only one incoming tight edge and need no tie-breaking. Their chains are
compressed by pointer jumping in a logarithmic number of steps. Id sequences are compared only at
forks (vertices with several incoming tight edges), and no other vertex's full path is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, size

from edgeloom.plans.adjacency import STEPS_PER_CHECKPOINT, Adjacency
from edgeloom.plans.joins import join_vertex_attributes, lookup_join
from edgeloom.plans.storage import Materialized, materialize
from edgeloom.plans.unions import union_all

# Number of chain segments concatenated in each pointer jumping step.
POINTER_JUMP_FACTOR = 4


class Routes(NamedTuple):
    """All selected paths, compressed into two DataFrames.

    ``forks(id, path)`` holds the source and the vertices with several incoming tight edges. Every
    other vertex is in ``legs(id, anchor, tail)``: its path is the anchor fork's path plus ``tail``.
    """

    forks: DataFrame
    legs: DataFrame

    def paths(self, vertices: DataFrame) -> DataFrame:
        """Return ``vertices`` with a ``path`` column, which is null for unreachable vertices."""
        with_anchors = vertices.join(self.legs, "id", "left").withColumn(
            "anchor", coalesce("anchor", "id")
        )
        return join_vertex_attributes(
            with_anchors, self.forks, "anchor", how="left"
        ).selectExpr(
            *vertices.columns,
            "coalesce(concat(anchor_path, tail), anchor_path) AS path",
        )

    def loads(self) -> DataFrame:
        """Return ``(src, dst, routes)``, exploding each fork's path only once for all its legs."""
        leg_counts = self.legs.groupBy(col("anchor").alias("id")).count()
        segments = [
            self.forks.join(leg_counts, "id", "left").selectExpr(
                "path", "1 + nvl(count, 0) AS routes"
            ),
            self.legs.selectExpr("array_prepend(tail, anchor)", "1L"),
        ]
        return edge_loads(union_all(segments))


def edge_loads(paths: DataFrame) -> DataFrame:
    """Return ``(src, dst, routes)``, summing ``routes`` over every ``path`` that uses the edge."""
    return (
        paths.selectExpr(
            "routes", "inline(arrays_zip(path, slice(path, 2, size(path))))"
        )
        .toDF("routes", "src", "dst")
        .filter("dst IS NOT NULL")
        .groupBy("src", "dst")
        .agg(F.sum("routes").alias("routes"))
    )


def select_best_routes(start: DataFrame, tight_edges: DataFrame, depth: int) -> Routes:
    """Select the best route to each vertex from the single ``id`` in ``start``.

    ``tight_edges`` must be deduplicated and materialized. All paths to a given vertex must have the
    same number of edges, which is at most ``depth``.
    """
    legs = _compress_chains(tight_edges, depth)
    forks = [start.selectExpr("id", "array(id) AS path")]
    if legs.metrics["into_forks"]:
        forks = _decide_forks(
            forks[0], legs.frame.filter("ways > 1"), legs.metrics["into_forks"]
        )
    return Routes(union_all(forks), legs.frame.filter("ways = 1").drop("ways"))


def _compress_chains(tight_edges: DataFrame, depth: int) -> Materialized:
    """Trace each incoming edge back to a fork, returning ``(id, ways, anchor, tail)``.

    ``ways`` is the vertex's in-degree in ``tight_edges``.
    """
    in_degrees = tight_edges.groupBy("dst").agg(F.count("*").alias("ways"))
    legs = lookup_join(tight_edges, in_degrees, "dst").selectExpr(
        "dst id", "ways", "src anchor", "array(dst) tail"
    )
    checkpoint, hops_covered = None, 1
    while checkpoint is None or hops_covered < depth:
        chains = legs.filter("ways = 1").drop("ways").toDF("anchor", "above", "head")
        for _ in range(POINTER_JUMP_FACTOR - 1):
            legs = lookup_join(legs, chains, "anchor", "left").selectExpr(
                "id",
                "ways",
                "nvl(above, anchor) AS anchor",
                "nvl(concat(head, tail), tail) tail",
            )
        metrics = {
            "into_forks": expr("count_if(ways > 1)"),
            "longest": F.max(size("tail")),
        }
        previous = checkpoint
        checkpoint = materialize(legs, **metrics)
        if previous:
            previous.release()
        legs = checkpoint.frame
        hops_covered = hops_covered * POINTER_JUMP_FACTOR
        if (checkpoint.metrics["longest"] or 0) < hops_covered:
            break
    return checkpoint


def _decide_forks(start: DataFrame, legs: DataFrame, count: int) -> list[DataFrame]:
    """Return ``(id, path)`` for ``start`` and the forks that ``legs`` end at, in several DataFrames.

    ``count`` is the number of rows in ``legs``. A fork waits until it has received a path on every
    incoming leg, forwards the smallest one once, and leaves the loop state at the next checkpoint.
    """
    received_sql = "sum(IF(dst IS NULL, arrived, 1))"
    expected_sql = "max(IF(dst IS NULL, awaited, ways))"
    aggregates = [
        expr("min(IF(dst IS NULL, path, concat(path, tail))) AS path"),
        expr(f"{received_sql} AS arrived"),
        expr(f"{expected_sql} AS awaited"),
        expr(f"count(dst) > 0 AND {received_sql} = {expected_sql} AS sends"),
    ]
    pending = start.selectExpr("*", "0L AS arrived", "0L AS awaited", "true AS sends")
    has_sent = expr("arrived = awaited AND NOT sends")
    resolved_parts = []
    metrics = {
        "decided": expr("sum(IF(arrived = awaited, awaited, 0))"),
        "leaving": F.sum(has_sent.cast("int") * col("awaited")),
    }
    edges = legs.selectExpr("anchor AS src", "id AS dst", "ways", "tail")
    with Adjacency(edges, edge_count=count) as adjacency:
        step = adjacency.superstep(aggregates, col("sends"))
        while True:
            state = adjacency.repeat(pending, step, STEPS_PER_CHECKPOINT, **metrics)
            if state.metrics["decided"] == count:
                return [
                    part.select("id", "path") for part in (*resolved_parts, state.frame)
                ]
            resolved_parts.append(state.frame.filter(has_sent))
            pending, count = (
                state.frame.filter(~has_sent),
                count - state.metrics["leaving"],
            )
