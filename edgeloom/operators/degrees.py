"""Vertex degrees, degree distributions and missing edge targets."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from edgeloom.graph import Graph
from edgeloom.plans.joins import join_vertex_attributes
from edgeloom.plans.sizing import with_bounded_partition_size
from edgeloom.plans.storage import materialize
from edgeloom.plans.unions import union_all


def degrees(graph: Graph) -> DataFrame:
    """Return ``(id, in_degree, out_degree)`` for every vertex. A self-loop adds one to each."""
    endpoints = graph.edges.selectExpr(
        "stack(2, src, 0L, 1L, dst, 1L, 0L) AS (id, incoming, outgoing)"
    )
    degree_counts = (
        endpoints.union(graph.vertices.selectExpr("id", "0L", "0L"))
        .groupBy("id")
        .agg(
            F.sum("incoming").alias("in_degree"), F.sum("outgoing").alias("out_degree")
        )
    )
    return materialize(
        with_bounded_partition_size(degree_counts), degree_counts.sparkSession
    ).frame


def classify_by_degree(graph: Graph) -> DataFrame:
    """Return :func:`degrees` with a ``kind``: isolated, orphan (no in-edges), dead_end, linked."""
    return degrees(graph).selectExpr(
        "*",
        """CASE WHEN in_degree = 0 AND out_degree = 0 THEN 'isolated'
                WHEN in_degree = 0 THEN 'orphan'
                WHEN out_degree = 0 THEN 'dead_end'
                ELSE 'linked' END AS kind""",
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Return ``(direction, degree, vertices, share_at_least)`` per distinct in- and out-degree."""
    counts = (
        degrees(graph)
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("vertices"))
    )
    # E edges allow only about sqrt(2E) distinct degrees, which bounds the window partition size.
    direction_window = Window.partitionBy("direction")
    cumulative_count = F.sum("vertices").over(direction_window.orderBy(desc("degree")))
    return counts.withColumn(
        "share_at_least", cumulative_count / F.sum("vertices").over(direction_window)
    )


def find_max_in_degree_vertex(graph: Graph) -> Any:
    """Return the id with the highest in-degree, or ``None`` if the graph has no vertices.

    Ties are broken by the smallest id.
    """
    in_edges = graph.edges.selectExpr("dst AS id", "1 AS links")
    top_row = (
        union_all([in_edges, graph.vertices.selectExpr("id", "0")])
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
        .orderBy(desc("links"), "id")
        .first()
    )
    return top_row["id"] if top_row else None


def find_missing_targets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(id, link_count, linkers)`` for each ``dst`` in raw ``edges`` that is not a vertex.

    ``link_count`` counts all rows that reference the target, and ``linkers`` counts the distinct
    known vertices that link to it.
    """
    ids = vertices.select("id").filter("id IS NOT NULL").distinct()
    dangling_edges = (
        join_vertex_attributes(
            edges.filter("dst IS NOT NULL"), ids, "dst", how="left_anti"
        )
        .groupBy("src", "dst")
        .agg(count("*").alias("links"))
    )
    return (
        join_vertex_attributes(
            dangling_edges, ids.withColumn("listed", lit(True)), "src", how="left"
        )
        .groupBy(col("dst").alias("id"))
        .agg(F.sum("links").alias("link_count"), count("src_listed").alias("linkers"))
    )
