"""Jobs on a weighted graph stored as Parquet: nodes ``(id, val)``, arcs ``(src, dst, weight)``.

Where a job takes a ``source``, it defaults to the smallest node id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import Graph, fill_missing_vertices
from edgeloom.jobs.output import write_report, write_table
from edgeloom.operators import backbone, paths, reports
from edgeloom.operators.propagation import propagate_max
from edgeloom.plans.storage import materialize
from edgeloom.sources.tables import min_vertex_id, build_weighted_graph


def max_value(spark: SparkSession, *, nodes: str, arcs: str) -> DataFrame:
    """Propagate node values along the arcs until convergence and report the maximum."""
    graph = build_weighted_graph(spark.read.parquet(nodes), spark.read.parquet(arcs))
    report_df = materialize(
        reports.max_value_report(propagate_max(graph, "val"), "val")
    ).frame
    print(report_df.first()["line"] or "No vertex has a value")
    return report_df


def cost_report(
    spark: SparkSession,
    *,
    nodes: str,
    arcs: str,
    labels: str,
    output: str,
    source: int | None = None,
) -> DataFrame:
    """Write a labeled report of the shortest-path cost from the source to every vertex."""
    graph, source = _load_graph(spark, nodes, arcs, output, source)
    costs_df = paths.shortest_path_costs(graph, source)
    return write_report(
        reports.cost_report(costs_df, spark.read.parquet(labels), source), output
    )


def path_report(
    spark: SparkSession,
    *,
    nodes: str,
    arcs: str,
    labels: str,
    output: str,
    source: int | None = None,
) -> DataFrame:
    """Write the shortest path from the source to every vertex as a sequence of vertex labels."""
    graph, source = _load_graph(spark, nodes, arcs, output, source)
    paths_df = paths.shortest_paths(graph, source)
    return write_report(
        reports.path_report(paths_df, spark.read.parquet(labels), source), output
    )


def shortest_paths(
    spark: SparkSession,
    *,
    nodes: str,
    arcs: str,
    output: str,
    source: int | None = None,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Write shortest paths as id sequences, resuming from any checkpoint in the output path."""
    graph, source = _load_graph(spark, nodes, arcs, output, source)
    checkpoint_dir = f"{output}/progress"
    paths_df = paths.resumable_shortest_paths(
        graph, source, checkpoint_dir, stop_after=stop_after
    )
    if paths_df is None:
        print(f"Stopped early; progress is saved in {checkpoint_dir}")
        return None
    return write_table(paths_df, output, "routes")


def route_backbone(spark: SparkSession, *, arcs: str, output: str) -> DataFrame:
    """Write the arcs that have no cheaper indirect path, preserving all shortest-path costs."""
    classified_df = write_table(
        backbone.route_backbone(spark.read.parquet(arcs)), output, "verdicts"
    )
    backbone_df = write_table(
        classified_df.filter("kept").select("src", "dst", "weight"), output, "backbone"
    )
    print(
        f"{backbone_df.count()} of {classified_df.count()} pairs are kept in {output}/backbone"
    )
    return classified_df


def _load_graph(
    spark: SparkSession, nodes: str, arcs: str, output: str, source: int | None
) -> tuple[Graph, int | None]:
    """Return the graph and source vertex, quarantining and reporting arcs with invalid weights."""
    node_ids = spark.read.parquet(nodes).select("id")
    graph = fill_missing_vertices(node_ids, spark.read.parquet(arcs))
    invalid_df = write_table(
        graph.edges.filter(~paths.is_valid_weight("weight")), output, "unusable_arcs"
    )
    print(
        f"{invalid_df.count()} arcs with a null or negative weight are in {output}/unusable_arcs"
    )
    return paths.drop_unusable_edges(graph), (
        min_vertex_id(node_ids) if source is None else source
    )
