"""Jobs on social and link graphs stored as Parquet tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from edgeloom.graph import Graph, build_graph
from edgeloom.jobs.output import (
    commit_staged_table,
    preview_graph,
    publish_table,
    write_table,
)
from edgeloom.operators import history, partitioning
from edgeloom.operators.changes import is_valid_change, classify_merge_outcomes
from edgeloom.operators.pagerank import (
    ITERATIONS,
    RESET_PROBABILITY,
    resumable_pagerank,
)
from edgeloom.operators.pagerank import pagerank as rank_vertices
from edgeloom.operators.title_search import top_k_per_word, build_title_index
from edgeloom.sources.tables import build_social_graph


def social_graph(
    spark: SparkSession, *, people: str, relationships: str, output: str
) -> DataFrame:
    """Build, write and preview a social property graph, and return its vertices and edges."""
    input_graph = build_social_graph(
        spark.read.parquet(people), spark.read.parquet(relationships)
    )
    graph = Graph(
        write_table(input_graph.vertices, output, "vertices"),
        write_table(input_graph.edges, output, "edges"),
    )
    preview_graph(graph)
    vertices = graph.vertices.selectExpr("'vertex' AS element", "*")
    edges = graph.edges.selectExpr("'edge' AS element", "*")
    return vertices.unionByName(edges, allowMissingColumns=True)


def pagerank(
    spark: SparkSession,
    *,
    vertices: str,
    edges: str,
    output: str,
    iterations: int = ITERATIONS,
    reset_prob: float = RESET_PROBABILITY,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Write the PageRank of every vertex, resuming from any checkpoint in the output directory."""
    graph = build_graph(spark.read.parquet(vertices), spark.read.parquet(edges))
    checkpoint_dir = f"{output}/progress"
    ranks_df = resumable_pagerank(
        graph, checkpoint_dir, iterations, reset_prob, stop_after
    )
    if ranks_df is None:
        print(f"Stopped early; progress is saved in {checkpoint_dir}")
        return None
    return write_table(ranks_df, output, "ranks")


def merge_link_changes(
    spark: SparkSession, *, links: str, changes: str, output: str
) -> DataFrame:
    """Merge a link change feed into an edge table and quarantine invalid changes.

    ``links`` may point to the merged table from a previous run with the same ``output``. That table
    is replaced only once the new one is fully written, so a failed run is always safe to retry.
    """
    commit_staged_table(spark, output, "links")
    changes_df = spark.read.parquet(changes)
    invalid_df = write_table(
        changes_df.filter(~is_valid_change()).distinct(), output, "quarantine"
    )
    print(f"{invalid_df.count()} invalid changes are in {output}/quarantine")
    outcomes_df = write_table(
        classify_merge_outcomes(spark.read.parquet(links), changes_df),
        output,
        "outcomes",
    )
    active_df = outcomes_df.filter("outcome IN ('kept', 'inserted')")
    publish_table(active_df.select("src", "dst"), output, "links")
    return outcomes_df


def link_history(
    spark: SparkSession,
    *,
    links: str,
    changes: str,
    output: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write each link's validity intervals and, optionally, a point-in-time snapshot.

    The snapshot is written only if ``as_of`` is given. A naive ``as_of`` is interpreted as UTC.
    """
    intervals_df = history.link_history(
        spark.read.parquet(links), spark.read.parquet(changes)
    )
    history_df = write_table(intervals_df, output, "history")
    if as_of is not None:
        snapshot_time = as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)
        write_table(
            history.links_as_of(history_df, snapshot_time), output, "links_as_of"
        )
    return history_df


def title_search(
    spark: SparkSession, *, vertices: str, edges: str, output: str
) -> DataFrame:
    """Write an inverted index of vertex names and return the top ten per word by PageRank."""
    names_df = spark.read.parquet(vertices).select("id", "name")
    ranks_df = rank_vertices(
        build_graph(names_df.select("id"), spark.read.parquet(edges))
    )
    return top_k_per_word(
        write_table(build_title_index(names_df, ranks_df), output, "index")
    )


def partition_graph(
    spark: SparkSession, *, vertices: str, edges: str, output: str, shards: int
) -> DataFrame:
    """Partition a graph into balanced shards with a small edge cut and write them."""
    graph = build_graph(
        spark.read.parquet(vertices).select("id"), spark.read.parquet(edges)
    )
    vertices_df = write_table(
        partitioning.partition_graph(graph, shards), output, "vertices", "shard"
    )
    edges_df = write_table(
        partitioning.shard_edges(graph, vertices_df), output, "edges", "shard"
    )
    counts_df = write_table(
        partitioning.cut_counts(vertices_df, edges_df), output, "cut_counts"
    )
    totals_df = counts_df.groupBy("shard").agg(
        count("*"), F.sum("out_edges"), F.sum("cut_edges")
    )
    total_edges = total_cut_edges = 0
    for shard, num_vertices, out_edges, cut_edges in sorted(totals_df.collect()):
        print(f"Shard {shard}: {num_vertices} vertices, {out_edges} edges")
        total_edges = total_edges + out_edges
        total_cut_edges = total_cut_edges + cut_edges
    print(f"{total_cut_edges / max(total_edges, 1):.1%} of the edges are cut")
    return counts_df
