"""Jobs on a link graph that is dumped as a vertex text file and an edge text file."""

from __future__ import annotations

import reprlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, when

from edgeloom.graph import Graph, build_graph
from edgeloom.jobs.output import PREVIEW_ROWS, preview_graph, write_table
from edgeloom.operators.pagerank import (
    DAMPINGS,
    ITERATIONS,
    PageRankRunner,
    damping_sweep,
)
from edgeloom.operators.rank_statistics import rank_distribution_stats
from edgeloom.operators.rank_tuning import MAX_ITERATIONS, stability_and_sweep
from edgeloom.plans.joins import join_vertex_attributes, lookup_join
from edgeloom.plans.storage import materialize
from edgeloom.sources import graph_text
from edgeloom.sources.graph_text import BLANK, LOADED, MALFORMED
from edgeloom.sources.rank_files import (
    read_rank_distributions,
    write_rank_distributions,
)


def link_ranking(
    spark: SparkSession,
    *,
    vertex_file: str,
    edge_file: str,
    output: str,
    top: int = 10,
    max_iterations: int = MAX_ITERATIONS,
    sweep_iterations: int = ITERATIONS,
    dampings: Sequence[float] = DAMPINGS,
) -> DataFrame:
    """Find the iteration where the top-k ranking converges, then write damping sweep ranks."""
    graph = _load_graph(spark, vertex_file, edge_file)
    with PageRankRunner(graph, on_numbers=True) as runner:
        preview_edges = runner.adjacency.edges.limit(PREVIEW_ROWS + 1)
        preview_graph(
            Graph(
                graph.vertices,
                runner.restore(runner.restore(preview_edges, "src"), "dst"),
            )
        )
        tuning = stability_and_sweep(
            runner, top, max_iterations, dampings, sweep_iterations
        )
    top_ranks_df = write_table(tuning.listing, output, "top_by_iteration")
    if tuning.stable_iteration is None:
        print(f"The top {top} does not settle within {max_iterations} iterations")
    else:
        print(f"The top {top} settles at iteration {tuning.stable_iteration}")
        top_ranks_df.filter("is_stable").orderBy("position").show(top)
    write_rank_distributions(tuning.sweep, output)
    return top_ranks_df


def dump_to_rank_stats(
    spark: SparkSession,
    *,
    vertex_file: str,
    edge_file: str,
    output: str,
    iterations: int = ITERATIONS,
    dampings: Sequence[float] = DAMPINGS,
) -> DataFrame:
    """Write the ranks of a damping sweep, then compute statistics from the written files."""
    sweep = damping_sweep(
        _load_graph(spark, vertex_file, edge_file), dampings, iterations
    )
    ranks_dir = write_rank_distributions(sweep, output)
    stats_df = rank_distribution_stats(read_rank_distributions(spark, ranks_dir))
    return write_table(stats_df, output, "statistics")


def import_dump(
    spark: SparkSession, *, vertex_file: str, edge_file: str, output: str
) -> DataFrame:
    """Load vertex and edge tables from text, quarantine bad lines and count lines by outcome."""
    vertex_text = graph_text.read_lines(spark, vertex_file)
    edge_text = graph_text.read_lines(spark, edge_file)
    vertex_lines = materialize(_validate_vertex_lines(vertex_text)).frame
    vertices = write_table(
        graph_text.loaded(vertex_lines).select("id", "name"), output, "vertices"
    )
    edge_lines = materialize(_validate_edge_lines(edge_text, vertices)).frame
    write_table(graph_text.loaded(edge_lines).select("src", "dst"), output, "edges")

    lines_df = vertex_lines.selectExpr("'vertex' AS kind", "outcome", "line").union(
        edge_lines.selectExpr("'edge'", "outcome", "line")
    )
    write_table(
        lines_df.filter(~col("outcome").isin(LOADED, BLANK)), output, "quarantine"
    )
    counts_df = lines_df.groupBy("kind", "outcome").agg(count("*").alias("line_count"))
    return write_table(counts_df, output, "line_counts")


def _load_graph(spark: SparkSession, vertex_file: str, edge_file: str) -> Graph:
    """Parse both files once, reporting malformed lines instead of failing on them."""
    tables = []
    for path, parse in (
        (vertex_file, graph_text.parse_vertex_lines),
        (edge_file, graph_text.parse_edge_lines),
    ):
        malformed_line = when(col("outcome") == MALFORMED, col("line"))
        lines_df = parse(graph_text.read_lines(spark, path)).withColumn(
            "line", malformed_line
        )
        parsed = materialize(lines_df, malformed=count("line"), example=F.min("line"))
        if malformed_count := parsed.metrics["malformed"]:
            example = reprlib.repr(parsed.metrics["example"])
            print(
                f"Skipped {malformed_count} malformed lines in {path}, such as {example}"
            )
        tables.append(graph_text.loaded(parsed.frame).drop("line", "outcome"))
    return build_graph(*tables)


def _validate_vertex_lines(lines_df: DataFrame) -> DataFrame:
    """Flag duplicate ids so that only the smallest name loads, once even if lines are identical."""
    parsed_df = graph_text.parse_vertex_lines(lines_df)
    numbered_df = materialize(
        parsed_df.withColumn("number", monotonically_increasing_id())
    ).frame
    first_per_id_df = (
        graph_text.loaded(numbered_df)
        .groupBy("id")
        .agg(expr("min(struct(name, number)).number AS chosen"))
    )
    outcome = expr("IF(number <> chosen, 'repeated_id', outcome)")
    return lookup_join(numbered_df, first_per_id_df, "id", "left").withColumn(
        "outcome", outcome
    )


def _validate_edge_lines(lines_df: DataFrame, vertices: DataFrame) -> DataFrame:
    known_ids = vertices.selectExpr("id", "true AS known")
    is_dangling = f"outcome = '{LOADED}' AND (src_known IS NULL OR dst_known IS NULL)"
    return (
        join_vertex_attributes(
            graph_text.parse_edge_lines(lines_df), known_ids, "src", "dst", how="left"
        )
        .selectExpr(
            "line",
            "src",
            "dst",
            f"IF({is_dangling}, 'unknown_end', outcome) AS outcome",
        )
        .withColumn("line", when(col("outcome") != LOADED, col("line")))
    )
