"""Helpers for previewing and writing job output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import Graph
from edgeloom.plans import files

PREVIEW_ROWS = 20


def preview_graph(graph: Graph) -> None:
    """Print the first rows of the edge and vertex tables."""
    graph.edges.show(PREVIEW_ROWS)
    graph.vertices.show(PREVIEW_ROWS)


def write_table(
    frame: DataFrame, output: str, name: str, *partition_cols: str
) -> DataFrame:
    """Overwrite the Parquet table ``<output>/<name>`` with ``frame`` and read it back.

    The table is partitioned by ``partition_cols``, if any.
    """
    path = f"{output}/{name}"
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_cols).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def publish_table(frame: DataFrame, output: str, name: str) -> None:
    """Replace the table ``<output>/<name>`` with ``frame``, which may be derived from that table.

    The new table is written to a staging directory and marked complete before the swap, so a failed
    write loses no data. The previous version is kept as ``<output>/<name>_versions/before-N``.
    """
    spark = frame.sparkSession
    versions_dir = f"{output}/{name}_versions"
    version = (
        max(files.list_folder_numbers(spark, versions_dir, "staged-"), default=0) + 1
    )
    files.write_once(frame, f"{versions_dir}/staged-{version}")
    commit_staged_table(spark, output, name)


def commit_staged_table(spark: SparkSession, output: str, name: str) -> None:
    """Swap in the latest table staged by :func:`publish_table`, if complete and still pending."""
    path = f"{output}/{name}"
    versions_dir = f"{output}/{name}_versions"
    version = max(files.list_folder_numbers(spark, versions_dir, "staged-"), default=0)
    if staged_path := files.find_committed_table(
        spark, f"{versions_dir}/staged-{version}"
    ):
        if files.exists(spark, path):
            files.rename(spark, path, f"{versions_dir}/before-{version}")
        files.rename(spark, staged_path, path)


def write_report(report_df: DataFrame, output: str) -> DataFrame:
    """Write a report to ``<output>/table`` and its text lines, sorted by id, to ``<output>/lines``.

    The sort is global, so reading the part files in name order gives ascending ids.
    """
    table_df = write_table(report_df, output, "table")
    lines_df = table_df.filter("line IS NOT NULL").orderBy("id").select("line")
    lines_df.write.mode("overwrite").text(f"{output}/lines")
    return table_df
