"""Queries on the link graph's text dump. Each writes the text files from tables and reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.launcher import run_job
from edgeloom.plans.storage import scratch_path
from edgeloom.queries.shared_sql import (
    RANK_STATS,
    SPLIT_LINES_CTE,
    SWEEP_DAMPING_FACTORS,
    TEXT_GRAPH_CTE,
    TOP_UNTIL_STABLE,
    pagerank_cte,
)
from edgeloom.sources import graph_text
from edgeloom.sources.line_tables import write_lines_to_file
from edgeloom.sources.tables import read_table


def read_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read ``(id, name)`` from the vertex file, dropping malformed lines."""
    path = write_lines_to_file(read_table(spark, sf_dir, "vertex_lines"))
    return graph_text.read_vertices(spark, path, on_malformed="drop")


PARSED_VERTICES_SQL = (
    f"WITH {SPLIT_LINES_CTE} SELECT id, name FROM vertex_fields WHERE name <> ''"
)


def read_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read ``(src, dst)`` from the edge file, dropping malformed lines."""
    path = write_lines_to_file(read_table(spark, sf_dir, "edge_lines"))
    return graph_text.read_edges(spark, path, on_malformed="drop")


PARSED_EDGES_SQL = (
    f"WITH {SPLIT_LINES_CTE} SELECT src, dst FROM edge_fields WHERE fields = 2"
)


def import_dump_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``import-dump`` job and return the line count per outcome."""
    return _run_on_dump(spark, sf_dir, "import-dump")


LINE_OUTCOMES_SQL = f"""
WITH {TEXT_GRAPH_CTE},
outcomes AS (
    SELECT 'vertex' AS kind,
           CASE WHEN text = '' THEN 'blank'
                WHEN name = '' THEN 'malformed'
                WHEN row_number() OVER (PARTITION BY id, name = '') > 1 THEN 'repeated_id'
                ELSE 'loaded' END AS outcome
    FROM vertex_fields
    UNION ALL
    SELECT 'edge',
           CASE WHEN fields = 0 THEN 'blank'
                WHEN fields <> 2 THEN 'malformed'
                WHEN src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v) THEN 'loaded'
                ELSE 'unknown_end' END
    FROM edge_fields)
SELECT kind, outcome, count(*) AS line_count FROM outcomes GROUP BY ALL"""


def link_ranking_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``link-ranking`` job and return the top ten of each iteration until it settles."""
    return _run_on_dump(spark, sf_dir, "link-ranking")


DUMP_TOP_BY_ITERATION_SQL = f"WITH RECURSIVE {TEXT_GRAPH_CTE}, {TOP_UNTIL_STABLE}"


def dump_to_rank_stats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``dump-to-rank-stats`` job and return the statistics of the files that it wrote."""
    return _run_on_dump(spark, sf_dir, "dump-to-rank-stats")


DUMP_RANK_STATS_SQL = f"""
WITH RECURSIVE {TEXT_GRAPH_CTE}, {pagerank_cte("ranks", dampings=SWEEP_DAMPING_FACTORS)} {RANK_STATS}"""


def _run_on_dump(spark: SparkSession, sf_dir: str, job_name: str) -> DataFrame:
    return run_job(
        spark,
        job_name,
        vertex_file=write_lines_to_file(read_table(spark, sf_dir, "vertex_lines")),
        edge_file=write_lines_to_file(read_table(spark, sf_dir, "edge_lines")),
        output=scratch_path(spark, job_name),
    )
