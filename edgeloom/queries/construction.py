"""Queries that build valid graphs from raw tables and return vertex, edge and triplet views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom import graph as graphs
from edgeloom.jobs.launcher import run_job
from edgeloom.plans.storage import scratch_path
from edgeloom.queries.shared_sql import (
    LINK_GRAPH_CTE,
    SOCIAL_GRAPH_CTE,
    WEIGHTED_GRAPH_CTE,
)
from edgeloom.sources.tables import (
    read_link_graph,
    read_social_graph,
    read_weighted_graph,
    table_path,
)


def build_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the links whose source and destination are both known articles."""
    return read_link_graph(spark, sf_dir).edges


KNOWN_LINKS_SQL = f"WITH {LINK_GRAPH_CTE} SELECT src, dst FROM e"


def fill_missing_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all nodes and edge endpoints with their values, flagging backfilled vertices."""
    return read_weighted_graph(spark, sf_dir).vertices


COMPLETED_VERTICES_SQL = f"WITH {WEIGHTED_GRAPH_CTE} SELECT id, val, added FROM v"


def graph_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the social graph's vertices, one row per person."""
    return read_social_graph(spark, sf_dir).vertices


PERSONS_SQL = f"WITH {SOCIAL_GRAPH_CTE} SELECT id, name, age FROM v"


def graph_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the social graph's edges: the relationships between known people."""
    return read_social_graph(spark, sf_dir).edges


KNOWN_RELATIONSHIPS_SQL = (
    f"WITH {SOCIAL_GRAPH_CTE} SELECT src, dst, relationship FROM e"
)


def triplets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each relationship with the name and age of both people."""
    return graphs.triplets(read_social_graph(spark, sf_dir)).selectExpr(
        "src.id AS src",
        "src.name AS src_name",
        "src.age AS src_age",
        "edge.relationship",
        "dst.id AS dst",
        "dst.name AS dst_name",
        "dst.age AS dst_age",
    )


TRIPLETS_SQL = f"""
WITH {SOCIAL_GRAPH_CTE}
SELECT src, a.name AS src_name, a.age AS src_age, relationship,
       dst, b.name AS dst_name, b.age AS dst_age
FROM e JOIN v a ON a.id = src JOIN v b ON b.id = dst"""


def social_graph_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``social-graph`` job: preview the graph and return its vertices and edges."""
    inputs = {name: table_path(sf_dir, name) for name in ("people", "relationships")}
    return run_job(
        spark, "social-graph", **inputs, output=scratch_path(spark, "social-graph")
    )


SOCIAL_ELEMENTS_SQL = f"""
WITH {SOCIAL_GRAPH_CTE}
SELECT 'vertex' AS element, id, name, age FROM v
UNION ALL BY NAME SELECT 'edge' AS element, src, dst, relationship FROM e"""
