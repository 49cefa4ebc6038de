"""Approximate queries over the link graph, based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators import sketches, triangles
from edgeloom.sources.tables import read_link_graph, read_table


def approx_distinct_linkers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct articles that link to each target."""
    return sketches.approx_distinct_linkers(read_table(spark, sf_dir, "links"))


def approx_heavy_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: IDs that are the source, or the target, of at least 0.3% of all links."""
    return sketches.heavy_vertices(read_table(spark, sf_dir, "links"))


HEAVY_VERTICES_SQL = """
WITH ends AS (SELECT 'src' AS side, src AS id FROM links UNION ALL SELECT 'dst', dst FROM links)
SELECT side, id, count(*) AS link_count FROM ends WHERE id IS NOT NULL GROUP BY side, id
QUALIFY link_count >= 0.003 * sum(count(*)) OVER (PARTITION BY side)"""


def approx_closeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each article's closeness centrality and the number of articles that can reach it."""
    return sketches.approx_closeness(read_link_graph(spark, sf_dir))


def approx_hop_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of article pairs within k hops, for k from 1 to 10."""
    return sketches.approx_hop_distribution(read_link_graph(spark, sf_dir))


def approx_triangle_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the link graph's triangle count and global clustering coefficient."""
    return triangles.triangle_total(read_link_graph(spark, sf_dir))
