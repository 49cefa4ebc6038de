"""Readers for the link, weighted and social graphs in a Parquet folder, each with its own cleaning rules."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from edgeloom.graph import Graph, build_graph, fill_missing_vertices

# Default value for a vertex that appears only as an arc endpoint.
DEFAULT_VALUE = 1
MAX_PLAUSIBLE_AGE = 120


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def build_weighted_graph(nodes: DataFrame, arcs: DataFrame) -> Graph:
    """Build a graph with a vertex per node or arc endpoint, using its max ``val`` or the default."""
    return fill_missing_vertices(nodes, arcs, {"val": DEFAULT_VALUE})


def build_social_graph(people: DataFrame, relationships: DataFrame) -> Graph:
    """Build the social graph, deduplicating people by highest ``age``, then smallest ``name``."""
    return build_graph(people, relationships, prefer=[-col("age").cast("bigint")])


def build_graph_with_ages(people: DataFrame, relationships: DataFrame) -> Graph:
    """Build a graph where ``known_age`` is each vertex's highest plausible age, or null."""
    plausible_age = when(col("age").between(0, MAX_PLAUSIBLE_AGE), col("age"))
    ages = (
        people.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max(plausible_age).alias("known_age"))
    )
    return Graph(ages, build_graph(people, relationships).edges)


def min_vertex_id(vertices: DataFrame) -> Any:
    """Return the smallest vertex id (the default path search source), or ``None`` if there is none."""
    first_row = vertices.select("id").filter("id IS NOT NULL").orderBy("id").first()
    return first_row["id"] if first_row else None


def read_link_graph(spark: SparkSession, folder: str) -> Graph:
    """Read the graph of ``articles`` and ``links``, deduplicating articles by smallest name."""
    return build_graph(
        read_table(spark, folder, "articles"), read_table(spark, folder, "links")
    )


def read_weighted_graph(spark: SparkSession, folder: str) -> Graph:
    """Read the graph of ``nodes`` and weighted ``arcs``."""
    return build_weighted_graph(
        read_table(spark, folder, "nodes"), read_table(spark, folder, "arcs")
    )


def read_social_graph(spark: SparkSession, folder: str) -> Graph:
    """Read the graph of ``people`` and ``relationships``."""
    people = read_table(spark, folder, "people")
    return build_social_graph(people, read_table(spark, folder, "relationships"))


def read_graph_with_ages(spark: SparkSession, folder: str) -> Graph:
    """Read the social graph with ``known_age`` as its only vertex attribute."""
    people = read_table(spark, folder, "people")
    return build_graph_with_ages(people, read_table(spark, folder, "relationships"))
