"""Queries on a social graph whose edges have a ``relationship`` of friend or follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, greatest, least

from edgeloom.graph import Graph
from edgeloom.operators.pagerank import pagerank_by_edge_set
from edgeloom.plans.joins import join_vertex_attributes

FRIEND, FOLLOW = "friend", "follow"


def friendships(graph: Graph) -> Graph:
    """Return the subgraph with all vertices and only the friend edges."""
    return graph.where_edges(col("relationship") == FRIEND)


def follower_age_profile(graph: Graph) -> DataFrame:
    """Return ``(id, followers, mean_age, older_followers)`` for each vertex.

    The vertices must have a ``known_age`` column. ``older_followers`` is null if the person's own
    age is unknown.
    """
    ages = graph.vertices.select("id", "known_age")
    follow_edges = graph.where_edges(col("relationship") == FOLLOW).distinct_pairs()
    # Pre-aggregate to avoid join skew: even a high-degree vertex has only one row per follower age.
    counts_by_age = (
        join_vertex_attributes(follow_edges, ages, "src")
        .groupBy(col("dst").alias("id"), col("src_known_age").alias("age"))
        .agg(count("*").alias("n"))
    )
    older_count_expr = "coalesce(sum(n) FILTER (WHERE age > known_age), 0)"
    return (
        ages.join(counts_by_age, "id", "left")
        .groupBy("id", "known_age")
        .agg(
            expr("coalesce(sum(n), 0) AS followers"),
            expr("sum(n * age) / sum(n) FILTER (WHERE age IS NOT NULL) AS mean_age"),
            expr(f"IF(known_age IS NULL, NULL, {older_count_expr}) AS older_followers"),
        )
        .drop("known_age")
    )


def mutual_follows(graph: Graph) -> DataFrame:
    """Return ``(id_a, id_b, also_friends)`` for each pair of mutual followers, with id_a < id_b."""
    is_follow = f"relationship = '{FOLLOW}'"
    return (
        graph.edges.filter(col("relationship").isin(FRIEND, FOLLOW))
        .groupBy(
            least("src", "dst").alias("id_a"), greatest("src", "dst").alias("id_b")
        )
        .agg(
            expr(f"bool_or({is_follow} AND src < dst) AS forth"),
            expr(f"bool_or({is_follow} AND src > dst) AS back"),
            expr(f"bool_or(relationship = '{FRIEND}') AS also_friends"),
        )
        .filter("forth AND back")
        .drop("forth", "back")
    )


def rank_by_relationship(graph: Graph) -> DataFrame:
    """Return ``(relationship, id, pagerank)``, computed separately on friend and follow edges."""
    edge_filters = {
        relationship: col("relationship") == relationship
        for relationship in (FRIEND, FOLLOW)
    }
    ranks = pagerank_by_edge_set(graph, edge_filters).unpivot(
        "id", None, "relationship", "pagerank"
    )
    return ranks.select("relationship", "id", "pagerank")
