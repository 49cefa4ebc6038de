"""Triangle and common-neighbour counts that never collect a hub's full adjacency list.

Each undirected edge is stored at its lower-degree endpoint. No adjacency list then holds more than
sqrt(2E) of the E edges, and every triangle is found exactly once, by intersecting two such lists
(Suri and Vassilvitskii, "Counting triangles and the curse of the last reducer", 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
)

from edgeloom.graph import Graph
from edgeloom.plans.joins import join_vertex_attributes
from edgeloom.plans.storage import materialize, tidy


class Neighbours:
    """Deduplicated undirected view of ``edges``, without self-loops and oriented by degree.

    ``degrees`` is ``(id, degree, in_degree, out_degree)``. ``pairs`` has one row per adjacent pair,
    with the lower-degree endpoint as ``id`` and the other as ``other``. ``outward`` and ``inward``
    flag which edge directions exist, relative to ``id``.
    """

    def __init__(self, edges: DataFrame):
        undirected_edges = materialize(
            edges.filter("src <> dst")
            .groupBy(least("src", "dst").alias("a"), greatest("src", "dst").alias("b"))
            .agg(
                expr("bool_or(src < dst) AS a_to_b"),
                expr("bool_or(src > dst) AS b_to_a"),
            )
        )
        endpoints_expr = (
            "stack(2, a, b_to_a, a_to_b, b, a_to_b, b_to_a) AS (id, inward, outward)"
        )
        self.degrees = materialize(
            undirected_edges.frame.selectExpr(endpoints_expr)
            .groupBy("id")
            .agg(
                count("*").alias("degree"),
                count_if("inward").alias("in_degree"),
                count_if("outward").alias("out_degree"),
            )
        ).frame
        oriented_edges = join_vertex_attributes(
            undirected_edges.frame, self.degrees.select("id", "degree"), "a", "b"
        ).selectExpr(
            "IF(a_degree <= b_degree, a, b) AS id",
            "IF(a_degree <= b_degree, b, a) AS other",
            "IF(a_degree <= b_degree, a_to_b, b_to_a) AS outward",
            "IF(a_degree <= b_degree, b_to_a, a_to_b) AS inward",
            "greatest(a_degree, b_degree) AS other_degree",
        )
        self._ranked = oriented_edges
        self.pairs = oriented_edges.drop("other_degree")

    def lists(self, **extra_columns: Column) -> DataFrame:
        """Return ``(id, above)``, listing each vertex's neighbours that are later in degree order.

        Each of ``extra_columns`` is collected from the vertex's pairs into an additional array.
        """
        list_columns = {"above": col("other"), **extra_columns}
        grouped = self.pairs.groupBy("id").agg(
            *(collect_list(column).alias(name) for name, column in list_columns.items())
        )
        return materialize(grouped).frame

    def shared_linkers(self) -> DataFrame:
        """Return ``pairs`` with ``shared``, the number of in-neighbours common to both endpoints.

        ``in_degrees`` is the sum of the two endpoints' in-degrees.
        """
        sorted_pairs_expr = "sort_array(collect_list(struct(other_degree, other, outward, inward))) pairs"
        # Repartition first: the lists are short and map-side aggregation would combine few rows.
        grouped = (
            self._ranked.repartition("id").groupBy("id").agg(expr(sorted_pairs_expr))
        )
        adjacency_lists = materialize(
            grouped.join(self.degrees.select("id", "in_degree"), "id")
        ).frame

        def split_by_direction(pairs_expr: str) -> list[str]:
            aliases = {"outward": "targets", "inward": "linkers"}
            return [
                f"filter({pairs_expr}, p -> p.{direction}).other AS {alias}"
                for direction, alias in aliases.items()
            ]

        pairs = adjacency_lists.selectExpr("*", "posexplode(pairs) AS (place, pair)")
        # Only neighbours that sort after the other endpoint can also be in its adjacency list.
        later_neighbour_exprs = split_by_direction(
            "slice(pairs, place + 2, size(pairs))"
        )
        pairs_with_neighbours = join_vertex_attributes(
            pairs.selectExpr("id", "in_degree", "pair.*", *later_neighbour_exprs),
            adjacency_lists.selectExpr("id", *split_by_direction("pairs")).join(
                self.degrees, "id", "right"
            ),
            "other",
        )
        # In a triangle of id, other and a later third vertex, each vertex with edges to both of
        # the others adds one to the count of the opposite edge.
        contributions = pairs_with_neighbours.selectExpr("""stack(3,
                id, array(other), outward, inward, in_degree + other_in_degree,
                coalesce(array_size(array_intersect(linkers, other_linkers)), 0),
                other,
                IF(outward, array_intersect(targets, concat(other_targets, other_linkers)), NULL),
                false, false, 0L, 1,
                id, IF(inward, array_intersect(concat(targets, linkers), other_targets), NULL),
                false, false, 0L, 1
            ) AS (id, others, outward, inward, in_degrees, shared)""")
        return (
            contributions.withColumn("other", explode("others"))
            .groupBy("id", "other")
            .agg(
                bool_or("outward").alias("outward"),
                bool_or("inward").alias("inward"),
                F.sum("shared").alias("shared"),
                F.max("in_degrees").alias("in_degrees"),
            )
        )


@tidy
def triangle_counts(graph: Graph) -> DataFrame:
    """Return ``(id, neighbours, triangles, clustering)`` per vertex, ignoring edge direction.

    ``clustering`` is the local clustering coefficient: the fraction of the vertex's neighbour pairs
    that are adjacent.
    """
    neighbours = Neighbours(graph.pairs)
    triangle_vertices = (
        _closing_vertices(neighbours.lists())
        .selectExpr("id", "other", "explode(thirds) AS third")
        .selectExpr("explode(array(id, other, third))", "0L", "1L")
    )
    return (
        graph.vertices.selectExpr("id", "0L AS neighbours", "0L AS triangles")
        .union(neighbours.degrees.selectExpr("id", "degree", "0L"))
        .union(triangle_vertices)
        .groupBy("id")
        .agg(
            F.sum("neighbours").alias("neighbours"),
            F.sum("triangles").alias("triangles"),
        )
        .selectExpr(
            "*",
            "IF(neighbours < 2, 0D, 2D * triangles / neighbours / (neighbours - 1)) AS clustering",
        )
    )


@tidy
def link_relatedness(graph: Graph) -> DataFrame:
    """Return ``(src, dst, shared_linkers, jaccard)`` for each distinct edge, excluding self-loops.

    ``shared_linkers`` counts the endpoints' common in-neighbours, and ``jaccard`` is the Jaccard
    similarity of their in-neighbour sets.
    """
    return to_directed_edges(Neighbours(graph.pairs).shared_linkers()).selectExpr(
        "src",
        "dst",
        "shared AS shared_linkers",
        "shared / (in_degrees - shared) AS jaccard",
    )


def to_directed_edges(pairs: DataFrame) -> DataFrame:
    """Expand :attr:`Neighbours.pairs` into one row per directed edge, with ``src`` and ``dst``."""
    directions_expr = (
        "stack(2, id, other, outward, other, id, inward) AS (src, dst, present)"
    )
    return (
        pairs.selectExpr(directions_expr, "*")
        .filter("present")
        .drop("present", "id", "other", "outward", "inward")
    )


@tidy
def triangle_total(graph: Graph) -> DataFrame:
    """Return one ``(wedges, triangles, transitivity)`` row for the graph, ignoring edge direction.

    The count is exact at any graph size. Sampling could miss a small dense core that holds most of
    the triangles, and would still need the adjacency lists, which account for most of the cost.
    """
    neighbours = Neighbours(graph.pairs)
    triangles_per_edge = _closing_vertices(neighbours.lists()).selectExpr(
        "0L", "bigint(size(thirds))"
    )
    return (
        neighbours.degrees.selectExpr(
            "degree * (degree - 1) div 2 AS wedges", "0L AS triangles"
        )
        .union(triangles_per_edge)
        .selectExpr(
            "coalesce(sum(wedges), 0) wedges", "coalesce(sum(triangles), 0) triangles"
        )
        .selectExpr("*", "IF(wedges = 0, 0D, 3D * triangles / wedges) AS transitivity")
    )


def _closing_vertices(adjacency_lists: DataFrame) -> DataFrame:
    """Return ``(id, other, thirds)``, the vertices that close a triangle with each pair.

    ``thirds`` only includes vertices that come after both endpoints in degree order.
    """
    pairs = adjacency_lists.filter("size(above) > 1").select(
        "*", explode("above").alias("other")
    )
    return join_vertex_attributes(pairs, adjacency_lists, "other").selectExpr(
        "id", "other", "array_intersect(above, other_above) AS thirds"
    )
