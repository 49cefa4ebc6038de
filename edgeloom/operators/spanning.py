"""Minimum spanning forest of a weighted graph, using Boruvka's algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, struct

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.operators.components import connected_components
from edgeloom.operators.paths import is_valid_weight
from edgeloom.plans.forests import find_roots
from edgeloom.plans.joins import join_vertex_attributes
from edgeloom.plans.storage import materialize, tidy
from edgeloom.plans.unions import union_all


@tidy
def minimum_spanning_forest(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Return the edges of the minimum spanning forest as ``(id_a, id_b, weight, tree)``.

    Edge direction, self-loops and edges with an invalid weight are ignored. Ties are broken by the
    smallest ``(id_a, id_b)``, where ``id_a < id_b``. ``tree`` is the smallest vertex id in a tree.

    In each iteration, every component selects its minimum-weight edge to another component, and
    the selected edges are contracted. This at least halves the number of components, regardless of
    tree depth.
    """
    edge_struct = f"struct(`{weight}` AS weight, least(src, dst) AS id_a, greatest(src, dst) AS id_b)"
    valid_edges = edges.filter(is_valid_weight(weight)).selectExpr(
        "src", "dst", f"{edge_struct} AS link"
    )
    cross_edges = materialize(_min_weight_edges(valid_edges))
    forest_parts = []
    while not forest_parts or cross_edges.rows:
        min_edge = F.min(struct("link", "dst")).alias("choice")
        selected_edges = (
            symmetrize_edges(cross_edges.frame)
            .groupBy("src")
            .agg(min_edge)
            .select("src", "choice.*")
        )
        # Cycles only arise when two components select the same edge; the smaller id becomes root.
        parent_edges = materialize(
            selected_edges.groupBy("link").agg(
                F.max("src").alias("id"), F.min("dst").alias("parent")
            )
        ).frame
        forest_parts.append(
            parent_edges.select("link.id_a", "link.id_b", "link.weight")
        )
        endpoints = parent_edges.selectExpr(
            "stack(2, id, parent, parent, NULL) AS (id, parent)"
        )
        roots = find_roots(endpoints.groupBy("id").agg(F.max("parent").alias("parent")))
        edges_with_roots = join_vertex_attributes(
            cross_edges.frame, roots, "src", "dst"
        )
        contracted_edges = edges_with_roots.selectExpr(
            "src_root AS src", "dst_root AS dst", "link"
        )
        previous_edges = cross_edges
        cross_edges = materialize(_min_weight_edges(contracted_edges))
        previous_edges.release()

    forest = materialize(union_all(forest_parts)).frame
    pairs = forest.selectExpr("id_a AS src", "id_b AS dst")
    ids = pairs.selectExpr("explode(array(src, dst)) AS id").distinct()
    trees = connected_components(Graph(ids, pairs)).selectExpr(
        "id AS id_a", "component AS tree"
    )
    return forest.join(trees, "id_a")


def _min_weight_edges(edges: DataFrame) -> DataFrame:
    """Return the minimum-weight ``link`` between each pair of distinct components."""
    pair_keys = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return (
        edges.filter("src <> dst").groupBy(*pair_keys).agg(F.min("link").alias("link"))
    )
