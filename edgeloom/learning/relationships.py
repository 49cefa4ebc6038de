"""Classify edges as friend or follow relationships using graph features."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from edgeloom.graph import Graph, symmetrize_edges, reverse_edges
from edgeloom.learning.linear import fit_probability, fold_of, out_of_fold
from edgeloom.operators.degrees import degrees
from edgeloom.operators.social import FOLLOW, FRIEND
from edgeloom.operators.triangles import Neighbours, to_directed_edges
from edgeloom.plans.joins import join_vertex_attributes
from edgeloom.plans.storage import materialize, tidy

FEATURES = (
    "answered",
    f"answer <=> '{FRIEND}'",
    f"answer <=> '{FOLLOW}'",
    "shared > 0",
    "ln(1 + shared)",
    "ln(1 + src_in_degree)",
    "ln(src_out_degree)",
    "ln(dst_in_degree)",
    "ln(1 + dst_out_degree)",
    "src_known_age IS NULL OR dst_known_age IS NULL",
    "coalesce(ln(1 + abs(src_known_age - dst_known_age)), 0)",
)


class Classification(NamedTuple):
    """The classified pairs and the held-out accuracy on labeled pairs."""

    pairs: DataFrame
    held_out_accuracy: float | None


@tidy
def classify_relationships(graph: Graph, folds: int = 2) -> Classification:
    """Classify each distinct directed edge, excluding self-loops. Vertices need a ``known_age``.

    Returns ``(src, dst, known_kind, friend_probability, predicted_kind)``. A pair and its reverse
    share a fold and predictions are out-of-fold, so a pair's label cannot leak into its own
    prediction, either as a training label or as a feature of the reverse pair.
    """
    examples = materialize(_build_examples(graph, folds))

    def fit_excluding_fold(fold: int) -> Column:
        train_df = examples.frame.filter(f"fold <> {fold} AND known_kind IS NOT NULL")
        return fit_probability(train_df, FEATURES, col("known_kind") == FRIEND)

    probability = out_of_fold(folds, fit_excluding_fold).alias("friend_probability")
    prediction_sql = (
        f"IF(friend_probability >= 0.5, '{FRIEND}', '{FOLLOW}') AS predicted_kind"
    )
    predictions = materialize(
        examples.frame.select("src", "dst", "known_kind", probability).selectExpr(
            "*", prediction_sql
        ),
        accuracy=expr("avg(double(predicted_kind = known_kind))"),
    )
    examples.release()
    return Classification(predictions.frame, predictions.metrics["accuracy"])


def _build_examples(graph: Graph, folds: int) -> DataFrame:
    has_friend, has_follow = (
        f"bool_or(relationship <=> '{kind}')" for kind in (FRIEND, FOLLOW)
    )
    label_sql = f"IF({has_friend} = {has_follow}, NULL, IF({has_friend}, '{FRIEND}', '{FOLLOW}')) AS known_kind"
    non_loop_edges = graph.edges.filter("src <> dst")
    pairs = materialize(non_loop_edges.groupBy("src", "dst").agg(expr(label_sql))).frame
    reverse_pairs = reverse_edges(pairs).selectExpr(
        "src", "dst", "known_kind AS answer", "true AS answered"
    )
    common_neighbors = to_directed_edges(
        Neighbours(symmetrize_edges(pairs.select("src", "dst"))).shared_linkers()
    )
    ages = graph.vertices.select("id", "known_age")
    vertex_features = degrees(Graph(ages, pairs)).join(ages, "id")
    edge_features = (
        pairs.join(common_neighbors, ["src", "dst"])
        .join(reverse_pairs, ["src", "dst"], "left")
        .fillna(False, ["answered"])
        .withColumn("fold", fold_of(folds, least("src", "dst"), greatest("src", "dst")))
    )
    return join_vertex_attributes(edge_features, vertex_features, "src", "dst")
