"""Predict a person's age from the ages of their neighbors in the graph."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.learning.linear import fit_regression, fold_of, out_of_fold
from edgeloom.operators.social import FRIEND
from edgeloom.plans.joins import join_vertex_attributes
from edgeloom.plans.storage import materialize, tidy
from edgeloom.sources.tables import MAX_PLAUSIBLE_AGE

# Friends' ages are the strongest predictor; fall back to other contacts when none is known.
FEATURES = (
    "friend_median IS NOT NULL",
    "coalesce(friend_median, 0)",
    "coalesce(friend_mean, 0)",
    "IF(friend_median IS NULL, 0, contact_median)",
    "friend_median IS NULL AND contact_median IS NOT NULL",
    "IF(friend_median IS NULL, coalesce(contact_median, 0), 0)",
)
# Default prediction when the graph has no other known ages to train on.
FALLBACK_AGE = 40.0


class AgeEstimates(NamedTuple):
    """Predictions as ``(id, known_age, predicted_age)`` and their held-out mean absolute error."""

    ages: DataFrame
    held_out_error: float | None


@tidy
def infer_ages(graph: Graph, folds: int = 3) -> AgeEstimates:
    """Predict the age of every vertex. Vertices must have a nullable ``known_age`` column.

    Vertices are split into ``folds`` folds and every prediction is out-of-fold. To prevent leakage,
    a fold's ages are excluded from both the labels and the features its model is trained on.
    """
    people = graph.vertices.select(
        "id", "known_age", fold_of(folds, "id").alias("fold")
    )
    model_index = explode(sequence(lit(0), lit(folds - 1))).alias("model")
    contacts = symmetrize_edges(
        graph.edges.filter("src <> dst")
        .groupBy(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .agg(bool_or(col("relationship") == FRIEND).alias("friend"))
    )
    # An exact median is cheap here: it keeps one counter per distinct value, at most 121 for ages.
    neighbor_features = (
        join_vertex_attributes(contacts, people.filter("known_age IS NOT NULL"), "dst")
        .select("*", model_index)
        .filter(
            (col("model") == fold_of(folds, "src")) | (col("model") != col("dst_fold"))
        )
        .groupBy(col("src").alias("id"), "model")
        .agg(
            expr("median(IF(friend, dst_known_age, NULL)) AS friend_median"),
            expr("avg(IF(friend, dst_known_age, NULL)) AS friend_mean"),
            expr("median(dst_known_age) AS contact_median"),
        )
    )
    people_per_model = people.select("*", model_index)
    examples = materialize(
        people_per_model.join(neighbor_features, ["id", "model"], "left")
    )

    def fit_excluding_fold(fold: int) -> Column:
        train_df = examples.frame.filter(f"model = {fold} AND fold <> {fold}")
        return fit_regression(
            train_df.filter("known_age IS NOT NULL"), FEATURES, "known_age"
        )

    prediction = coalesce(out_of_fold(folds, fit_excluding_fold), lit(FALLBACK_AGE))
    clipped_prediction = greatest(
        lit(0.0), least(prediction, lit(float(MAX_PLAUSIBLE_AGE)))
    )
    held_out_df = examples.frame.filter("model = fold")
    predictions = materialize(
        held_out_df.select(
            "id", "known_age", clipped_prediction.alias("predicted_age")
        ),
        error=expr("avg(abs(predicted_age - known_age))"),
    )
    examples.release()
    return AgeEstimates(predictions.frame, predictions.metrics["error"])
