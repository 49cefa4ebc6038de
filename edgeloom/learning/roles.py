"""Clustering vertices by their structural role."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, log, log1p, stddev_pop

from edgeloom.functions.ranks import round_score
from edgeloom.graph import Graph
from edgeloom.operators.degrees import degrees
from edgeloom.operators.pagerank import pagerank
from edgeloom.plans.storage import materialize, tidy


@tidy
def role_clusters(graph: Graph, clusters: int = 6, seed: int = 0) -> DataFrame:
    """Return ``(id, cluster)`` from k-means on standardised log in/out-degree and log PageRank."""
    graph = Graph(graph.ids, materialize(graph.pairs).frame)
    feature_exprs = {
        "incoming": log1p("in_degree"),
        "outgoing": log1p("out_degree"),
        "rank": log(round_score("pagerank")),
    }
    vertex_stats = degrees(graph).join(pagerank(graph), "id")
    points = materialize(
        vertex_stats.select(
            "id", *(expr.alias(name) for name, expr in feature_exprs.items())
        ),
        **{f"{name}_mean": avg(name) for name in feature_exprs},
        **{f"{name}_spread": stddev_pop(name) for name in feature_exprs},
    )
    if not points.rows:
        return points.frame.selectExpr("id", "0 AS cluster")

    def standardise(name: str) -> Column:
        mean = points.metrics[f"{name}_mean"]
        stddev = points.metrics[f"{name}_spread"]
        return (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)

    features = array_to_vector(array(*map(standardise, feature_exprs))).alias(
        "features"
    )
    vectors = points.frame.select("id", features)
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    model = KMeans(k=clusters, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        vectors
    )
    return model.transform(vectors).selectExpr("id", "prediction AS cluster")
