"""Seed selection for influence maximization, using greedy maximum coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, lit

from edgeloom.functions.rows import create_summary_df
from edgeloom.graph import Graph
from edgeloom.plans.circles import form_circles
from edgeloom.plans.joins import lookup_join, tiled_join
from edgeloom.plans.storage import materialize, tidy
from edgeloom.plans.unions import union_all


@tidy
def influence_seeds(graph: Graph, seeds: int = 10) -> DataFrame:
    """Return ``(position, id, gained, reached)`` for up to ``seeds`` greedily selected vertices.

    An edge means that ``src`` follows ``dst``. A vertex covers itself, its followers and their
    followers. Each seed is the vertex with the largest exact marginal gain in coverage
    (``gained``), with ties broken by the smaller id. ``reached`` is the cumulative coverage, and
    selection stops early once every vertex is covered.

    A hub adds its entire audience to the reach of every vertex it follows. That audience is stored
    once per circle (vertices with the same hub followers), and each vertex stores only its
    additional reach.
    """
    members, shared_reach, own_reach = _compute_reach(graph)
    selected_seeds, covered = [], materialize(own_reach.select("person").limit(0))
    while len(selected_seeds) < seeds:
        uncovered = [
            lookup_join(df, covered.frame, "person", "left_anti")
            for df in (shared_reach, own_reach)
        ]
        circle_gains, vertex_gains = (
            df.groupBy(df.columns[0]).count() for df in uncovered
        )
        best = (
            lookup_join(
                members, circle_gains.toDF("circle", "shared"), "circle", "left"
            )
            .join(vertex_gains, "src", "left")
            .selectExpr(
                "src", "circle", "coalesce(shared, 0) + coalesce(count, 0) AS gained"
            )
            .orderBy(desc("gained"), "src")
            .first()
        )
        if best is None or not best["gained"]:
            break
        newly_covered = [
            df.filter(df[0] == lit(best[df.columns[0]])) for df in uncovered
        ]
        all_covered = union_all(
            df.select("person") for df in (covered.frame, *newly_covered)
        )
        previous, covered = covered, materialize(all_covered.hint("rebalance"))
        previous.release()
        selected_seeds.append(
            (len(selected_seeds) + 1, best["src"], best["gained"], covered.rows)
        )
    id_type = graph.vertices.schema["id"].dataType.simpleString()
    schema = f"position int, id {id_type}, gained bigint, reached bigint"
    return create_summary_df(graph.vertices.sparkSession, selected_seeds, schema)


@tidy
def _compute_reach(graph: Graph) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return circle membership, each circle's shared reach and each vertex's additional reach.

    Their columns are ``(src, circle)``, ``(circle, person)`` and ``(src, person)`` respectively.
    """
    direct_reach = [
        graph.distinct_pairs().select("dst", "src"),
        graph.ids.select("id", "id"),
    ]
    audiences = materialize(union_all(direct_reach).toDF("via", "person")).frame
    audience_sizes = audiences.groupBy("via").agg(count("*").alias("fan"))
    circles = form_circles(
        materialize(
            lookup_join(audiences.toDF("src", "via"), audience_sizes, "via")
        ).frame
    )

    def expand_audiences(first_hops: DataFrame, key_column: str) -> DataFrame:
        return (
            tiled_join(first_hops, audiences, "via")
            .select(key_column, "person")
            .distinct()
        )

    shared_reach = materialize(expand_audiences(circles.shared, "circle")).frame
    non_hub_reach = lookup_join(
        expand_audiences(circles.rest, "src"), circles.members, "src"
    )
    own_reach = lookup_join(
        non_hub_reach, shared_reach, ["circle", "person"], "left_anti"
    ).drop("circle")
    return circles.members, shared_reach, materialize(own_reach).frame
