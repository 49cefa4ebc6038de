"""Community detection by modularity optimization, using the Louvain method.

See Blondel et al., "Fast unfolding of communities in large networks", 2008. Direction is ignored.
A vertex's strength is its weighted degree; a community's total is the sum of its members' strength.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, least

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.operators.components import connected_components, assign_random_labels
from edgeloom.plans.adjacency import Adjacency, Step
from edgeloom.plans.joins import join_vertex_attributes, lookup_join
from edgeloom.plans.ordering import with_row_numbers
from edgeloom.plans.sizing import is_small
from edgeloom.plans.storage import materialize, tidy

# To limit skew, a vertex's candidate communities are salted across one task per this much strength.
STRENGTH_PER_TASK = 50_000


class CommunityPartition(NamedTuple):
    """An ``(id, community)`` assignment for every vertex, and its modularity."""

    communities: DataFrame
    modularity: float


def modularity(pairs: DataFrame, communities: DataFrame) -> float:
    """Compute the modularity of ``(id, community)`` on undirected ``pairs``, each listed once."""
    endpoints = join_vertex_attributes(
        pairs, communities.select("id", "community"), "src", "dst"
    ).selectExpr(
        "explode(array(src_community, dst_community)) AS community",
        "src_community = dst_community AS inside",
    )
    totals = endpoints.groupBy("community").agg(
        count_if("inside").alias("inside"), count("*").alias("ends")
    )
    score = "sum(inside) / sum(ends) - sum(pow(ends, 2)) / pow(sum(ends), 2)"
    return totals.selectExpr(score).first()[0] or 0.0


@tidy
def modularity_communities(
    graph: Graph, moves_per_level: int = 6, min_gain: float = 0.02
) -> CommunityPartition:
    """Partition the vertices into connected communities, each labelled with its smallest id.

    Each level moves vertices to the neighbouring community with the highest modularity gain, then
    contracts the communities into vertices. This repeats until a level gains less than
    ``min_gain``. Simultaneous moves can disconnect a community, so a final step splits each one
    into its connected components.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, got {min_gain}")
    pairs = materialize(graph.undirected_pairs())
    membership = assign_random_labels(graph.ids)
    if not is_small(pairs.frame):
        # Only the label order matters, and small integers compress much better in a shuffle.
        numbered = with_row_numbers(membership, [], ["label"])
        membership = materialize(numbered.selectExpr("id", "position AS label")).frame
    edges = symmetrize_edges(
        join_vertex_attributes(pairs.frame, membership, "src", "dst").selectExpr(
            "src_label AS src", "dst_label AS dst", "1L AS weight"
        )
    )
    gain, level = min_gain, None
    while pairs.rows and gain >= min_gain:
        previous_level, level = level, materialize(edges)
        if previous_level:
            previous_level.release()
        edges = level.frame
        assignments, gain = _move_vertices(
            edges, 2 * pairs.rows, moves_per_level, min_gain
        )
        membership = lookup_join(
            membership, assignments.toDF("label", "moved"), "label", "left"
        ).selectExpr("id", "coalesce(moved, label) AS label")
        edges = (
            join_vertex_attributes(edges, assignments, "src", "dst")
            .groupBy(
                col("src_community").alias("src"), col("dst_community").alias("dst")
            )
            .agg(F.sum("weight").alias("weight"))
        )

    labelled = join_vertex_attributes(
        pairs.frame, materialize(membership).frame, "src", "dst"
    )
    internal_edges = materialize(
        labelled.filter("src_label = dst_label").select("src", "dst")
    ).frame
    components = connected_components(Graph(graph.ids, internal_edges))
    communities = materialize(
        components.selectExpr("id", "component AS community")
    ).frame
    return CommunityPartition(communities, modularity(pairs.frame, communities))


@tidy
def _move_vertices(
    edges: DataFrame, ends: int, moves: int, min_gain: float
) -> tuple[DataFrame, float]:
    """Run one Louvain level and return the best ``(id, community)`` and its gain over singletons.

    Each superstep also computes the modularity of its input assignment. Supersteps alternate
    between allowing moves only to smaller labels and only to larger ones, which prevents
    neighbours from swapping communities indefinitely.
    """
    strengths = edges.groupBy(col("src").alias("id")).agg(
        F.sum("weight").alias("strength")
    )
    state = strengths.withColumn("community", col("id"))
    score = expr(f"sum(own_links / {ends}D - strength / {ends}D * own_total / {ends}D)")
    scores, best_assignments = [], None
    with Adjacency(join_vertex_attributes(edges, strengths, "dst")) as adjacency:
        scatter = adjacency.scatter()
        for superstep in range(moves + 1):
            choices = materialize(
                _choose_best_community(state, scatter, ends), score=score
            )
            scores.append(choices.metrics["score"])
            if scores[-1] == max(scores):
                best_assignments = choices.frame.select("id", "community")
            if superstep >= 2 and scores[-1] - scores[-3] < min_gain:
                break
            next_community = (greatest if superstep % 2 else least)(
                "favourite", "community"
            )
            state = choices.frame.select(
                "id", "strength", next_community.alias("community")
            )
    return best_assignments, max(scores) - scores[0]


def _choose_best_community(state: DataFrame, scatter: Step, ends: int) -> DataFrame:
    """Add each vertex's highest-gain community as ``favourite``.

    Also adds the vertex's edge weight into its current community (``own_links``) and that
    community's total strength (``own_total``).
    """
    totals = state.groupBy("community").agg(F.sum("strength").alias("total"))
    strength = "coalesce(dst_strength, strength)"
    candidates = (
        scatter(lookup_join(state, totals, "community"))
        .selectExpr(
            "coalesce(dst, id) AS id",
            f"pmod(community, {strength} DIV {STRENGTH_PER_TASK} + 1) AS task",
            "community",
            "total",
            f"{strength} AS strength",
            # A negative weight marks a self-loop; null marks the vertex's own state row.
            "IF(dst = id, -weight, weight) AS weight",
        )
        .repartition("id", "task")
        .groupBy("id", "task", "community", "total")
        .agg(
            expr("max(strength) AS strength"),
            expr("coalesce(sum(abs(weight)), 0) AS links"),
            expr("sum(greatest(-weight, 0)) AS loops"),
            expr("bool_or(weight IS NULL) AS own"),
        )
    )
    gain = f"links - loops - strength / {ends}D * (total - IF(own, strength, 0))"
    return candidates.groupBy("id", "strength").agg(
        expr(f"max(struct({gain}, own, community)).community AS favourite"),
        expr("max(IF(own, community, NULL)) AS community"),
        expr("max(IF(own, links, NULL)) AS own_links"),
        expr("max(IF(own, total, NULL)) AS own_total"),
    )
