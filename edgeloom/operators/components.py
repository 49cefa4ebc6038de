"""Connected and strongly connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit
from pyspark.sql.types import IntegralType

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.operators.propagation import age_column_name, propagate_until_converged
from edgeloom.plans.adjacency import Adjacency, last, own_state_value
from edgeloom.plans.joins import join_vertex_attributes, lookup_join
from edgeloom.plans.storage import materialize, tidy
from edgeloom.plans.unions import union_all

STEPS_BEFORE_CONTRACTION = 8


def assign_random_labels(ids: DataFrame) -> DataFrame:
    """Return ``(id, label)`` with a unique ``bigint`` label per id, independent of id order.

    xxHash64 is one-to-one on 64-bit integers, so labels cannot collide. Non-integral ids are
    numbered first, and the result is materialized so that task retries see the same labels.
    """
    if isinstance(ids.schema["id"].dataType, IntegralType):
        return ids.selectExpr("id", "xxhash64(bigint(id)) AS label")
    labelled = ids.selectExpr("id", "xxhash64(monotonically_increasing_id()) AS label")
    return materialize(labelled).frame


def add_group_ids(labels: DataFrame, id_column: str) -> DataFrame:
    """Add each label's minimum id as ``id_column`` and its group size as ``members``."""
    groups = labels.groupBy("label").agg(
        F.min("id").alias(id_column), count("*").alias("members")
    )
    return lookup_join(labels, groups, "label")


@tidy
def connected_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, members)``, ignoring edge direction.

    Each component is identified by its minimum vertex id.
    """
    labels = _compute_component_labels(
        assign_random_labels(graph.ids), graph.pairs.filter("src <> dst")
    )
    return add_group_ids(labels, "component").drop("label")


@tidy
def strong_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, members, closed)`` for the strongly connected components.

    A component is identified by its minimum vertex id, and is ``closed`` if no edge leaves it.

    Each pass assigns every vertex the minimum pivot label among its ancestors and among its
    descendants. If the two match, the vertex is in that pivot's component. Of the remaining edges,
    only those whose endpoints match on both labels can lie on a cycle, so the next pass uses only
    those. The first pass uses the best-connected vertex as its only pivot, which removes a giant
    component at the cost of two searches. In later passes every vertex that survives trimming is a
    pivot, and with random labels the expected number of passes is logarithmic.
    """
    labels = assign_random_labels(graph.ids)
    pairs = remaining_edges = materialize(graph.pairs.filter("src <> dst"))
    assignments = []
    while remaining_edges.rows:
        is_first_pass = not assignments
        with Adjacency(symmetrize_edges(remaining_edges.frame, "forward")) as adjacency:
            pivots = _select_pivot(adjacency) if is_first_pass else _trim(adjacency)
            pivot_labels = _propagate_pivot_labels(
                adjacency, labels.join(pivots, "id", "left_semi")
            )
        assignments.append(
            pivot_labels.filter("above = below").selectExpr("id", "above AS pivot")
        )
        # After the first pass, only trimmed vertices, which are on no cycle, have null labels.
        is_unassigned = coalesce(expr("src_above <> src_below"), lit(is_first_pass))
        next_edges = join_vertex_attributes(
            remaining_edges.frame, pivot_labels, "src", "dst", how="left"
        ).filter(
            is_unassigned & expr("src_above <=> dst_above AND src_below <=> dst_below")
        )
        previous = remaining_edges
        remaining_edges = materialize(next_edges.select("src", "dst"))
        if previous is not pairs:
            previous.release()

    if assignments:
        merged = labels.join(union_all(assignments), "id", "left")
        labels = materialize(
            merged.selectExpr("id", "coalesce(pivot, label) AS label")
        ).frame
    labels_with_out_edges = (
        join_vertex_attributes(pairs.frame, labels, "src", "dst")
        .filter("src_label <> dst_label")
        .selectExpr("src_label AS label", "true AS leaks")
        .distinct()
    )
    return lookup_join(
        add_group_ids(labels, "component"), labels_with_out_edges, "label", "left"
    ).selectExpr("id", "component", "members", "leaks IS NULL AS closed")


def _compute_component_labels(initial_labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(id, label)`` with the minimum initial label in each vertex's component.

    Labels propagate for a few supersteps, then vertices that share a label are contracted and the
    much smaller graph is solved recursively. Recursion depth is logarithmic even for a long chain.
    """
    messages = {"label": col("label")}
    with Adjacency(symmetrize_edges(pairs)) as adjacency:
        _, state = propagate_until_converged(
            adjacency, initial_labels, messages, limit=STEPS_BEFORE_CONTRACTION
        )
        labels = state.frame.select("id", "label")
        if not state.metrics["active"]:
            return labels
        # If two neighbours have different labels, the smaller one has not been sent yet.
        pending_messages = (
            adjacency.scatter(expr(f"{age_column_name('label')} = 0"))(state.frame)
            .filter("dst IS NOT NULL")
            .select("label", "dst")
        )
        contracted_edges = materialize(
            join_vertex_attributes(pending_messages, labels, "dst")
            .filter("label < dst_label")
            .selectExpr("label AS src", "dst_label AS dst")
            .distinct()
        )
    if not contracted_edges.rows:
        return labels
    contracted_ids = contracted_edges.frame.selectExpr(
        "explode(array(src, dst)) AS id"
    ).distinct()
    label_mapping = _compute_component_labels(
        contracted_ids.withColumn("label", col("id")), contracted_edges.frame
    )
    contracted_edges.release()
    relabelled = lookup_join(
        labels, label_mapping.toDF("label", "merged"), "label", "left"
    )
    return materialize(
        relabelled.selectExpr("id", "coalesce(merged, label) AS label")
    ).frame


def _propagate_pivot_labels(adjacency: Adjacency, pivots: DataFrame) -> DataFrame:
    """Return ``(id, above, below)``: the minimum pivot label among ancestors and descendants."""
    messages = {
        "above": expr("IF(forward, above, NULL)"),
        "below": expr("IF(forward, NULL, below)"),
    }
    initial_state = pivots.selectExpr("id", "label AS above", "label AS below")
    return propagate_until_converged(
        adjacency, initial_state, messages
    ).state.frame.select("id", *messages)


def _select_pivot(adjacency: Adjacency) -> DataFrame:
    """Return the id of the vertex with the largest product of in-degree and out-degree."""
    out_degree_sql = "size(filter(targets, edge -> edge.forward))"
    degree_product = expr(
        f"double(sum({out_degree_sql})) * sum(size(targets) - {out_degree_sql}) AS through"
    )
    scores = adjacency.lists.groupBy("id").agg(degree_product)
    return scores.orderBy(desc("through"), "id").limit(1).select("id")


def _trim(adjacency: Adjacency) -> DataFrame:
    """Iteratively remove vertices with zero in-degree or out-degree; return the remaining ids."""
    is_retained = own_state_value("alive") & expr(
        "bool_or(forward IS TRUE) AND bool_or(forward IS FALSE)"
    )
    is_trimmed = own_state_value("alive") & ~is_retained
    step = adjacency.superstep(
        [is_retained.alias("alive"), is_trimmed.alias("peeled")], col("alive")
    )
    initial_state = (
        adjacency.lists.select("id").distinct().withColumn("alive", lit(True))
    )
    state = last(adjacency.settle(initial_state, step, col("peeled"))).state
    return state.frame.filter("alive").select("id")
