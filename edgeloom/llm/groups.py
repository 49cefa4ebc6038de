"""Exact connected components of similar items, without enumerating all pairs in a component.

Candidates are items that share a bucket. A cluster of near-duplicates fills its buckets with
mutually similar items, so comparing each with one pivot connects them at linear cost. After that,
only pairs that are still in different components can change the result, so only those are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from edgeloom.plans.joins import join_vertex_attributes, lookup_join, tiled_join
from edgeloom.plans.storage import Materialized, materialize, tidy
from edgeloom.plans.unions import union_all

# Up to this many unresolved pairs per member, comparing them all is cheaper than more pivot rounds.
PAIRS_PER_MEMBER = 16
# Graphs up to this size are contracted without a shuffle, whose overhead would exceed the work.
SMALL_GRAPH_EDGES = 20_000


@tidy
def connected_groups(links: DataFrame, depth: int = 0) -> DataFrame:
    """Return ``(id, label)`` for each vertex of the materialized edge list ``links(a, b)``.

    A label is the id of a vertex in the same component. Each vertex picks the first id within two
    hops under a random ordering, and vertices that pick the same id are contracted. A star needs
    one such round, and a chain needs logarithmically many.
    """
    is_small = links.count() <= SMALL_GRAPH_EDGES
    links = links.coalesce(1) if is_small else links
    symmetric_edges = links.selectExpr("stack(2, a, b, b, a) AS (id, other)")
    min_hash_label = min_by("label", xxhash64(lit(depth), "label")).alias("label")
    one_hop_labels = (
        symmetric_edges.selectExpr("id", "explode(array(id, other)) AS label")
        .groupBy("id")
        .agg(min_hash_label)
    )
    one_hop_labels = one_hop_labels.toDF("other", "label")
    two_hop_labels = (
        symmetric_edges.join(one_hop_labels, "other")
        if is_small
        else lookup_join(symmetric_edges, one_hop_labels, "other")
    )
    labels = materialize(two_hop_labels.groupBy("id").agg(min_hash_label)).frame
    contracted_edges = materialize(
        _distinct_pairs(
            join_vertex_attributes(links, labels, "a", "b"), "a_label", "b_label"
        )
    )
    if not contracted_edges.rows:
        return labels
    return materialize(
        relabel(labels, connected_groups(contracted_edges.frame, depth + 1))
    ).frame


@tidy
def link_buckets(
    members: DataFrame,
    contents: DataFrame,
    similar: Column,
    may_link: Column | None = None,
) -> DataFrame:
    """Return ``(id, label)`` for each item linked to another, with one label per component.

    ``members`` is a materialized table of ``bucket``, ``id``, ``rank`` and optional attributes. The
    member with the lowest rank is its bucket's first pivot. ``contents`` has one row per ``id``.

    Two items are linked if they satisfy ``may_link`` in some bucket and their contents satisfy
    ``similar``. ``may_link`` refers to the members as structs ``x`` and ``y``; ``similar`` refers to
    content columns prefixed with ``a_`` and ``b_``. Both predicates must be symmetric. No pair is
    compared twice.
    """
    attribute_cols = [
        name for name in members.columns if name not in ("bucket", "rank", "id")
    ]
    member_struct = struct("rank", "id", "label", *attribute_cols)
    is_candidate = expr("x.label <> y.label") & (
        lit(True) if may_link is None else may_link
    )
    labels = members.selectExpr("id", "id AS label").limit(0)
    pending = members.withColumns({"label": col("id"), "outside": lit(True)})
    compared: list[DataFrame] = []
    unresolved_pairs, is_final_round = math.inf, False

    while True:
        all_members = pending.select("bucket", member_struct.alias("y"))
        minority_members = pending.filter("outside").select(
            "bucket", member_struct.alias("x")
        )
        if is_final_round:
            bucket_pairs = tiled_join(minority_members, all_members, "bucket")
        else:
            bucket_pairs = lookup_join(
                all_members,
                minority_members.groupBy("bucket").agg(F.min("x").alias("x")),
                "bucket",
            )
        comparisons = _compare(
            bucket_pairs.filter(is_candidate), compared, contents, similar
        )
        non_pivots = bucket_pairs.filter("x.id <> y.id").select("bucket", "y.*")
        if comparisons:
            compared.append(comparisons.frame.filter("NOT linked").select("a", "b"))
        if comparisons and comparisons.metrics["links"]:
            links = comparisons.frame.filter("linked").selectExpr(
                "one AS a", "another AS b"
            )
            label_mapping = connected_groups(links)
            labels = merge_labels(labels, label_mapping)
            non_pivots = relabel(non_pivots, label_mapping)
        if is_final_round:
            return labels
        mixed_buckets = find_mixed_buckets(non_pivots)
        if not mixed_buckets.rows:
            return labels
        previous_pairs = unresolved_pairs
        unresolved_pairs = mixed_buckets.metrics["pairs"]
        pending = mixed_buckets.frame
        is_final_round = (
            unresolved_pairs <= PAIRS_PER_MEMBER * mixed_buckets.rows
            or 4 * unresolved_pairs > 3 * previous_pairs
        )


def relabel(rows: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Remap ``label`` using ``label_mapping(id, label)``, leaving unmapped labels unchanged."""
    joined = lookup_join(rows, label_mapping.toDF("label", "merged"), "label", "left")
    return joined.withColumn("label", coalesce("merged", "label")).drop("merged")


def merge_labels(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Apply the component merges in ``label_mapping`` to ``labels(id, label)``, adding new ids."""
    # A component's label is the id of a self-labelled member, so the mapping already has its row.
    return union_all(
        [
            label_mapping,
            relabel(labels.join(label_mapping, "id", "left_anti"), label_mapping),
        ]
    )


def _distinct_pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Return the distinct unordered pairs from two columns, normalised so that ``a < b``."""
    ordered = rows.select(least(one, other).alias("a"), greatest(one, other).alias("b"))
    return ordered.filter("a < b").distinct()


def _compare(
    met: DataFrame, compared: list[DataFrame], contents: DataFrame, similar: Column
) -> Materialized | None:
    """Compare new pairs in ``met``, returning ids ``a, b``, labels ``one, another`` and ``linked``."""
    pairs = met.selectExpr(
        "least(x.id, y.id) AS a",
        "greatest(x.id, y.id) AS b",
        "least(x.label, y.label) AS one",
        "greatest(x.label, y.label) AS another",
    ).distinct()
    if compared:
        pairs = pairs.join(union_all(compared), ["a", "b"], "left_anti")
    new_pairs = materialize(pairs)
    if not new_pairs.rows:
        return None
    comparisons = join_vertex_attributes(
        new_pairs.frame, contents, "a", "b"
    ).withColumn("linked", similar)
    return materialize(
        comparisons.select(*pairs.columns, "linked"), links=count_if("linked")
    )


def find_mixed_buckets(members: DataFrame) -> Materialized:
    """Return members of multi-component buckets, flagging those not in the largest as ``outside``."""
    materialized = materialize(members)
    mixed_buckets = (
        materialized.frame.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max(struct(count, label)).label AS leader"),
            expr("sum(count) - max(count) AS outsiders"),
        )
        .filter("outsiders > 0")
    )
    flagged = lookup_join(materialized.frame, mixed_buckets, "bucket").withColumn(
        "outside", expr("label <> leader")
    )
    result = materialize(flagged.drop("leader"), pairs=expr("sum(double(outsiders))"))
    materialized.release()
    return result
