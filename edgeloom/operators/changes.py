"""Apply a change feed of links, ``(change_id, changed_at, op, src, dst)``, to an edge table.

The latest change for each pair takes effect, ordered by ``changed_at`` and then ``change_id``, so
out-of-order and duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from edgeloom.graph import build_graph
from edgeloom.operators.pagerank import pagerank_by_edge_set

ADD, REMOVE = "add", "remove"


def is_valid_change() -> Column:
    """Return whether a change has a known ``op`` and non-null endpoints. Never null."""
    is_known_op = coalesce(col("op").isin(ADD, REMOVE), lit(False))
    return is_known_op & isnotnull("src") & isnotnull("dst")


def get_distinct_pairs(links: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs in ``links``, dropping any with a null endpoint."""
    return links.select("src", "dst").dropna().distinct()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per pair as ``(src, dst, changed_at, change_id, live)``."""
    change = struct("changed_at", "change_id", (col("op") == ADD).alias("live"))
    latest_df = (
        changes.filter(is_valid_change())
        .groupBy("src", "dst")
        .agg(F.max(change).alias("last"))
    )
    return latest_df.select("src", "dst", "last.*")


def apply_changes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(src, dst, stored, live, last_change_id)`` for each existing or changed pair."""
    existing_pairs = get_distinct_pairs(links).withColumn("stored", lit(True))
    return existing_pairs.join(
        get_latest_changes(changes), ["src", "dst"], "full"
    ).selectExpr(
        "src",
        "dst",
        "stored IS NOT NULL AS stored",
        "coalesce(live, true) AS live",
        "change_id AS last_change_id",
    )


def classify_merge_outcomes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(src, dst, outcome, last_change_id)``: kept, deleted, inserted or absent per pair."""
    return apply_changes(links, changes).selectExpr(
        "src",
        "dst",
        "IF(stored, IF(live, 'kept', 'deleted'), IF(live, 'inserted', 'absent')) AS outcome",
        "last_change_id",
    )


def rank_after_changes(
    vertices: DataFrame, links: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return ``(id, pagerank_before, pagerank_after)`` on distinct pairs, pre- and post-merge."""
    graph = build_graph(vertices, apply_changes(links, changes))
    edge_filters = {"pagerank_before": col("stored"), "pagerank_after": col("live")}
    return pagerank_by_edge_set(graph, edge_filters)
