"""Jaccard similarity self-join on the out-neighbour sets of vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from edgeloom.graph import Graph
from edgeloom.plans.joins import join_vertex_attributes, lookup_join, tiled_join
from edgeloom.plans.ordering import with_row_numbers
from edgeloom.plans.storage import materialize, tidy

# Loosens the candidate filters so that floating-point error cannot drop a true match.
FLOAT_TOLERANCE = 1e-9


@tidy
def similar_vertices(
    graph: Graph, threshold: float = 0.7, min_targets: int = 5
) -> DataFrame:
    """Return ``(id_a, id_b, jaccard)`` for pairs with target set similarity >= ``threshold``.

    Identical target sets are deduplicated before the search. Candidates come from prefix filtering:
    two sets can reach the threshold only if they share one of their least frequent targets (Xiao
    et al., "Efficient similarity joins for near duplicate detection", 2008). Frequent targets
    therefore count towards the similarity without generating candidates. Every candidate is then
    verified against the full sets, and no qualifying pair is missed.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    edges = materialize(graph.distinct_pairs()).frame
    target_sets = materialize(
        _group_identical_sets(edges, min_targets), largest=F.max("size")
    )
    members = target_sets.frame
    representatives = target_sets.frame.filter("id = leader")
    prefixes = materialize(
        _prefix_filter_targets(
            edges, representatives, threshold, target_sets.metrics["largest"]
        )
    ).frame

    candidates = materialize(_candidates(prefixes, threshold)).frame
    exact_matches = representatives.filter("copies > 1").selectExpr("id", "id", "1D")
    matches = materialize(
        _verify_candidates(candidates, edges, threshold).union(exact_matches)
    ).frame

    expanded_matches = materialize(
        tiled_join(matches, members.selectExpr("leader AS small", "id AS one"), "small")
    ).frame
    return (
        tiled_join(
            expanded_matches,
            members.selectExpr("leader AS large", "id AS other"),
            "large",
        )
        .filter("small <> large OR one < other")
        .selectExpr(
            "least(one, other) AS id_a", "greatest(one, other) AS id_b", "jaccard"
        )
    )


def _group_identical_sets(edges: DataFrame, min_targets: int) -> DataFrame:
    """Group vertices with identical target sets and return ``(id, size, leader, copies)``.

    Sets are compared by size and a 128-bit hash. ``leader`` is the smallest id in each group.
    """
    fingerprint_cols = ["size", "low_bits", "high_bits"]
    fingerprints = (
        edges.groupBy(col("src").alias("id"))
        .agg(
            count("*").alias("size"),
            expr("bit_xor(xxhash64(0, dst)) AS low_bits"),
            expr("bit_xor(xxhash64(1, dst)) AS high_bits"),
        )
        .filter(col("size") >= min_targets)
    )
    groups = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("id").alias("leader"), count("*").alias("copies")
    )
    return lookup_join(fingerprints, groups, fingerprint_cols).select(
        "id", "size", "leader", "copies"
    )


def _prefix_filter_targets(
    edges: DataFrame, target_sets: DataFrame, threshold: float, max_set_size: int | None
) -> DataFrame:
    """Return ``(src, size, remaining, dst)`` for the targets in each set's prefix.

    Targets are ordered by ascending in-degree, and the prefix holds those that could be the first
    common target of a match. ``remaining`` counts the current target and all later ones.
    """
    in_degrees = edges.groupBy(col("dst").alias("id")).agg(count("*").alias("links"))
    targets = join_vertex_attributes(
        join_vertex_attributes(edges, target_sets.select("id", "size"), "src"),
        in_degrees,
        "dst",
    )
    return (
        with_row_numbers(
            targets, ["src"], ["dst_links", "dst"], largest_group=max_set_size
        )
        .selectExpr(
            "src", "src_size AS size", "src_size - position + 1 AS remaining", "dst"
        )
        .filter(f"remaining >= {threshold - FLOAT_TOLERANCE}D * size")
    )


def _candidates(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return ``(small, large, sizes)`` for pairs that pass the prefix and positional filters."""
    min_overlap_ratio = threshold / (1 + threshold) - FLOAT_TOLERANCE
    small_prefixes = prefixes.filter(f"remaining >= {2 * min_overlap_ratio}D * size")
    return (
        tiled_join(
            small_prefixes.toDF("small", "small_size", "small_left", "dst"),
            prefixes.toDF("large", "large_size", "large_left", "dst"),
            "dst",
        )
        .filter(
            f"""(small_size < large_size OR small_size = large_size AND small < large)
                AND least(small_left, large_left) >= {min_overlap_ratio}D * (small_size + large_size)"""
        )
        .selectExpr("small", "large", "small_size + large_size AS sizes")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(small, large, jaccard)`` for the candidates that reach ``threshold``.

    Intersections are computed with joins, so no set has to fit in a single row.
    """
    candidate_ids = candidates.selectExpr(
        "explode(array(small, large)) AS id"
    ).distinct()
    targets = materialize(
        join_vertex_attributes(edges, candidate_ids, "src", how="left_semi")
    ).frame
    probes = tiled_join(candidates, targets.selectExpr("src AS small", "dst"), "small")
    return (
        lookup_join(
            probes,
            targets.selectExpr("src AS large", "dst"),
            ["large", "dst"],
            "left_semi",
        )
        .groupBy("small", "large", "sizes")
        .agg(expr("count(1) / (sizes - count(1)) AS jaccard"))
        .filter(col("jaccard") >= threshold)
        .drop("sizes")
    )
