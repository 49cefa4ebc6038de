"""Exact friend suggestions that avoid a quadratic self-join on the neighbours of hub vertices."""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.plans.joins import join_vertex_attributes, lookup_join, tiled_join
from edgeloom.plans.ordering import top_k_per_group
from edgeloom.plans.sizing import parallelism, width_for
from edgeloom.plans.storage import materialize, tidy
from edgeloom.plans.unions import union_all

HUB_DEGREE = 500
# Enumerate the subsets of a vertex's hubs, rather than join it to all neighbours of those hubs, up
# to this many subsets per joined row. Only shared subsets need a row, and few subsets are shared.
SUBSETS_PER_MEETING = 4


@tidy
def friend_suggestions(
    graph: Graph, k: int = 10, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return each vertex's top ``k`` non-neighbours as ``(id, position, candidate, common_friends)``.

    Edge direction is ignored. Candidates are ranked by common friends descending, then by id.
    Vertices with a degree above ``hub_degree`` are treated as hubs; this does not affect the result.

    Two-hop paths between non-hub vertices through a hub are never enumerated. Their common hubs are
    counted by intersecting their hub lists instead, and candidates that share only hubs come from
    shortlists long enough to contain every possible top-k result. The cost of a shortlist is the
    lesser of the number of subsets of the vertex's hubs and the number of neighbours of those hubs,
    so for a fixed number of hubs per vertex, the work is linear in the number of vertices.
    """
    friends = materialize(symmetrize_edges(graph.undirected_pairs())).frame
    degrees = materialize(
        friends.groupBy(col("src").alias("id")).agg(count("*").alias("degree")),
        hubs=count_if(col("degree") > hub_degree),
        paths=expr("coalesce(sum(pow(degree, 2)), 0)"),
    )
    if degrees.metrics["hubs"]:
        hubs = degrees.frame.filter(col("degree") > hub_degree).selectExpr(
            "id", "true AS hub"
        )
        counts = _counts_around_hubs(friends, degrees.frame, hubs, k)
    else:
        num_partitions = width_for(
            parallelism(friends.sparkSession), int(degrees.metrics["paths"])
        )
        counts = _counts_without_hubs(friends, num_partitions)
    top_candidates = top_k_per_group(
        counts, ["id"], [desc("common_friends"), "candidate"], k
    )
    return top_candidates.select("id", "position", "candidate", "common_friends")


def _count_paths(paths: DataFrame) -> DataFrame:
    """Sum ``(id, candidate, paths)`` rows per pair, excluding self-pairs and existing friends.

    A null ``paths`` value marks a pair as already being friends.
    """
    return (
        paths.filter("id <> candidate")
        .groupBy("id", "candidate")
        .agg(
            F.sum("paths").alias("common_friends"),
            expr("bool_or(paths IS NULL) AS friends"),
        )
        .filter("NOT friends")
        .drop("friends")
    )


def _counts_without_hubs(friends: DataFrame, width: int) -> DataFrame:
    """Count common friends in a graph without hubs.

    All adjacency lists are short, so they are shuffled as arrays and exploded afterwards.
    """
    adjacency_lists = friends.groupBy("src").agg(collect_list("dst").alias("others"))
    paths = (
        adjacency_lists.selectExpr(
            "src", "others", "explode(array_append(others, src)) AS id"
        )
        .repartition(width, "id")
        .selectExpr(
            "id", "explode(others) AS candidate", "IF(id = src, NULL, 1L) AS paths"
        )
    )
    return _count_paths(paths)


def _counts_around_hubs(
    friends: DataFrame, degrees: DataFrame, hubs: DataFrame, k: int
) -> DataFrame:
    flagged_edges = materialize(
        join_vertex_attributes(friends, hubs, "src", "dst", how="left").fillna(
            False, ["src_hub", "dst_hub"]
        )
    ).frame
    two_hop_paths = tiled_join(
        flagged_edges.filter("dst_hub OR NOT src_hub").toDF(
            "middle", "id", "middle_hub", "id_hub"
        ),
        flagged_edges.selectExpr(
            "src AS middle", "dst AS candidate", "dst_hub AS candidate_hub"
        ),
        "middle",
    )
    # Also emit each hub -> hub -> non-hub path in reverse, since the join omits that direction.
    paths = two_hop_paths.selectExpr("""stack(2, id, candidate, 1L,
                    candidate, id, IF(middle_hub AND NOT candidate_hub, 1L, NULL)
        ) AS (id, candidate, paths)""").filter("paths IS NOT NULL")

    hub_neighbours = materialize(
        flagged_edges.filter("dst_hub AND NOT src_hub")
        .groupBy(col("src").alias("id"))
        .agg(sort_array(collect_list("dst")).alias("hubs"))
        .join(degrees, "id")
        .selectExpr("id", "hubs", f"int({k + 1} + degree - size(hubs)) AS wanted"),
        longest=F.max("wanted"),
    )
    # At least k of a list's first `wanted` entries are neither the vertex itself nor a friend, and
    # a later entry can outrank them only by sharing a non-hub friend.
    candidate_lists = lookup_join(
        hub_neighbours.frame,
        _top_candidates_per_hub_set(
            hub_neighbours.frame, hub_neighbours.metrics["longest"] or 1
        ),
        "hubs",
    )
    shortlist = candidate_lists.selectExpr(
        "id", "explode(slice(best, 1, wanted)) AS candidate"
    )
    already_friends = friends.selectExpr("src", "dst", "NULL")
    counts = _count_paths(
        paths.union(shortlist.selectExpr("*", "0")).union(already_friends)
    )
    return join_vertex_attributes(
        counts, hub_neighbours.frame.drop("wanted"), "id", "candidate", how="left"
    ).selectExpr(
        "id",
        "candidate",
        """common_friends + coalesce(array_size(array_intersect(id_hubs, candidate_hubs)), 0)
           AS common_friends""",
    )


def _top_candidates_per_hub_set(hub_neighbours: DataFrame, longest: int) -> DataFrame:
    """Return ``(hubs, best)``, the vertices that share the most hubs with each distinct hub set.

    Each list covers the largest ``wanted`` among the vertices with that hub set. Only the first
    ``longest`` vertices of a hub set, ordered by id, can appear on any list.
    """
    hub_sets = hub_neighbours.groupBy("hubs").agg(F.max("wanted").alias("wanted"))
    top_members = top_k_per_group(
        hub_neighbours.drop("wanted"), ["hubs"], ["id"], longest
    )
    eligible = materialize(lookup_join(top_members, hub_sets, "hubs")).frame
    hub_edges = eligible.selectExpr("id", "explode(hubs) AS hub")
    hub_counts_by_id = lookup_join(
        hub_edges, hub_edges.groupBy("hub").count(), "hub"
    ).groupBy("id")
    has_too_many_subsets = expr(
        f"pow(2, count(1)) > {SUBSETS_PER_MEETING} * sum(count) AS collector"
    )
    classified = materialize(
        eligible.join(hub_counts_by_id.agg(has_too_many_subsets), "id"),
        some=bool_or("collector"),
    )

    overlap_dfs = [_sharing_subsets(classified.frame.filter("NOT collector"), longest)]
    if classified.metrics["some"]:
        overlap_dfs.append(_meeting_collectors(classified.frame))
    max_overlaps = (
        union_all(overlap_dfs)
        .groupBy("hubs", "candidate")
        .agg(F.max("shared").alias("shared"))
    )
    sorted_candidates = sort_array(collect_list(struct("position", "candidate")))[
        "candidate"
    ]
    return (
        top_k_per_group(max_overlaps, ["hubs"], [desc("shared"), "candidate"], longest)
        .groupBy("hubs")
        .agg(sorted_candidates.alias("best"))
    )


def _sharing_subsets(persons: DataFrame, longest: int) -> DataFrame:
    """Return ``(hubs, candidate, shared)`` from the largest shared subsets of each hub set.

    Only the smallest ids per subset are kept. Any other vertex that shares exactly that subset is
    outranked by them, because they share at least as many hubs and have smaller ids. The minimum
    relevant subset size is derived from the subset counts alone, using inclusion-exclusion to count
    the vertices that share at least a given number of hubs.
    """
    levels = _shared_hub_subsets(persons)
    subsets = union_all(levels)
    representative_subsets = subsets.filter("position = 1")
    coefficients = [
        [
            (-1) ** (size - min_shared) * comb(size - 1, min_shared - 1)
            for min_shared in range(1, size + 1)
        ]
        for size in range(1, len(levels) + 1)
    ]
    coefficient = posexplode(lit(coefficients)[col("size") - 1]).alias("below", "sign")
    size_cutoffs = (
        representative_subsets.groupBy("id", "wanted", F.size("subset").alias("size"))
        .agg(expr("sum(CAST(count - 1 AS decimal(14))) AS others"))
        .select("*", coefficient)
        .groupBy("id", "wanted", "below")
        .agg(expr("sum(sign * others) AS sharing"))
        .groupBy("id")
        .agg(expr("max(if(sharing + 1 >= wanted, below, 0)) AS below"))
    )
    relevant_subsets = materialize(
        representative_subsets.join(size_cutoffs, "id").filter("size(subset) > below")
    ).frame
    subset_members = lookup_join(
        subsets.select("subset", "id"),
        relevant_subsets.select("subset").distinct(),
        "subset",
    )
    candidate_lists = (
        top_k_per_group(subset_members, ["subset"], ["id"], longest)
        .groupBy("subset")
        .agg(sort_array(collect_list("id")).alias("best"))
    )
    return lookup_join(
        relevant_subsets.join(persons.select("id", "hubs"), "id"),
        candidate_lists,
        "subset",
    ).selectExpr(
        "hubs",
        "explode(slice(best, 1, wanted)) AS candidate",
        "bigint(size(subset)) AS shared",
    )


def _shared_hub_subsets(persons: DataFrame) -> list[DataFrame]:
    """Enumerate the hub subsets shared by multiple vertices, returning one DataFrame per size.

    Each row has a vertex, a ``subset`` of its hubs and the ``count`` of vertices with that subset.
    Subsets are extended one hub at a time in sorted order and pruned once no longer shared.
    """
    level = persons.selectExpr(
        "id", "position", "wanted", "slice(hubs, 1, 0) subset", "hubs later"
    )
    levels = []
    while True:
        extended_subsets = level.selectExpr(
            "*", "posexplode(later) AS (place, hub)"
        ).selectExpr(
            "id",
            "position",
            "wanted",
            "array_append(subset, hub) AS subset",
            "slice(later, place + 2, size(later)) AS later",
        )
        shared_subsets = lookup_join(
            extended_subsets,
            extended_subsets.groupBy("subset").count().filter("count > 1"),
            "subset",
        )
        materialized = materialize(
            shared_subsets, growing=count_if(F.size("later") > 0)
        )
        levels.append(level := materialized.frame)
        if not materialized.metrics["growing"]:
            return levels


def _meeting_collectors(persons: DataFrame) -> DataFrame:
    """Return ``(hubs, candidate, shared)`` for the pairs where either side is a ``collector``.

    A ``collector`` has too many hubs for subset enumeration, so these pairs are joined on hub.
    """

    def join_on_hub(hub_set_members: DataFrame, candidates: DataFrame) -> DataFrame:
        return tiled_join(
            hub_set_members.filter("position = 1").selectExpr(
                "hubs", "explode(hubs) AS hub"
            ),
            candidates.selectExpr("id AS candidate", "explode(hubs) AS hub"),
            "hub",
        )

    collectors = persons.filter("collector")
    non_collectors = persons.filter("NOT collector")
    matches = union_all(
        [join_on_hub(collectors, persons), join_on_hub(non_collectors, collectors)]
    )
    return matches.groupBy("hubs", "candidate").agg(count("*").alias("shared"))
