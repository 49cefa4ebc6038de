"""Link farm detection: groups of vertices whose links appear arranged to inflate PageRank."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, expr, lit, try_divide, when

from edgeloom.graph import Graph
from edgeloom.operators.communities import label_communities
from edgeloom.operators.degrees import degrees
from edgeloom.operators.pagerank import (
    ITERATIONS,
    RankingSpec,
    PageRankRunner,
    lagged_column_name,
    rescale_by_mean,
)
from edgeloom.plans.joins import join_vertex_attributes, lookup_join
from edgeloom.plans.storage import materialize, tidy
from edgeloom.plans.unions import union_all

_EVIDENCE_COLUMNS = ("pattern", "members", "beneficiary", "lift", "inner_share")


@dataclass(frozen=True)
class FarmRules:
    """Thresholds for flagging a group, which must match one of three patterns and gain rank.

    A ``funnel`` is a target and its supporters: vertices with at most ``supporter_targets``
    out-links and at most ``supporter_linkers`` in-links, excluding any from the target. The number
    of supporters, each weighted by the fraction of its links that point to the target, must be at
    least ``min_support``.

    The other two patterns apply to communities. A ``ring`` has at least ``ring_links`` internal
    links per member and a link density of at least ``ring_density``. In a ``burst``, at least
    ``burst_links`` internal links are new, and they make up at least ``burst_share`` of the total.

    The vertices that benefit (the target or the whole community) must have at least the mean rank,
    receive at least ``min_inner_share`` of their incoming rank from the group, and have at least
    ``min_lift`` times the rank of typical vertices with the same number of external in-links.
    """

    supporter_targets: int = 2
    supporter_linkers: int = 1
    min_support: float = 8
    ring_links: float = 4
    ring_density: float = 0.5
    burst_links: int = 20
    burst_share: float = 0.6
    min_inner_share: float = 0.5
    min_lift: float = 2.0


@tidy
def detect_link_farms(
    graph: Graph, is_new: Column | None = None, rules: FarmRules = FarmRules()
) -> DataFrame:
    """Return one row per member of each suspected farm; ``is_new`` flags recently added edges.

    The columns are ``farm``, ``id``, ``pagerank``, and the group's ``pattern``, ``members``,
    ``beneficiary``, ``lift`` and ``inner_share``. A funnel is identified by its target, which is
    also its beneficiary. A community is identified by its minimum id, and its beneficiary is its
    highest-ranked member. Self-loops and duplicate edges are ignored.
    """
    is_new_agg = bool_and(lit(False) if is_new is None else is_new).alias("is_new")
    edges = materialize(
        graph.edges.filter("src <> dst").groupBy("src", "dst").agg(is_new_agg)
    )
    graph = Graph(graph.ids, edges.frame)
    rank_flows = materialize(
        _compute_rank_flows(graph), passed=expr("sum(passed * out_degree)")
    )
    vertices = rank_flows.frame
    total_flow = rank_flows.metrics["passed"] or 0.0

    # Expected rank is that of a vertex with no in-links, plus the mean contribution per in-link.
    base_rank = 1 - total_flow / max(rank_flows.rows, 1)
    rank_per_link = total_flow / max(edges.rows, 1)
    lift = col("rank") / (
        col("gainers") * base_rank + col("outer_links") * rank_per_link
    )

    def filter_by_rank_gain(groups: DataFrame) -> DataFrame:
        metrics = {"lift": lift, "inner_share": try_divide("inner_rank", "received")}
        return groups.withColumns(metrics).filter(
            (col("rank") >= col("gainers"))
            & (col("lift") >= rules.min_lift)
            & (col("inner_share") >= rules.min_inner_share)
        )

    supporter_links = materialize(
        _find_supporter_links(edges.frame, vertices, rules)
    ).frame
    funnels = materialize(
        filter_by_rank_gain(_find_funnels(supporter_links, vertices, base_rank, rules))
    ).frame
    supporters = lookup_join(
        supporter_links.selectExpr("src AS id", "dst AS farm"), funnels, "farm"
    )

    labels = label_communities(graph).select("id", "community")
    labelled_vertices = materialize(vertices.join(labels, "id")).frame
    communities = filter_by_rank_gain(
        _find_suspect_communities(edges.frame, labelled_vertices, base_rank, rules)
    )
    non_funnel_communities = communities.join(
        funnels.select("beneficiary"), "beneficiary", "left_anti"
    )
    member_dfs = (
        supporters,
        funnels.withColumn("id", col("farm")),
        lookup_join(
            labelled_vertices.select("id", "community"),
            non_funnel_communities,
            "community",
        ),
    )
    members = union_all(
        df.select("farm", "id", *_EVIDENCE_COLUMNS) for df in member_dfs
    )
    return members.join(vertices, "id").select(
        "farm", "id", "pagerank", *_EVIDENCE_COLUMNS
    )


def _find_supporter_links(
    links: DataFrame, vertices: DataFrame, rules: FarmRules
) -> DataFrame:
    """Return links from supporters, excluding the target's reciprocal link from their in-degree."""
    low_degree_links = join_vertex_attributes(links, vertices, "src").filter(
        (col("src_out_degree") <= rules.supporter_targets)
        & (col("src_in_degree") <= rules.supporter_linkers + 1)
    )
    reversed_links = links.selectExpr("dst AS src", "src AS dst", "1 AS back")
    return low_degree_links.join(reversed_links, ["src", "dst"], "left").filter(
        expr("src_in_degree - coalesce(back, 0)") <= rules.supporter_linkers
    )


def _find_funnels(
    supporter_links: DataFrame, vertices: DataFrame, base_rank: float, rules: FarmRules
) -> DataFrame:
    targets = supporter_links.groupBy(col("dst").alias("id")).agg(
        expr("count(1) AS supporters"),
        expr("sum(1 / src_out_degree) AS support"),
        expr("sum(src_passed) AS inner_rank"),
    )
    return (
        targets.filter(col("support") >= rules.min_support)
        .join(vertices, "id")
        .selectExpr(
            "id AS farm",
            "'funnel' AS pattern",
            "supporters + 1 AS members",
            "id AS beneficiary",
            "1 AS gainers",
            "pagerank AS rank",
            f"pagerank - {base_rank}D AS received",
            "inner_rank",
            "in_degree - supporters AS outer_links",
        )
    )


def _find_suspect_communities(
    links: DataFrame, labelled_vertices: DataFrame, base_rank: float, rules: FarmRules
) -> DataFrame:
    inner_link_stats = (
        join_vertex_attributes(
            links, labelled_vertices.select("id", "community", "passed"), "src", "dst"
        )
        .filter("src_community = dst_community")
        .groupBy(col("dst_community").alias("community"))
        .agg(
            expr("count(1) AS inner_links"),
            expr("count_if(is_new) AS new_links"),
            expr("sum(src_passed) AS inner_rank"),
        )
    )
    community_stats = labelled_vertices.groupBy("community").agg(
        expr("min(id) AS farm"),
        expr("count(1) AS members"),
        expr("min_by(id, struct(-round(pagerank, 9), id)) AS beneficiary"),
        expr("sum(pagerank) AS rank"),
        expr("sum(in_degree) AS in_links"),
    )
    members, inner_links, new_links = map(col, ("members", "inner_links", "new_links"))
    is_ring = (inner_links >= rules.ring_links * members) & (
        inner_links >= rules.ring_density * members * (members - 1)
    )
    is_burst = (new_links >= rules.burst_links) & (
        new_links >= rules.burst_share * inner_links
    )
    classified = community_stats.join(inner_link_stats, "community").withColumns(
        {
            "pattern": when(is_ring, "ring").when(is_burst, "burst"),
            "gainers": members,
            "received": col("rank") - base_rank * members,
            "outer_links": col("in_links") - inner_links,
        }
    )
    return classified.filter("pattern IS NOT NULL")


def _compute_rank_flows(graph: Graph) -> DataFrame:
    """Return ``id``, ``pagerank``, the degrees, and the rank ``passed`` along each out-edge."""
    spec = RankingSpec(remember=1)
    with PageRankRunner(graph, in_blocks=True) as runner:
        state = runner.final({"rank": spec}, ITERATIONS)
    rank = rescale_by_mean(state, "rank")
    scale_per_edge = try_divide(rank / col("rank"), col("out_degree"))
    return state.frame.join(degrees(graph), "id").select(
        "id",
        rank.alias("pagerank"),
        "in_degree",
        "out_degree",
        (spec.damping * col(lagged_column_name("rank", 1)) * scale_per_edge).alias(
            "passed"
        ),
    )
