"""Link farm detection from topology alone: stars of boosters around a page, and dense rings."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, greatest, least

from edgeloom.graph import Graph
from edgeloom.operators.components import connected_components
from edgeloom.plans.joins import lookup_join, tiled_join
from edgeloom.plans.storage import materialize, tidy
from edgeloom.plans.unions import union_all


@dataclass(frozen=True)
class SchemeThresholds:
    """Thresholds for detecting stars and rings.

    A page's boosters are its in-neighbours with an out-degree of at most ``booster_targets``. They
    form a star with the page if there are at least ``min_boosters`` of them and they make up at
    least ``booster_share`` of its in-neighbours.

    Two reciprocally linked pages are tied if their common targets make up at least
    ``shared_targets`` of each page's targets. A ring is a connected component of tied pages with
    at least ``min_ring`` members.
    """

    booster_targets: int = 3
    min_boosters: int = 10
    booster_share: Fraction = Fraction(2, 3)
    shared_targets: Fraction = Fraction(1, 3)
    min_ring: int = 10


@tidy
def find_link_schemes(
    graph: Graph, shapes: SchemeThresholds = SchemeThresholds()
) -> DataFrame:
    """Return ``(kind, farm, id, members)`` for each page in each ``star`` and ``ring``.

    Schemes may overlap. A star is identified by the page it boosts, and a ring by its minimum id.
    Self-loops and duplicate edges are ignored.
    """
    pairs = materialize(graph.distinct_pairs()).frame
    out_degrees = pairs.groupBy("src").agg(count("*").alias("targets"))
    links = materialize(lookup_join(pairs, out_degrees, "src")).frame
    return union_all(
        [
            _find_stars(links, shapes),
            _find_rings(_find_tied_pairs(links, shapes), shapes),
        ]
    )


def _find_stars(links: DataFrame, shapes: SchemeThresholds) -> DataFrame:
    is_booster = col("targets") <= shapes.booster_targets
    boosted_pages = materialize(
        links.groupBy("dst")
        .agg(count("*").alias("linkers"), count_if(is_booster).alias("boosters"))
        .filter(col("boosters") >= shapes.min_boosters)
        .filter(_meets_fraction_sql("boosters", shapes.booster_share, "linkers"))
        .selectExpr("dst", "boosters + 1 AS members")
    ).frame
    member_dfs = lookup_join(
        links.filter(is_booster), boosted_pages, "dst"
    ), boosted_pages.withColumn("src", col("dst"))
    columns = "'star' AS kind", "dst AS farm", "src AS id", "members"
    return union_all(df.selectExpr(*columns) for df in member_dfs)


def _find_tied_pairs(links: DataFrame, shapes: SchemeThresholds) -> DataFrame:
    """Return one ``(src, dst)`` row per tied pair.

    Only pages with similar out-degrees can be tied, which avoids comparing an index page with
    every page that links back to it. The targets of the lower-degree page are then looked up among
    those of the other.
    """
    min_overlap = shapes.shared_targets
    reciprocal_pairs = materialize(
        links.groupBy(least("src", "dst"), greatest("src", "dst"))
        .agg(
            *(
                expr(f"{agg_name}(struct(targets, src)) AS {agg_name}")
                for agg_name in ("min", "max")
            )
        )
        .filter(
            f"min <> max AND {_meets_fraction_sql('min.targets', min_overlap, 'max.targets')}"
        )
        .selectExpr("min.src AS narrow", "max.src AS wide", "max.targets")
    ).frame
    low_degree_links, high_degree_links = (
        links.selectExpr(f"src AS {alias}", "dst") for alias in ("narrow", "wide")
    )
    common_targets = lookup_join(
        tiled_join(reciprocal_pairs, low_degree_links, "narrow"),
        high_degree_links,
        ["wide", "dst"],
        "left_semi",
    )
    tied_pairs = (
        common_targets.groupBy(reciprocal_pairs.columns)
        .count()
        .filter(_meets_fraction_sql("count", min_overlap, "targets"))
    )
    return materialize(tied_pairs.selectExpr("narrow AS src", "wide AS dst")).frame


def _find_rings(tied_pairs: DataFrame, shapes: SchemeThresholds) -> DataFrame:
    pages = tied_pairs.selectExpr("explode(array(src, dst)) AS id").distinct()
    components = connected_components(Graph(pages, tied_pairs)).filter(
        col("members") >= shapes.min_ring
    )
    return components.selectExpr("'ring' AS kind", "component AS farm", "id", "members")


def _meets_fraction_sql(count_sql: str, min_fraction: Fraction, total_sql: str) -> str:
    return f"{count_sql} * {min_fraction.denominator} >= {total_sql} * {min_fraction.numerator}"
