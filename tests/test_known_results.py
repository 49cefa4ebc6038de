"""Regression tests on a graph that links each part to the next part in the same order."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lead

import edgeloom as el
from edgeloom.sources.tables import read_table


@pytest.fixture(scope="module")
def parts(spark, tables):
    order_window = Window.partitionBy("l_orderkey").orderBy(
        "l_linenumber", "l_partkey", "l_quantity"
    )
    edges = read_table(spark, tables, "lineitem").select(
        col("l_partkey").alias("src"),
        lead("l_partkey").over(order_window).alias("dst"),
        col("l_quantity").cast("bigint").alias("weight"),
    )
    vertices = read_table(spark, tables, "part").selectExpr(
        "p_partkey AS id", "p_size AS value"
    )
    return el.build_graph(vertices, edges.filter("weight <= 8"))


def test_top_ranked_parts(parts):
    top = el.top_ranked(el.pagerank(parts), k=3).collect()
    assert [row["id"] for row in top] == [31, 158, 100]
    assert top[0]["pagerank"] == pytest.approx(3.713496, abs=1e-6)


def test_ranking_stability_ignores_floating_point_noise(parts):
    assert el.ranking_stability(parts).filter("is_stable").first()["iteration"] == 8


def test_shortest_path_costs_from_first_part(parts):
    costs = el.shortest_path_costs(parts, source=0)
    assert costs.selectExpr("count(cost)", "max(cost)", "sum(cost)").first() == (
        199,
        22,
        2557,
    )
