"""Tests for building graphs from dirty input data."""

import pytest
from pyspark.sql import functions as F

from edgeloom.graph import (
    symmetrize_edges,
    build_graph,
    fill_missing_vertices,
    triplets,
)
from edgeloom.sources.tables import build_social_graph
from tests.samples import make_graph, collect_as_dict, rows, table


@pytest.mark.parametrize(
    ("vertices", "edges", "message"),
    [
        ("key string", "src string, dst string", "missing"),
        ("id string", "src string, target string", "missing"),
        ("id string", "src bigint, dst bigint", "one type"),
    ],
)
@pytest.mark.parametrize("build", [build_graph, fill_missing_vertices])
def test_rejects_invalid_schema(spark, build, vertices, edges, message):
    with pytest.raises(ValueError, match=message):
        build(table(spark, [], vertices), table(spark, [], edges))


def test_drops_dangling_edges_and_duplicate_vertices_do_not_fan_out_edges(spark):
    vertices = [
        ("1", "b"),
        ("1", None),
        ("1", "a"),
        ("2", None),
        (None, "c"),
        ("", "d"),
    ]
    edges = [
        ("1", "2"),
        ("1", "2"),
        ("", ""),
        ("01", "2"),
        ("1", "2 "),
        (None, "1"),
        ("1", None),
    ]
    graph = build_graph(
        table(spark, vertices, "id string, name string"),
        table(spark, edges, "src string, dst string"),
    )
    assert collect_as_dict(graph.vertices) == {"": "d", "1": "a", "2": None}
    assert rows(graph.edges) == [("", ""), ("1", "2"), ("1", "2")]
    assert rows(build_graph(graph.vertices, graph.edges).edges) == rows(graph.edges)


def test_deduplicates_people_by_max_age_then_min_name(spark):
    people = [
        *[
            ("a", "Zed", 40),
            ("a", "Yan", 40),
            ("a", None, 40),
            ("a", "Abe", 3),
            ("a", "Al", None),
        ],
        *[("b", "Bo", None), ("b", None, -(2**31))],
    ]
    graph = build_social_graph(
        table(spark, people, "id string, name string, age int"),
        table(spark, [("a", "b", None)], "src string, dst string, relationship string"),
    )
    assert rows(triplets(graph)) == [
        (("a", "Yan", 40), ("a", "b", None), ("b", None, -(2**31)))
    ]


def test_fills_missing_vertices_with_defaults_and_preserves_existing_nulls(spark):
    vertices = table(spark, [(1, None), (2, 5), (2, 7), (9, 0)], "id bigint, val int")
    edges = table(spark, [(1, 3), (3, 2), (4, None)], "src bigint, dst bigint")
    graph = fill_missing_vertices(vertices, edges, {"val": 1})
    assert collect_as_dict(graph.vertices) == {
        1: (None, False),
        2: (7, False),
        3: (1, True),
        9: (0, False),
    }
    assert rows(graph.edges) == [(1, 3), (3, 2)]
    assert collect_as_dict(
        fill_missing_vertices(vertices, edges, merge=F.min).vertices
    )[2] == (5, False)
    with pytest.raises(ValueError, match="no vertex attribute"):
        fill_missing_vertices(vertices, edges, {"value": 1})


def test_simple_and_undirected_views(spark):
    graph = make_graph(spark, [(2, 1), (1, 2), (1, 2), (3, 3)])
    assert rows(graph.distinct_pairs()) == [(1, 2), (2, 1)]
    assert rows(symmetrize_edges(graph.undirected_pairs(), "forward")) == [
        (1, 2, True),
        (2, 1, False),
    ]
