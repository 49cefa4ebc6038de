"""Tests that link farms injected into a random graph are detected without false positives."""

from itertools import permutations

from pyspark.sql.functions import col

from edgeloom.operators.link_farms import detect_link_farms
from edgeloom.operators.link_schemes import find_link_schemes
from tests.samples import make_graph, generate_random_edges, rows


def test_flags_only_injected_link_farms(spark):
    background = [
        edge[:2] for edge in generate_random_edges(13, vertices=200, edges=1200)
    ]
    background += [(vertex, 200 + vertex % 20) for vertex in range(100)]
    ring = [*permutations(range(300, 306), 2), (7, 300)]
    funnel = [
        pair for feeder in range(401, 430) for pair in ((feeder, 400), (400, feeder))
    ]
    one_way_funnel = [(feeder, 11) for feeder in range(431, 490)]
    burst = [(500 + n, 500 + (n + step) % 20) for n in range(20) for step in (1, 4, 9)]

    cycle = [(600 + n, 600 + (n + 1) % 4) for n in range(4)]
    isolated_cluster = [
        (610 + n, 610 + (n + step) % 6) for n in range(6) for step in (1, 2, 4)
    ]
    organic_links = [
        (src, dst)
        for src in range(701, 730)
        for dst in (700, *range(src % 90, 200, 40))
    ]
    hub_with_leaves = [(vertex, 5) for vertex in (*range(200), *range(800, 830))]
    farms = [*ring, *funnel, (8, 400), (400, 9), *one_way_funnel, *burst]
    graph = make_graph(
        spark,
        [
            *background,
            *farms,
            *cycle,
            *isolated_cluster,
            *organic_links,
            *hub_with_leaves,
        ],
    )

    flagged = detect_link_farms(graph, is_new=col("src").between(500, 519)).collect()
    assert {(row["farm"], row["pattern"], row["members"]) for row in flagged} == {
        (300, "ring", 6),
        (400, "funnel", 30),
        (11, "funnel", 60),
        (500, "burst", 20),
    }
    assert {row["id"] for row in flagged if row["beneficiary"] == 11} == {
        11,
        *range(431, 490),
    }


def test_star_and_ring_detection_at_threshold_boundaries(spark):
    def make_star(page: int, num_boosters: int, num_others: int) -> list[tuple]:
        sources = range(page + 1, page + 1 + num_boosters + num_others)
        external_edges = [
            (n, -4 * n - k)
            for n in sources
            for k in range(2 if n <= page + num_boosters else 3)
        ]
        return [(n, page) for n in sources] + external_edges

    def make_ring(first_id: int, size: int, external_degree: int) -> list[tuple]:
        """Build a ring lattice where adjacent vertices share two of their four internal targets."""
        internal_edges = [
            (n, (n + step) % size) for n in range(size) for step in (-2, -1, 1, 2)
        ]
        external_edges = [
            (n, -4 * n - k)
            for n in range(first_id, first_id + size)
            for k in range(external_degree)
        ]
        return [
            (first_id + src, first_id + dst) for src, dst in internal_edges
        ] + external_edges

    edges = make_star(100, 10, 5) + make_star(200, 10, 6) + make_star(300, 9, 0)
    edges += (
        make_ring(400, 10, 2)
        + make_ring(500, 10, 3)
        + make_ring(600, 9, 0)
        + [(101, 101), (400, 400)]
    )
    assert rows(find_link_schemes(make_graph(spark, edges + edges[::3]))) == [
        *(("ring", 400, page, 10) for page in range(400, 410)),
        *(("star", 100, page, 11) for page in range(100, 111)),
    ]
