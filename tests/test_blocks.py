"""Tests that block-partitioned algorithms are correct and avoid shuffling one row per message."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from edgeloom.graph import build_graph
from edgeloom.operators import pagerank, rank_tuning, sketches
from edgeloom.operators.communities import label_communities
from edgeloom.operators.link_analysis import hubs_and_authorities
from edgeloom.operators.partitioning import partition_graph
from edgeloom.operators.rank_statistics import rank_distribution_stats
from edgeloom.plans import blocks
from tests import brute_force
from tests.samples import collect_as_dict, generate_random_edges, table
from tests.stages import recorded_stages

IDS = [f"v{n}" for n in range(410)]
# Includes a hub, a spider trap, a sink, isolated vertices, self-loops and duplicate edges.
EDGES = [
    *((f"v{src}", f"v{dst}") for src, dst, _ in generate_random_edges(3, 400, 1500)),
    *((vertex, "v0") for vertex in IDS[:300]),
    *[
        ("v1", "v400"),
        ("v400", "v401"),
        ("v401", "v400"),
        ("v2", "v402"),
        ("v2", "v402"),
    ],
]
DANGLING_EDGES = [
    ("v1", "gone"),
    ("gone", "v1"),
    ("v3", None),
    (None, "v3"),
    ("v403", "V1"),
]


@pytest.fixture
def graph(spark, nothing_is_small, monkeypatch):
    monkeypatch.setattr(blocks, "FEWEST_EDGES", 0)
    monkeypatch.setattr(blocks, "parallelism", lambda _: 3)
    vertices = table(spark, [(vertex,) for vertex in [*IDS, "v7", None]], "id string")
    return build_graph(
        vertices, table(spark, EDGES + DANGLING_EDGES, "src string, dst string")
    )


@contextmanager
def shuffles_edges_once(spark, rows_per_vertex: int = 8) -> Iterator[None]:
    with recorded_stages(spark) as stages:
        yield
    assert sum(stage.rows_shuffled for stage in stages) < len(
        EDGES
    ) + rows_per_vertex * len(IDS)


def ranks(iterations: int = 11, damping: float = 0.85) -> dict:
    return brute_force.page_ranks(IDS, EDGES, iterations, damping)


@pytest.mark.parametrize("tolerance, damping", [(1e-3, 0.6), (1e-9, 0.1)])
def test_converged_pagerank_is_within_tolerance(spark, graph, tolerance, damping):
    with shuffles_edges_once(spark):
        actual = collect_as_dict(
            pagerank.converged_pagerank(graph, tolerance, 1 - damping)
        )
    assert actual == pytest.approx(ranks(80, damping), rel=tolerance)


def test_handles_blocks_without_vertices_or_edges(spark, graph):
    edges = table(spark, [(1, 2), (1, 9), (8, 2)], "src bigint, dst bigint")
    actual = collect_as_dict(
        pagerank.converged_pagerank(build_graph(spark.range(1, 3), edges))
    )
    assert actual == pytest.approx(
        brute_force.page_ranks([1, 2], [(1, 2)], 5), rel=1e-3
    )


def test_skips_block_partitioning_when_a_vertex_exceeds_block_size(
    spark, graph, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    star = build_graph(
        spark.range(500), spark.range(500).selectExpr("0L AS src", "id AS dst")
    )
    assert blocks.partition_into_blocks(star) is None


def compute_inbound_distances() -> dict[str, list[int]]:
    """Return, for each vertex, the shortest hop count from every other vertex that reaches it."""
    predecessors = {vertex: set() for vertex in IDS}
    distances = {vertex: [] for vertex in IDS}
    for src, dst in EDGES:
        predecessors[dst].add(src)
    for vertex in IDS:
        visited, frontier, hops = {vertex}, {vertex}, 0
        while frontier := set().union(*(predecessors[v] for v in frontier)) - visited:
            visited, hops = visited | frontier, hops + 1
            distances[vertex] += [hops] * len(frontier)
    return distances


def test_approx_closeness_is_close_to_exact_values(spark, graph):
    with shuffles_edges_once(spark):
        actual = collect_as_dict(sketches.approx_closeness(graph))
    expected = {
        v: (len(hops), sum(1 / n for n in hops))
        for v, hops in compute_inbound_distances().items()
    }
    assert all(actual[v] == pytest.approx(expected[v], rel=0.15, abs=1) for v in IDS)
    assert {actual[v] for v in IDS if not expected[v][0]} == {(0, 0)}


def test_blocks_and_adjacency_lists_assign_same_shards(spark, graph, monkeypatch):
    with shuffles_edges_once(spark):
        actual = collect_as_dict(partition_graph(graph, 4, sweeps=5))
    monkeypatch.setattr(blocks, "FEWEST_EDGES", 2 * len(EDGES))
    assert actual == collect_as_dict(partition_graph(graph, 4, sweeps=5))


def test_approx_hop_distribution_is_close_to_exact_values(spark, graph):
    with shuffles_edges_once(spark):
        actual = collect_as_dict(sketches.approx_hop_distribution(graph, max_hops=6))
    lengths = [
        length for hops in compute_inbound_distances().values() for length in hops
    ]
    expected = {
        hops: len(IDS) + sum(n <= hops for n in lengths) for hops in range(1, 7)
    }
    assert actual == pytest.approx(expected, rel=0.15)


def test_fixed_iteration_pagerank_matches_brute_force(spark, graph):
    with shuffles_edges_once(spark):
        actual = collect_as_dict(pagerank.pagerank(graph))
    assert actual == pytest.approx(ranks(), rel=1e-12)


def test_final_state_retains_lagged_ranks(graph):
    with pagerank.PageRankRunner(graph, in_blocks=True) as runner:
        state = runner.final({"rank": pagerank.RankingSpec(remember=2)}, 4)
    for lag in range(3):
        rank = pagerank.rescale_by_mean(state, pagerank.lagged_column_name("rank", lag))
        assert collect_as_dict(state.frame.select("id", rank)) == pytest.approx(
            ranks(4 - lag), rel=1e-12
        )


def test_blocks_and_adjacency_lists_assign_same_community_labels(
    spark, graph, monkeypatch
):
    def run_label_propagation() -> tuple[dict, int]:
        with recorded_stages(spark) as stages:
            labels = collect_as_dict(label_communities(graph))
        return labels, sum(stage.rows_shuffled for stage in stages)

    block_labels, block_shuffle_rows = run_label_propagation()
    monkeypatch.setattr(blocks, "FEWEST_EDGES", 2 * len(EDGES))
    list_labels, list_shuffle_rows = run_label_propagation()
    assert block_labels == list_labels and block_shuffle_rows < list_shuffle_rows / 2


def compute_rank_positions(damping: float, iterations: int) -> dict:
    scores = ranks(iterations, damping)
    sorted_ids = sorted(IDS, key=lambda vertex: (-round(scores[vertex], 9), vertex))
    return {vertex: position for position, vertex in enumerate(sorted_ids, start=1)}


def test_position_shift_across_damping_factors(spark, graph):
    with shuffles_edges_once(spark, rows_per_vertex=12):
        actual = collect_as_dict(
            rank_tuning.position_shift(graph, [0.5, 0.85], iterations=4)
        )
    low = compute_rank_positions(0.5, 4)
    baseline = compute_rank_positions(0.85, 4)
    assert actual == {v: (baseline[v], *sorted([low[v], baseline[v]])) for v in IDS}


def test_every_sweep_state_retains_lagged_ranks(graph):
    with pagerank.PageRankRunner(graph, in_blocks=True) as runner:
        for iteration, state in runner.iterate(
            pagerank.build_damping_specs([0.5], remember=3), 3, stride=2
        ):
            for lag in range(iteration + 1):
                rank = pagerank.rescale_by_mean(
                    state, pagerank.lagged_column_name("rank_0", lag)
                )
                actual = collect_as_dict(state.frame.select("id", rank))
                assert actual == pytest.approx(ranks(iteration - lag, 0.5), rel=1e-12)
            assert (
                state.metrics[pagerank.lagged_column_name("rank_0", 3)] is None
            ) == (iteration < 3)


def test_rank_agreement_between_damping_factors(spark, graph):
    with shuffles_edges_once(spark, rows_per_vertex=12):
        (actual,) = rank_tuning.rank_agreement(
            graph, [0.5, 0.85], iterations=4
        ).collect()
    low = compute_rank_positions(0.5, 4)
    baseline = compute_rank_positions(0.85, 4)
    count = len(IDS)
    correlation = 1 - 6 * sum((low[v] - baseline[v]) ** 2 for v in IDS) / (
        count**3 - count
    )
    assert actual[2:] == pytest.approx(
        (correlation, sum(max(low[v], baseline[v]) <= 10 for v in IDS))
    )


def test_blocks_and_adjacency_lists_produce_same_convergence_trace(
    spark, graph, monkeypatch
):
    with shuffles_edges_once(spark):
        actual = collect_as_dict(rank_tuning.convergence_trace(graph, iterations=7))
    monkeypatch.setattr(blocks, "FEWEST_EDGES", 2 * len(EDGES))
    expected = collect_as_dict(rank_tuning.convergence_trace(graph, iterations=7))
    assert actual == {
        step: pytest.approx(row, rel=1e-9) for step, row in expected.items()
    }


def test_damping_sweep_matches_individual_runs(spark, graph):
    with shuffles_edges_once(spark):
        sweep = pagerank.damping_sweep(graph, iterations=4).collect()
    for damping in pagerank.DAMPINGS:
        actual = {
            vertex: rank for value, vertex, rank in sweep if float(value) == damping
        }
        assert actual == pytest.approx(ranks(4, damping), rel=1e-12)


def test_damping_sweep_distribution_stats(spark, graph):
    with shuffles_edges_once(spark):
        actual = collect_as_dict(
            rank_distribution_stats(pagerank.damping_sweep(graph, [0.5, 0.85], 3))
        )
    assert len(actual) == 2
    for damping, stats in actual.items():
        variance = sum(
            (rank - 1) ** 2 for rank in ranks(3, float(damping)).values()
        ) / len(IDS)
        assert stats == pytest.approx((len(IDS), 1, variance**0.5 / len(IDS)))


def test_hits_shuffles_edges_once_for_both_directions(spark, graph):
    with shuffles_edges_once(spark):
        actual = collect_as_dict(hubs_and_authorities(graph, iterations=7))
    hub = dict.fromkeys(IDS, 1)
    for _ in range(7):
        authority, previous_hub, hub = dict.fromkeys(IDS, 0), hub, dict.fromkeys(IDS, 0)
        for src, dst in EDGES:
            authority[dst] += previous_hub[src]
        for src, dst in EDGES:
            hub[src] += authority[dst]
    hub_sum = sum(hub.values())
    authority_sum = sum(authority.values())
    assert actual == {
        v: pytest.approx((hub[v] / hub_sum, authority[v] / authority_sum)) for v in IDS
    }
