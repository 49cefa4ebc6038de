"""Tests for PageRank, parameter tuning and rank distribution statistics."""

from decimal import Decimal
from math import nextafter

import pytest
from pyspark.sql.functions import length, xxhash64

from edgeloom.operators import pagerank, rank_statistics, rank_tuning
from edgeloom.operators.link_analysis import hubs_and_authorities
from edgeloom.plans import adjacency, numbering
from tests import brute_force
from tests.samples import (
    SOCIAL_EDGES,
    SOCIAL_IDS,
    make_graph,
    generate_skewed_edges,
    make_id_df,
    collect_as_dict,
    get_executed_plan,
    generate_random_edges,
    record_plans,
    rows,
    table,
)
from tests.settings import session_settings
from tests.stages import recorded_stages


@pytest.fixture
def circle(spark):
    return make_graph(spark, SOCIAL_EDGES, ids=SOCIAL_IDS)


def make_rank_df(spark, values):
    ranks = [(Decimal("0.85"), float(value)) for value in values]
    return table(spark, ranks, "damping decimal(3,2), pagerank double")


def test_pagerank_matches_known_values_and_order(circle):
    ranks = pagerank.pagerank(circle)
    expected = [0.447023, 2.628119, 2.744167, 0.324305, 0.361349, 0.324305, 0.170732]
    assert collect_as_dict(ranks) == pytest.approx(
        dict(zip(SOCIAL_IDS, expected)), abs=1e-6
    )
    top_df = pagerank.top_ranked(ranks, k=6)
    assert [row[:2] for row in rows(top_df)] == list(enumerate("cbaedf", start=1))
    assert "TakeOrderedAndProject" in get_executed_plan(top_df)


def test_parallel_edges_and_self_loops_count_and_dangling_vertices_leak_rank(spark):
    ranks = pagerank.pagerank(
        make_graph(spark, [(1, 2), (1, 2), (1, 3), (2, 2)]), iterations=1
    )
    assert collect_as_dict(ranks) == pytest.approx(
        {1: 0.209302, 2: 2.186047, 3: 0.604651}, abs=1e-6
    )


def test_handles_edgeless_and_empty_graphs(spark):
    edgeless_graph = make_graph(spark, [], ids=[3, 1, 2])
    top_df = pagerank.top_ranked(pagerank.pagerank(edgeless_graph, iterations=2), k=2)
    assert rows(top_df) == [(1, 1, pytest.approx(1)), (2, 2, pytest.approx(1))]
    assert set(
        collect_as_dict(hubs_and_authorities(edgeless_graph, iterations=1)).values()
    ) == {(0, 0)}
    assert pagerank.personalized_pagerank(
        edgeless_graph, make_id_df(spark, [9]), iterations=1
    ).isEmpty()
    assert pagerank.top_ranked(
        pagerank.pagerank(make_graph(spark, []), iterations=1)
    ).isEmpty()


def test_damping_sweep_with_sharded_hub_matches_separate_runs(spark, nothing_is_small):
    edges = generate_skewed_edges(5) + [(7, 8, 1)] * 200
    sweep = rows(
        pagerank.damping_sweep(make_graph(spark, edges), [0.5, 0.95], iterations=7)
    )
    for damping in (0.5, 0.95):
        ranks = {
            vertex: rank for value, vertex, rank in sweep if float(value) == damping
        }
        assert ranks == pytest.approx(
            brute_force.page_ranks(range(300), edges, 7, damping)
        )


def test_pagerank_converges_with_oscillating_rank_sink(spark):
    edges = [(n, 0) for n in range(1, 30)] + [(0, 1), (5, 30)]
    ranks = pagerank.converged_pagerank(
        make_graph(spark, edges), tolerance=1e-3, reset_prob=0.4
    )
    assert collect_as_dict(ranks) == pytest.approx(
        brute_force.page_ranks(range(31), edges, 99, 0.6), 1e-3
    )


def test_resumable_pagerank_reuses_saved_iterations(circle, tmp_path):
    def run_pagerank(iterations):
        return pagerank.resumable_pagerank(
            circle, str(tmp_path), iterations, stop_after=3
        )

    assert run_pagerank(5) is None
    assert collect_as_dict(run_pagerank(5)) == pytest.approx(
        brute_force.page_ranks(SOCIAL_IDS, SOCIAL_EDGES, 5)
    )
    assert collect_as_dict(run_pagerank(3)) == pytest.approx(
        brute_force.page_ranks(SOCIAL_IDS, SOCIAL_EDGES, 3)
    )


@pytest.mark.parametrize(
    "call",
    [
        lambda graph: pagerank.pagerank(graph, iterations=-1),
        lambda graph: pagerank.pagerank(graph, reset_prob=0),
        lambda graph: pagerank.damping_sweep(graph, [0.8, 0.8]),
        lambda graph: pagerank.damping_sweep(graph, [0.855]),
        lambda graph: rank_tuning.position_shift(graph, [0.7, 0.9]),
    ],
)
def test_rejects_invalid_parameters(circle, call):
    with pytest.raises(ValueError):
        call(circle)


def test_stability_search_stops_at_first_repeated_ranking(circle):
    ranking_history = rows(rank_tuning.ranking_stability(circle))
    assert len(ranking_history) == 14 * 7
    stable_rows = [row for row in ranking_history if row[-1]]
    assert [(row[0], row[2]) for row in stable_rows] == [
        (14, vertex) for vertex in "cbaedfg"
    ]


def test_stability_search_marks_nothing_stable_when_max_iter_is_exhausted(circle):
    ranking_history = rows(rank_tuning.ranking_stability(circle, k=2, max_iter=6))
    assert [(row[0], row[-1]) for row in ranking_history] == [
        (n // 2 + 1, False) for n in range(12)
    ]


@pytest.mark.parametrize("sweep_iterations", [0, 8])
def test_stability_and_sweep_match_separate_runs_whichever_finishes_first(
    spark, sweep_iterations
):
    edges = [(1, 2), (3, 2), (2, 4), (4, 4), (4, 1)]
    graph = make_graph(spark, edges)
    with pagerank.PageRankRunner(graph) as runner:
        result = rank_tuning.stability_and_sweep(runner, 1, 5, [0.6], sweep_iterations)
    ranks_by_iteration = [
        brute_force.page_ranks(range(1, 5), edges, n) for n in (1, 2, 3)
    ]
    assert [row[2] for row in rows(result.listing)] == [
        max(ranks, key=ranks.get) for ranks in ranks_by_iteration
    ]
    assert result.stable_iteration == 3
    expected = brute_force.page_ranks(range(1, 5), edges, sweep_iterations, 0.6)
    assert collect_as_dict(result.sweep.drop("damping")) == pytest.approx(expected)


def test_distribution_stats_use_population_stddev_of_normalized_ranks(spark):
    stats = rank_statistics.rank_distribution_stats(make_rank_df(spark, [0.5, 1.5]))
    assert rows(stats) == [(Decimal("0.85"), 2, 1.0, 0.25)]


def test_histogram_buckets_are_exact_near_powers_of_two(spark):
    values = [2.0**-29, nextafter(8, 0), 8, 2.0**29, nextafter(2.0**50, 0)]
    buckets = rows(rank_statistics.rank_histogram(make_rank_df(spark, values)))
    assert [row[1] for row in buckets] == [-29, 2, 3, 29, 49]


def test_concentration_handles_ties_at_median_and_top_cutoff(spark):
    values = [1] * 150 + [2] * 47 + [9] * 3 + [40]
    n, total = len(values), sum(values)
    gini = sum((2 * i - n - 1) * x for i, x in enumerate(values, start=1)) / (n * total)
    (row,) = rows(rank_statistics.rank_concentration(make_rank_df(spark, values)))
    assert row[1:] == pytest.approx((n, 1, gini, 58 / total))


@pytest.mark.parametrize("number_of", [xxhash64, length], ids=["distinct", "colliding"])
def test_numeric_encoding_of_string_ids_preserves_ranks(
    spark, nothing_is_small, monkeypatch, number_of
):
    monkeypatch.setattr(numbering, "_number_of", number_of)
    graph = make_graph(spark, SOCIAL_EDGES, SOCIAL_IDS)
    expected = pytest.approx(
        brute_force.page_ranks(SOCIAL_IDS, SOCIAL_EDGES, iterations=2)
    )
    assert collect_as_dict(pagerank.pagerank(graph, iterations=2)) == expected
    assert (
        collect_as_dict(
            pagerank.damping_sweep(graph, [0.85], iterations=2).drop("damping")
        )
        == expected
    )


def test_stability_search_uses_numeric_ids_and_breaks_ties_by_original_ids(
    spark, nothing_is_small, monkeypatch
):
    edges = [*SOCIAL_EDGES, *((f"x{n}", f"y{n}") for n in range(30))]
    ids = sorted({endpoint for edge in edges for endpoint in edge})
    plans = record_plans(monkeypatch, adjacency)
    ranking_history = rank_tuning.ranking_stability(
        make_graph(spark, edges), k=9, max_iter=7
    )
    assert any("_number" in plan for plan in plans)
    for iteration, position, vertex, rank, _ in rows(ranking_history):
        ranks = brute_force.page_ranks(ids, edges, iteration)
        assert vertex == sorted(ids, key=lambda v: -round(ranks[v], 9))[position - 1]
        assert rank == pytest.approx(ranks[vertex])


def test_large_graph_shares_one_message_across_dampings_and_lagged_ranks(spark):
    graph = make_graph(spark, generate_random_edges(19, 2000, 6000), ids=range(2010))
    damping_specs = pagerank.build_damping_specs(pagerank.DAMPINGS, remember=2)
    rank_columns = [
        pagerank.lagged_column_name(name, lag)
        for name in damping_specs
        for lag in range(3)
    ]

    def run_and_measure_shuffle() -> tuple[list, int]:
        with pagerank.PageRankRunner(graph) as runner, recorded_stages(spark) as stages:
            _, state = adjacency.last(runner.iterate(damping_specs, 7, stride=3))
        ranks = [
            rank
            for row in rows(state.frame.select("id", *rank_columns))
            for rank in row
        ]
        return ranks, max(
            stage.bytes_shuffled // (stage.rows_shuffled or 1) for stage in stages
        )

    separate_ranks, separate_row_bytes = run_and_measure_shuffle()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shared_ranks, shared_row_bytes = run_and_measure_shuffle()
    assert (
        shared_ranks == pytest.approx(separate_ranks, rel=1e-12)
        and shared_row_bytes < separate_row_bytes / 3
    )
