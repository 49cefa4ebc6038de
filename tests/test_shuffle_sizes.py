"""Tests that operators prone to row explosion keep their shuffle volume bounded."""

from itertools import combinations

import pytest

from edgeloom.graph import symmetrize_edges
from edgeloom.operators import modularity
from edgeloom.operators.triangles import link_relatedness
from edgeloom.plans.adjacency import Adjacency
from tests.samples import make_graph, collect_as_dict, rows
from tests.settings import session_settings
from tests.stages import recorded_stages


def test_link_relatedness_shuffles_degrees_together_with_adjacency_lists(
    spark, nothing_is_small
):
    edges = [
        (a, b) for n in range(0, 600, 20) for a, b in combinations(range(n, n + 20), 2)
    ]
    with recorded_stages(spark) as stages:
        actual = rows(link_relatedness(make_graph(spark, edges)))
    assert actual == [
        (a, b, a % 20, pytest.approx(a % 20 / (b % 20))) for a, b in edges
    ]
    assert sum(stage.rows_shuffled >= len(edges) for stage in stages) <= 6


@pytest.mark.parametrize("strength_per_task, tasks", [(100, 1), (20, 2)])
def test_only_high_strength_vertices_split_candidate_communities_across_tasks(
    spark, monkeypatch, strength_per_task, tasks
):
    monkeypatch.setattr(
        modularity, "STRENGTH_PER_TASK", strength_per_task, raising=False
    )
    clique = symmetrize_edges(make_graph(spark, list(combinations(range(30), 2))).edges)
    state = spark.range(30).selectExpr("id", "29L AS strength", "id AS community")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with Adjacency(clique.selectExpr("*", "29L AS dst_strength")) as adjacency:
        with session_settings(spark, no_coalesce_conf), recorded_stages(
            spark
        ) as stages:
            best_community_df = modularity._choose_best_community(
                state, adjacency.scatter(), 30 * 29
            )
            actual = collect_as_dict(best_community_df.select("id", "favourite"))
    assert actual == dict.fromkeys(range(29), 29) | {29: 28}
    assert stages[-1].rows_fetched <= 30 * tasks
