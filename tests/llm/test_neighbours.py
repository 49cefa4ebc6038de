"""Tests for learned partition balance and nearest-neighbour recall against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from edgeloom.llm import neighbours
from edgeloom.llm.learned_partitions import (
    MAX_IMBALANCE,
    partition_graph,
    normalize_vectors,
    build_knn_graph,
)
from tests.samples import rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, cell int"


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(14)
    centres = rng.normal(size=(24, 16))
    return centres[rng.integers(24, size=count)] + 0.3 * rng.normal(size=(count, 16))


def test_partitions_are_balanced_with_low_edge_cut():
    points = normalize_vectors(make_clustered_vectors(1200))
    graph = build_knn_graph(points, 10)
    partition_ids = partition_graph(points, graph, 6)
    assert np.bincount(partition_ids).max() <= math.ceil(MAX_IMBALANCE * 200)
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.85


def test_few_probes_reach_target_recall_despite_skew(spark):
    points = make_clustered_vectors(1500) * np.random.default_rng(15).uniform(
        0.7, 1.4, (1500, 1)
    )
    points[::3] = points[0]
    vectors_df = table(
        spark,
        [(n, point.tolist(), 7) for n, point in enumerate(points)],
        VECTORS_SCHEMA,
    )
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    index = neighbours.build_index(vectors_df, partitions=16, sample_rows=900)
    recall_curve = neighbours.measure_recall(index, queries_df, k=10)
    num_probes = int(np.searchsorted(recall_curve, 0.95)) + 1
    assert index.sizes.sum() == 1500 and num_probes <= 6

    neighbour_ids = defaultdict(list)
    for query_id, rank, vec_id, score in rows(
        neighbours.search(index, queries_df, 10, num_probes)
    ):
        neighbour_ids[query_id].append(vec_id)
        assert rank == len(neighbour_ids[query_id]) and score == pytest.approx(
            points[query_id] @ points[vec_id]
        )
    hits = 0
    for query_id in range(0, 1500, 10):
        ranking = np.argsort(-(points * points[query_id]).sum(axis=1), kind="stable")
        hits += len(
            set(ranking[ranking != query_id][:10]) & set(neighbour_ids[query_id])
        )
        assert len(set(neighbour_ids[query_id])) == 10
    assert hits >= 0.9 * 1500


def test_partition_count_grows_with_table_size_up_to_sample_limit(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FEWEST_PARTITIONS", 2)
    monkeypatch.setattr(neighbours, "ROWS_PER_PARTITION", 50)
    records = [
        (n, point.tolist(), 7) for n, point in enumerate(make_clustered_vectors(900))
    ]
    for count, expected in ((60, 2), (300, 6), (900, 10)):
        index = neighbours.build_index(
            table(spark, records[:count], VECTORS_SCHEMA), sample_rows=160
        )
        assert (index.router.partitions, index.sizes.sum()) == (expected, count)


def test_two_level_index_keeps_query_cost_stable_as_table_doubles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FEWEST_PARTITIONS", 2)
    monkeypatch.setattr(neighbours, "ROWS_PER_PARTITION", 60)
    rng = np.random.default_rng(16)
    candidates_per_query = []
    for count in (3000, 6000):
        centres = normalize_vectors(rng.normal(size=(count // 30, 32)))
        points = centres.repeat(30, axis=0) + 0.02 * rng.normal(size=(count, 32))
        vectors_df = table(
            spark,
            [(n, point.tolist(), 7) for n, point in enumerate(points)],
            VECTORS_SCHEMA,
        )
        queries_df, query_ids = vectors_df.filter("vec_id % 10 = 0"), range(
            0, count, 10
        )
        index = neighbours.build_index(vectors_df, sample_rows=320)
        assert (
            np.count_nonzero(index.sizes) > 2 * 320 / 16 and index.sizes.sum() == count
        )
        num_probes = (
            int(np.searchsorted(neighbours.measure_recall(index, queries_df, 10), 0.95))
            + 1
        )
        probed_cells = rows(
            neighbours.route_queries(index, queries_df, 10, num_probes).select("cell")
        )
        candidates_per_query.append(index.sizes[probed_cells].sum() / len(query_ids))
    assert candidates_per_query[1] < min(1.5 * candidates_per_query[0], count / 20)
    actual = set(
        rows(
            neighbours.search(index, queries_df, 10, num_probes).select(
                "query_id", "vec_id"
            )
        )
    )
    rankings = {
        query_id: np.argsort(-points @ points[query_id]) for query_id in query_ids
    }
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in rankings[query_id][rankings[query_id] != query_id][:10]
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_ties_few_candidates_and_invalid_vectors(spark):
    records = [
        (1, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        *[(3, [2.0, -1.0])] * 2,
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [9.0] * 3,
    ]
    records += [*enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    vectors_df = table(spark, [(*row, 7) for row in records], VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id = 1 OR vec_id > 5")
    with pytest.warns(
        UserWarning, match="1 (vectors|queries) do not have 2 components"
    ) as caught_warnings:
        result_df = neighbours.nearest_neighbours(vectors_df, queries_df, k=20)
    assert (
        sum("take no part" in str(warning.message) for warning in caught_warnings) == 2
    )
    assert rows(result_df) == [(1, 1, 3, 2.0), (1, 2, 5, 2.0), (1, 3, 4, -1.0)]


def test_empty_vectors_or_queries(spark):
    vectors_df = table(spark, [(1, [1.0], 7)], VECTORS_SCHEMA)
    assert neighbours.nearest_neighbours(vectors_df.limit(0), vectors_df, k=3).isEmpty()
    assert neighbours.nearest_neighbours(vectors_df, vectors_df.limit(0), k=3).isEmpty()
