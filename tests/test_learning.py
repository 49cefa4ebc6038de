"""Tests that the models avoid label leakage and handle degenerate training data."""

import random

import pytest

from edgeloom.graph import Graph
from edgeloom.learning.ages import FALLBACK_AGE, infer_ages
from edgeloom.learning.embeddings import embed_vertices
from edgeloom.learning.relationships import classify_relationships
from edgeloom.learning.roles import role_clusters
from tests.samples import (
    make_graph,
    collect_as_dict,
    generate_random_edges,
    rows,
    table,
)
from tests.stages import recorded_stages

# Synthetic people in communities of ten, with similar ages within each community.
AGES = {person: 20 + person // 10 * 8 + person % 3 for person in range(60)}


def relationships() -> dict:
    randrange = random.Random(14).randrange
    follows = {(randrange(60), randrange(60)): "follow" for _ in range(100)}
    return follows | {
        (n % 60, n % 60 // 10 * 10 + randrange(10)): "friend" for n in range(240)
    }


def make_social_graph(spark, ages: dict, edge_types: dict) -> Graph:
    edges = [(*pair, edge_type) for pair, edge_type in edge_types.items()]
    return Graph(
        table(spark, ages.items(), "id bigint, known_age int"),
        table(spark, edges, "src bigint, dst bigint, relationship string"),
    )


def test_own_age_does_not_leak_into_estimate(spark):
    ages, error = infer_ages(
        make_social_graph(spark, AGES | {0: None}, relationships())
    )
    perturbed_ages, _ = infer_ages(
        make_social_graph(spark, AGES | {0: 120}, relationships())
    )
    assert error < 3
    assert collect_as_dict(ages)[0] == (None, pytest.approx(21, abs=3))
    assert collect_as_dict(perturbed_ages)[0] == (
        120,
        pytest.approx(collect_as_dict(ages)[0][1], abs=1e-6),
    )


def test_uses_fallback_when_only_own_age_is_known(spark):
    ages, _ = infer_ages(
        make_social_graph(spark, {1: 7, 2: None}, {(1, 1): "friend", (1, 2): None})
    )
    assert collect_as_dict(ages)[1] == (7, FALLBACK_AGE)


def test_own_relationship_label_does_not_leak_into_probability(spark):
    def predict_friend_probability(edge_type):
        graph = make_social_graph(
            spark, AGES, relationships() | {(1, 2): edge_type, (2, 1): "friend"}
        )
        pairs, accuracy = classify_relationships(graph)
        assert accuracy > 0.85
        return pairs.filter("src = 1 AND dst = 2").first()["friend_probability"]

    assert predict_friend_probability("friend") == pytest.approx(
        predict_friend_probability("follow"), abs=1e-6
    )


def test_unlinked_vertices_in_same_community_have_similar_embeddings(spark):
    friends = [
        pair for pair, edge_type in relationships().items() if edge_type == "friend"
    ]
    vectors = collect_as_dict(embed_vertices(make_graph(spark, friends)))

    def similarity(a, b):
        return sum(x * y for x, y in zip(vectors[a], vectors[b]))

    held_out = [
        n for n in range(0, 60, 2) if not {(n, n + 1), (n + 1, n)} & set(friends)
    ]
    assert held_out
    assert all(similarity(n, n + 1) > similarity(n, (n + 10) % 60) for n in held_out)


def test_peak_shuffle_size_does_not_grow_with_embedding_dimensions(spark):
    graph = make_graph(spark, generate_random_edges(18, 1000, 3000))
    peak_shuffle_bytes = {}
    vectors = {}
    for dimensions in (8, 20):
        with recorded_stages(spark) as stages:
            vectors[dimensions] = collect_as_dict(
                embed_vertices(graph, dimensions, iterations=2)
            )
        peak_shuffle_bytes[dimensions] = max(stage.bytes_shuffled for stage in stages)
    assert peak_shuffle_bytes[20] < 1.2 * peak_shuffle_bytes[8]
    for vertex, vector in vectors[20].items():
        norm = sum(x * x for x in vector[:8]) ** 0.5
        assert [x / norm for x in vector[:8]] == pytest.approx(vectors[8][vertex])


def test_identical_vertices_share_a_role(spark):
    roles = role_clusters(make_graph(spark, [(1, 2), (2, 3), (3, 1)]))
    assert collect_as_dict(roles) == {1: 0, 2: 0, 3: 0}
