"""Test components, triangles, suggestions, similarity, communities and walks against brute force."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from edgeloom.operators import (
    colouring,
    communities,
    components,
    influence,
    partitioning,
    sketches,
    suggestions,
    triangles,
)
from edgeloom.operators.modularity import modularity_communities
from edgeloom.operators.motifs import Edge, Pattern, find_motifs
from edgeloom.operators.similarity import similar_vertices
from edgeloom.operators.suggestions import friend_suggestions
from edgeloom.operators.walks import random_walks
from edgeloom.plans import files
from edgeloom.plans.storage import get_shared_folder
from tests import brute_force
from tests.samples import (
    make_graph,
    generate_skewed_edges,
    collect_as_dict,
    generate_random_edges,
    rows,
    table,
)
from tests.stages import recorded_stages

FANS_SCHEMA = "id bigint, hubs array<bigint>, wanted int"


def test_connected_components_on_chain_much_longer_than_superstep_count(spark):
    ids = [str(n) for n in range(2, 900)]
    graph = make_graph(spark, list(zip(ids, ids[1:])) + [("x", "x")], ids=[*ids, "x"])
    expected = {**dict.fromkeys(ids, ("10", len(ids))), "x": ("x", 1)}
    assert collect_as_dict(components.connected_components(graph)) == expected


def test_strong_components_on_chained_cycles(spark):
    cycles = [(n, n + 1 if n % 3 < 2 else n - 2) for n in range(12)] + [
        (2, 3),
        (5, 6),
        (8, 9),
    ]
    edges = cycles + [
        (src + 12, dst + 12) for src, dst, _ in generate_random_edges(6, 25, 36)
    ]
    successors = brute_force.successors(edges)
    reachable = {
        vertex: brute_force.reachable(vertex, successors) for vertex in range(40)
    }
    sccs = {
        v: {other for other in reachable[v] if v in reachable[other]} for v in reachable
    }
    result_df = components.strong_components(make_graph(spark, edges, ids=range(40)))
    assert collect_as_dict(result_df) == {
        v: (min(scc), len(scc), scc == reachable[v]) for v, scc in sccs.items()
    }


def test_triangle_counts_and_link_relatedness_on_skewed_graph(spark, nothing_is_small):
    edges = generate_skewed_edges(7, vertices=40) + generate_random_edges(8, 12, 60)
    graph = make_graph(spark, edges)
    neighbours = brute_force.neighbours(edges)
    expected_counts = {
        v: sum(b in neighbours[a] for a, b in combinations(neighbours[v], 2))
        for v in range(40)
    }
    assert (
        collect_as_dict(triangles.triangle_counts(graph).select("id", "triangles"))
        == expected_counts
    )

    predecessors = brute_force.successors(
        (dst, src) for src, dst, _ in edges if src != dst
    )
    assert rows(triangles.link_relatedness(graph)) == sorted(
        (
            a,
            b,
            num_shared := len(predecessors[a] & predecessors[b]),
            num_shared / len(predecessors[a] | predecessors[b]),
        )
        for a, b in {edge[:2] for edge in edges if edge[0] != edge[1]}
    )


def test_triangle_total_is_exact_for_dense_core_in_sparse_graph(spark):
    edges = [*combinations(range(12), 2), *((n, n + 1) for n in range(20, 5000))]
    wedges = 12 * 55 + 4979
    assert rows(triangles.triangle_total(make_graph(spark, edges))) == [
        (wedges, 220, 660 / wedges)
    ]


def reference_friend_recommendations(edges, persons, k: int) -> list[tuple]:
    neighbours = brute_force.neighbours(edges)
    expected = []
    for person in sorted(persons):
        candidates = set(persons) - neighbours[person] - {person}
        ranked = sorted(
            (-len(neighbours[person] & neighbours[other]), other)
            for other in candidates
        )
        expected += [
            (person, n + 1, other, -neg_count)
            for n, (neg_count, other) in enumerate(ranked[:k])
            if neg_count
        ]
    return expected


@pytest.mark.parametrize("hubs, persons", [(4, 2000), (9, 500), (12, 500)])
def test_hub_candidate_join_scales_linearly_with_person_count(
    spark, monkeypatch, hubs, persons
):
    join_row_counts = []
    original_sharing_subsets = suggestions._sharing_subsets

    def spy_sharing_subsets(*args):
        joined_df = original_sharing_subsets(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(suggestions, "_sharing_subsets", spy_sharing_subsets)
    monkeypatch.setattr(suggestions, "_meeting_collectors", None)
    rng = random.Random(persons)
    hub_sets = [frozenset(rng.sample(range(40), hubs)) for _ in range(2 * persons)]
    fan_rows = [
        (person, sorted(hub_set), 11) for person, hub_set in enumerate(hub_sets)
    ]
    for input_rows in (fan_rows[:persons], fan_rows):
        candidates_df = suggestions._top_candidates_per_hub_set(
            table(spark, input_rows, FANS_SCHEMA), longest=15
        )
    assert join_row_counts[1] <= min(2.5 * join_row_counts[0], len(fan_rows) * 15 * 15)
    for hub_ids, top_candidates in candidates_df.collect()[::10]:
        person, *others = sorted(
            range(len(fan_rows)), key=lambda n: -len(hub_sets[n].intersection(hub_ids))
        )
        assert [other for other in top_candidates if other != person][:10] == others[
            :10
        ]


@pytest.mark.parametrize("hub_degree", [3, 20])
def test_suggestions_are_exact_regardless_of_hub_threshold(
    spark, hub_degree, monkeypatch
):
    # With this ratio, only some persons are indexed by their hub subsets.
    monkeypatch.setattr(suggestions, "SUBSETS_PER_MEETING", 0.08)
    rand = random.Random(9).random
    edges = [
        (hub, follower)
        for hub in (5, 50, 90)
        for follower in range(100)
        if rand() < 0.5
    ]
    edges += [edge[:2] for edge in generate_random_edges(10, 100, 70)] + [(5, 50)]
    result_df = friend_suggestions(make_graph(spark, edges), k=3, hub_degree=hub_degree)
    assert rows(result_df) == reference_friend_recommendations(edges, range(100), 3)


def test_colouring_uses_multiple_palettes_for_clique_in_skewed_graph(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(colouring, "COLOURS_PER_PALETTE", 3)
    edges = generate_skewed_edges(13, vertices=150) + [
        (a, b, 1) for a, b in combinations(range(20, 25), 2)
    ]
    neighbours = brute_force.neighbours(edges)
    result_df = colouring.colour_vertices(make_graph(spark, edges, ids=range(151)))
    colours = collect_as_dict(result_df.select("id", "colour"))
    assert colours == {
        v: brute_force.first_unused_colour(colours, neighbours[v]) for v in range(151)
    }
    assert max(colours.values()) >= 5


def test_influence_seeds_are_exact_for_hubs_with_high_in_and_out_degree(spark):
    rng = random.Random(17)
    follows = [edge[:2] for edge in generate_random_edges(18, 600, 400)]
    for hub in range(3):
        follows += [(follower, hub) for follower in rng.sample(range(600), 150)]
        follows += [(hub, followee) for followee in rng.sample(range(300), 200)]
    graph = make_graph(spark, follows, ids=range(600))
    _, shared_reach_df, own_reach_df = influence._compute_reach(graph)
    assert shared_reach_df.count() + own_reach_df.count() < 10 * len(follows)
    expected = brute_force.greedy_seeds(range(600), follows, 4)
    assert rows(influence.influence_seeds(graph, 4)) == expected


def test_enforce_capacity_moves_lowest_vote_vertices_to_underfilled_partitions(spark):
    state_rows = [(n, min(n // 6, 2), n) for n in range(13)]
    state_df = table(spark, state_rows, "id int, part int, votes int")
    assignments = collect_as_dict(
        partitioning._enforce_capacity(state_df, [6, 6, 1, 0], capacity=4)
    )
    assert assignments == {n: part for n, part, _ in state_rows} | {
        0: 2,
        1: 2,
        6: 2,
        7: 3,
    }


def test_similar_vertices_include_identical_sets_and_pairs_at_threshold(spark):
    rng = random.Random(11)
    target_sets = {
        100 + n: {0, *rng.sample(range(1, 11), rng.randint(3, 9))} for n in range(40)
    }
    target_sets |= {200 + n: set(range(7)) for n in range(12)} | {300: set(range(10))}
    edges = [
        (src, dst) for src, targets in target_sets.items() for dst in [*targets, src, 0]
    ]
    expected = [
        (a, b, jaccard)
        for a, b in combinations(
            [src for src in target_sets if len(target_sets[src]) >= 5], 2
        )
        if (
            jaccard := len(target_sets[a] & target_sets[b])
            / len(target_sets[a] | target_sets[b])
        )
        >= 0.7
    ]
    assert (200, 300, 0.7) in expected
    assert rows(similar_vertices(make_graph(spark, edges))) == expected


def test_core_numbers_and_label_propagation_with_split_hub(spark, nothing_is_small):
    edges = generate_skewed_edges(12, vertices=150) + [
        (a, b, 1) for a, b in combinations(range(20, 27), 2)
    ]
    graph = make_graph(spark, edges, ids=range(151))
    neighbours = brute_force.neighbours(edges)
    assert collect_as_dict(communities.core_numbers(graph)) == brute_force.core_numbers(
        range(151), edges
    )

    labels = {vertex: vertex for vertex in range(151)}
    for _ in range(2):
        votes = {
            v: Counter(labels[other] for other in neighbours[v] | {v}) for v in labels
        }
        labels = {
            v: min(counts, key=lambda x: (-counts[x], x)) for v, counts in votes.items()
        }
    assert (
        collect_as_dict(
            communities.label_communities(graph, iterations=2).drop("members")
        )
        == labels
    )


def test_modularity_finds_cliques_connected_by_bridge_edges(spark):
    edges = [(a + n, b + n) for n in (0, 5, 10) for a, b in combinations(range(5), 2)]
    edges += [(4, 5), (9, 10), (0, 0)]
    entries_before = files.entries(spark, get_shared_folder(spark))
    communities_df, modularity_score = modularity_communities(
        make_graph(spark, edges, ids=range(16))
    )
    assert (
        len(set(files.entries(spark, get_shared_folder(spark))) - set(entries_before))
        == 1
    )
    cliques = {vertex: vertex // 5 * 5 for vertex in range(16)}
    assert collect_as_dict(communities_df) == cliques
    assert modularity_score == pytest.approx(brute_force.modularity(edges, cliques))


def test_random_walks_depend_on_seed_but_not_row_order(spark):
    edges = [*permutations(range(6), 2), (0, 1), (0, 1), (5, 6)]

    def collect_walks(edge_rows, seed):
        return rows(
            random_walks(make_graph(spark, edge_rows), walks=3, steps=3, seed=seed)
        )

    baseline = collect_walks(edges, seed=1)
    assert (
        baseline == collect_walks(edges[::-1], seed=1) != collect_walks(edges, seed=2)
    )
    assert [row for row in baseline if row[0] == 6] == [
        (6, walk_number, 0, 6) for walk_number in (1, 2, 3)
    ]


def test_sketches_are_exact_on_small_sets(spark):
    closeness_df = sketches.approx_closeness(
        make_graph(spark, [("", "a"), ("a", "b"), ("c", "c")])
    )
    assert collect_as_dict(closeness_df) == {
        "": (0, 0),
        "a": (1, 1),
        "b": (2, 1.5),
        "c": (0, 0),
    }
    links = [("", "a"), ("", "a"), ("b", "a"), (None, "a"), ("a", None)]
    linker_counts_df = sketches.approx_distinct_linkers(
        table(spark, links, "src string, dst string")
    )
    assert rows(linker_counts_df) == [("a", 3, 2)]


def test_motifs_with_predicates_self_loops_and_forbidden_edges(spark):
    edges = generate_random_edges(15, vertices=9, edges=70)
    pattern = Pattern(
        required=[Edge("x", "y", "weight > 0"), Edge("z", "y"), Edge("z", "x")],
        forbidden=[Edge("y", "x", "weight = 0"), Edge("z", "z")],
        vertices={"y": "id % 2 = 0"},
    )
    pairs = {edge[:2] for edge in edges}
    zero_weight_pairs = {edge[:2] for edge in edges if not edge[2]}
    positive_weight_pairs = {edge[:2] for edge in edges if edge[2]}
    expected = [
        (x, y, z)
        for x, y, z in permutations(range(9), 3)
        if (x, y) in positive_weight_pairs and {(z, y), (z, x)} <= pairs and y % 2 == 0
        if (y, x) not in zero_weight_pairs and (z, z) not in pairs
    ]
    assert (
        rows(find_motifs(make_graph(spark, edges), pattern).select(*"xyz"))
        == expected
        != []
    )
    with pytest.raises(ValueError, match="share no vertex"):
        find_motifs(make_graph(spark, edges), Pattern([Edge("a", "b"), Edge("c", "d")]))


@pytest.mark.parametrize("vertices", [{}, {"c": "id % 2 = 0"}])
def test_isomorphic_subpatterns_are_matched_once(spark, nothing_is_small, vertices):
    pairs = {edge[:2] for edge in generate_random_edges(20, 60, 400)}
    subpatterns = [[Edge("a", via), Edge(via, "d")] for via in "bc"]
    pattern = Pattern(subpatterns, [Edge("a", "d")], vertices, [("b", "c")])
    with recorded_stages(spark) as stages:
        matches = rows(find_motifs(make_graph(spark, sorted(pairs)), pattern))
    walks = [(a, b, d) for a, b in pairs for via, d in pairs if via == b]
    paths = [path for path in walks if len(set(path)) == 3 and path[::2] not in pairs]
    assert matches == sorted(
        (a, b, d, c)
        for a, b, d in paths
        for start, c, end in paths
        if (a, d) == (start, end) and b < c and not (vertices and c % 2)
    )
    assert vertices or sum(stage.rows_shuffled for stage in stages) < 8 * len(paths)
