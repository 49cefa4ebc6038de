"""Validate queries that have no exact SQL equivalent against brute-force results on the same tables.

Each check takes the result rows as dictionaries and a DuckDB connection to the tables, and asserts
invariants that hold for any input. Where result quality depends on the graph's structure, it returns
a :class:`QualityScore` for the caller to evaluate.
"""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pytest

from edgeloom.queries.shared_sql import (
    FRIEND_GRAPH_CTE,
    LINK_GRAPH_CTE,
    SOCIAL_GRAPH_CTE,
    STORED_RANKS_CTE,
)
from tests import brute_force


class QualityScore(NamedTuple):
    """A measured quality metric and the threshold it must meet on the sample tables."""

    reached: float
    needed: float


def load_link_graph(conn, simple: bool = False) -> tuple[list, list]:
    ids = [
        vertex
        for (vertex,) in conn.sql(f"WITH {LINK_GRAPH_CTE} SELECT id FROM v").fetchall()
    ]
    edges = conn.sql(f"WITH {LINK_GRAPH_CTE} FROM e").fetchall()
    return ids, [edge for edge in set(edges) if edge[0] != edge[1]] if simple else edges


def load_friend_graph(conn) -> tuple[list, list]:
    ids = [
        vertex
        for (vertex,) in conn.sql(
            f"WITH {SOCIAL_GRAPH_CTE} SELECT id FROM v"
        ).fetchall()
    ]
    return ids, conn.sql(f"WITH {FRIEND_GRAPH_CTE} FROM friends").fetchall()


def index_by_id(rows, column: str) -> dict:
    values = {row["id"]: row[column] for row in rows}
    assert len(values) == len(rows)
    return values


def pagerank_converged(rows, conn):
    converged_ranks = brute_force.page_ranks(*load_link_graph(conn), iterations=300)
    assert index_by_id(rows, "pagerank") == pytest.approx(converged_ranks, rel=1e-3)


def core_numbers(rows, conn):
    assert index_by_id(rows, "core") == brute_force.core_numbers(
        *load_friend_graph(conn)
    )


def approx_rank_quantiles(rows, conn):
    sorted_ranks_sql = (
        "SELECT damping, list(pagerank ORDER BY pagerank) FROM ranks GROUP BY damping"
    )
    ranks = dict(conn.sql(f"WITH {STORED_RANKS_CTE} {sorted_ranks_sql}").fetchall())
    assert (
        len(rows)
        == len({(row["damping"], row["pct"]) for row in rows})
        == 5 * len(ranks)
    )
    for row in rows:
        values = ranks[row["damping"]]
        quantile = row["pct"] / 100
        assert row["n"] == len(values)
        min_position = max(math.floor((quantile - 0.001) * len(values)), 1)
        assert (
            row["estimate"]
            in values[min_position - 1 : math.ceil((quantile + 0.001) * len(values))]
        )


def approx_distinct_linkers(rows, conn):
    exact = conn.sql("""SELECT dst, count(*), count(DISTINCT src) FROM links
           WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY dst""").fetchall()
    estimates = {row["dst"]: row for row in rows}
    assert len(rows) == len(exact)
    for dst, link_count, distinct_sources in exact:
        assert estimates[dst]["link_count"] == link_count
        assert abs(estimates[dst]["linkers"] - distinct_sources) <= max(
            0.05 * distinct_sources, 1
        )


def approx_closeness(rows, conn):
    ids, edges = load_link_graph(conn, simple=True)
    ball_sizes = brute_force.ball_sizes(ids, edges)
    steps = list(enumerate(pairwise(ball_sizes), start=1))
    exact = {
        "reached_by": {vertex: ball_sizes[-1][vertex] - 1 for vertex in ids},
        "closeness": {
            vertex: sum(
                (curr[vertex] - prev[vertex]) / hops for hops, (prev, curr) in steps
            )
            for vertex in ids
        },
    }
    for column, expected in exact.items():
        estimates = index_by_id(rows, column)
        assert estimates.keys() == expected.keys()
        errors = [
            (abs(estimates[vertex] - value), value)
            for vertex, value in expected.items()
        ]
        assert all(error == 0 for error, value in errors if value == 0)
        assert all(error <= max(0.5 * value, 3) for error, value in errors)
        assert (
            statistics.mean(error <= max(0.15 * value, 1) for error, value in errors)
            >= 0.95
        )


def approx_hop_distribution(rows, conn):
    ball_sizes = brute_force.ball_sizes(*load_link_graph(conn, simple=True))
    pair_counts = dict(sorted((row["hops"], row["pairs"]) for row in rows))
    exact = {
        hops: sum(ball_sizes[min(hops, len(ball_sizes) - 1)].values())
        for hops in range(1, 11)
    }
    assert pair_counts == pytest.approx(exact, rel=0.15)
    assert list(pair_counts.values()) == sorted(pair_counts.values())


def approx_triangle_count(rows, conn):
    adjacency = brute_force.neighbours(load_link_graph(conn)[1])
    triangles = (
        sum(len(adjacency[a] & adjacency[b]) for a in adjacency for b in adjacency[a])
        // 6
    )
    (row,) = rows
    assert row["wedges"] == sum(
        math.comb(len(neighbours), 2) for neighbours in adjacency.values()
    )
    assert abs(row["triangles"] - triangles) <= max(0.1 * triangles, 10)
    assert row["transitivity"] == pytest.approx(3 * row["triangles"] / row["wedges"])


def random_walks(rows, conn):
    ids, edges = load_link_graph(conn)
    edge_counts = Counter(edges)
    out_degree = Counter(src for src, _ in edges)
    walks = defaultdict(dict)
    for row in rows:
        walks[row["start_id"], row["walk"]][row["step"]] = row["id"]
    assert walks.keys() == {(vertex, walk) for vertex in ids for walk in (1, 2)}
    assert sum(map(len, walks.values())) == len(rows)

    transitions = Counter()
    for (start, _), visits in walks.items():
        path = [visits[step] for step in range(len(visits))]
        assert path[0] == start
        assert len(path) == 11 or (len(path) < 11 and not out_degree[path[-1]])
        transitions.update(pairwise(path))
    assert transitions.keys() <= edge_counts.keys()
    out_transitions = Counter(src for src, _ in transitions.elements())
    for (src, dst), count in edge_counts.items():
        probability = count / out_degree[src]
        stddev = math.sqrt(out_transitions[src] * probability * (1 - probability))
        assert (
            abs(transitions[src, dst] - out_transitions[src] * probability)
            <= 5 + 6 * stddev
        )


def modularity_communities(rows, conn):
    ids, edges = load_friend_graph(conn)
    community = index_by_id(rows, "community")
    assert community.keys() == set(ids)
    internal_adjacency = brute_force.neighbours(
        e for e in edges if community[e[0]] == community[e[1]]
    )
    for community_id, size in Counter(community.values()).items():
        members = brute_force.reachable(community_id, internal_adjacency)
        assert (min(members), len(members)) == (community_id, size)
    return QualityScore(brute_force.modularity(edges, community), 0.6)


def link_prediction(rows, conn):
    ids, edges = load_link_graph(conn, simple=True)
    edge_set = set(edges)
    in_degree = Counter(dst for _, dst in edges)
    added_edges = set(
        conn.sql("SELECT src, dst FROM link_changes WHERE op = 'add'").fetchall()
    )
    predictions_by_src = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["position"]):
        pair = row["src"], row["dst"]
        assert (
            pair not in edge_set
            and row["src"] != row["dst"]
            and math.isfinite(row["score"])
        )
        assert row["added_later"] == (pair in added_edges)
        predictions_by_src[row["src"]].append(row)
    assert predictions_by_src.keys() == set(ids)
    for predictions in predictions_by_src.values():
        assert [row["position"] for row in predictions] == list(range(1, 11))
        assert len({row["dst"] for row in predictions}) == 10
        assert all(a["score"] >= b["score"] for a, b in pairwise(predictions))

    ids_by_popularity = sorted(ids, key=lambda vertex: (-in_degree[vertex], vertex))
    baseline_hits = sum(
        (src, dst) in added_edges
        for src in ids
        for dst in islice(
            (
                dst
                for dst in ids_by_popularity
                if dst != src and (src, dst) not in edge_set
            ),
            10,
        )
    )
    return QualityScore(sum(row["added_later"] for row in rows), 1.5 * baseline_hits)


def age_inference(rows, conn):
    age_rows = conn.sql(
        """SELECT id, max(age) FILTER (age BETWEEN 0 AND 120) FROM people
           WHERE id IS NOT NULL GROUP BY id"""
    ).fetchall()
    assert index_by_id(rows, "known_age") == dict(age_rows)
    predicted_ages = index_by_id(rows, "predicted_age")
    assert all(0 <= age <= 120 for age in predicted_ages.values())
    known_ages = {person: age for person, age in age_rows if age is not None}
    median = statistics.median(known_ages.values())
    total_error = sum(
        abs(predicted_ages[person] - age) for person, age in known_ages.items()
    )
    return QualityScore(
        1 - total_error / sum(abs(median - age) for age in known_ages.values()), 0.2
    )


def relationship_classifier(rows, conn):
    edge_labels = conn.sql(f"""WITH {SOCIAL_GRAPH_CTE}
            SELECT src, dst,
                   list(DISTINCT relationship) FILTER (relationship IN ('friend', 'follow'))
            FROM e WHERE src <> dst GROUP BY src, dst""").fetchall()
    assert len(rows) == len(edge_labels)
    assert {(row["src"], row["dst"]): row["known_kind"] for row in rows} == {
        (src, dst): labels[0] if len(labels or ()) == 1 else None
        for src, dst, labels in edge_labels
    }
    for row in rows:
        assert 0 <= row["friend_probability"] <= 1
        assert row["predicted_kind"] == (
            "friend" if row["friend_probability"] >= 0.5 else "follow"
        )
    label_counts = Counter(row["known_kind"] for row in rows if row["known_kind"])
    n_correct = sum(row["known_kind"] == row["predicted_kind"] for row in rows)
    return QualityScore(
        n_correct / label_counts.total(),
        max(label_counts.values()) / label_counts.total() + 0.1,
    )


def article_embeddings(rows, conn):
    _, edges = load_link_graph(conn, simple=True)
    embeddings = index_by_id(rows, "embedding")
    assert embeddings.keys() == {endpoint for edge in edges for endpoint in edge}
    vertex_index = {vertex: i for i, vertex in enumerate(embeddings)}
    vectors = np.array(list(embeddings.values()))
    assert vectors.shape[1] == 32
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)

    def dot_products(pairs):
        return (vectors[pairs[:, 0]] * vectors[pairs[:, 1]]).sum(axis=1)

    random_pairs = np.random.default_rng(0).integers(len(vectors), size=(len(edges), 2))
    linked_pairs = np.array(
        [(vertex_index[src], vertex_index[dst]) for src, dst in edges]
    )
    return QualityScore(
        (dot_products(linked_pairs) > dot_products(random_pairs)).mean(), 0.75
    )


def article_role_clusters(rows, conn):
    ids, edges = load_link_graph(conn)
    ranks = brute_force.page_ranks(ids, edges)
    in_degree = Counter(dst for _, dst in edges)
    out_degree = Counter(src for src, _ in edges)
    features = np.log([(1 + in_degree[v], 1 + out_degree[v], ranks[v]) for v in ids])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster = index_by_id(rows, "cluster")
    assert cluster.keys() == set(ids) and set(cluster.values()) == set(range(6))
    labels = np.array([cluster[vertex] for vertex in ids])
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def friend_colouring(rows, conn):
    ids, edges = load_friend_graph(conn)
    colours = index_by_id(rows, "colour")
    adjacency = brute_force.neighbours(edges)
    assert index_by_id(rows, "friends") == {
        person: len(adjacency[person]) for person in ids
    }
    assert colours == {
        person: brute_force.first_unused_colour(colours, adjacency[person])
        for person in ids
    }


def graph_partition_job(rows, conn):
    ids, edges = load_link_graph(conn, simple=True)
    shards = index_by_id(rows, "shard")
    shard_sizes = Counter(shards.values())
    assert shard_sizes.keys() <= set(range(8)) and max(
        shard_sizes.values()
    ) <= math.ceil(11 * len(ids) / 80)
    cut_edge_sources = [src for src, dst in edges if shards[src] != shards[dst]]
    assert index_by_id(rows, "out_edges") == dict.fromkeys(ids, 0) | Counter(
        src for src, _ in edges
    )
    assert index_by_id(rows, "cut_edges") == dict.fromkeys(ids, 0) | Counter(
        cut_edge_sources
    )
    return QualityScore(1 - len(cut_edge_sources) / len(edges), 0.45)


def link_farm_gains(rows, conn):
    """Check that new pages linked mostly by ten or more otherwise unlinked pages are flagged as beneficiaries."""
    expected_beneficiaries = conn.sql(
        """WITH e AS (SELECT DISTINCT src, dst FROM new_links WHERE src <> dst),
           feeders AS (SELECT src FROM e GROUP BY src HAVING count(*) = 1
                       EXCEPT SELECT dst FROM e EXCEPT SELECT id FROM articles)
           SELECT dst FROM e GROUP BY dst
           HAVING count_if(src IN (FROM feeders)) >= greatest(10, 0.6 * count(*))
           EXCEPT SELECT id FROM articles"""
    ).fetchall()
    assert rows and set(expected_beneficiaries) <= {
        (row["beneficiary"],) for row in rows
    }
    article_ids = set(load_link_graph(conn)[0])
    flagged_ids = _get_farm_member_ids(rows)
    return QualityScore(len(flagged_ids - article_ids) / len(flagged_ids), 0.9)


def _get_farm_member_ids(rows) -> set:
    members_by_farm = defaultdict(set)
    for row in rows:
        members_by_farm[row["farm"], row["pattern"]].add(row["id"])
    for row in rows:
        members = members_by_farm[row["farm"], row["pattern"]]
        assert (
            row["members"] == len(members)
            and {row["farm"], row["beneficiary"]} <= members
        )
        assert row["lift"] >= 2 and 0.5 <= row["inner_share"] <= 1 + 1e-9
    return {row["id"] for row in rows}
