"""Tests that pivot comparison and graph contraction find the same components as an all-pairs comparison."""

import random
from itertools import combinations

from pyspark.sql.functions import expr

from edgeloom.llm import groups
from tests.llm.corpus import connected_component_labels
from tests.samples import collect_as_dict, table


def expected_components(labels: dict, ids) -> dict:
    return connected_component_labels(ids, labels.items())


def test_connected_components_of_long_chain_and_star(spark):
    edges = [(n, n + 1) for n in range(120)] + [(500, n) for n in range(200, 400)]
    ids = {vertex for edge in edges for vertex in edge}
    labels = collect_as_dict(
        groups.connected_groups(table(spark, edges, "a bigint, b bigint"))
    )
    assert labels.keys() == ids and len(set(labels.values())) == 2
    assert expected_components(labels, ids) == connected_component_labels(ids, edges)


def test_clustering_takes_linear_comparisons_despite_bad_pivot(spark, monkeypatch):
    compared_pairs, compare = [], groups._compare

    def compare_spy(*args):
        comparisons = compare(*args)
        compared_pairs.extend(
            comparisons.frame.select("a", "b").collect() if comparisons else []
        )
        return comparisons

    monkeypatch.setattr(groups, "_compare", compare_spy)
    rng = random.Random(5)
    values = {0: 900, 1: 19, 2: 28, 3: 500, 4: 505} | {
        n: rng.randrange(10) for n in range(5, 400)
    }
    members = [
        (bucket, n, n if n == 0 else 1000 - n) for n in values for bucket in (1, 2)
    ]
    labels_df = groups.link_buckets(
        table(spark, members, "bucket bigint, id bigint, rank bigint"),
        table(spark, values.items(), "id bigint, value int"),
        expr("abs(a_value - b_value) <= 10"),
    )
    edges = [
        (a, b) for a, b in combinations(values, 2) if abs(values[a] - values[b]) <= 10
    ]
    actual = collect_as_dict(labels_df)
    expected = connected_component_labels(values, edges)
    assert (
        expected_components(actual, values) == expected
        and len(set(actual.values())) == 2
    )
    assert len(compared_pairs) == len(set(compared_pairs)) < 8 * len(values)
