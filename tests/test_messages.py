"""Tests for message passing and maximum value propagation."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from edgeloom.graph import Graph
from edgeloom.operators import messages
from edgeloom.operators.messages import aggregate_messages, pregel
from edgeloom.operators.propagation import max_value, propagate_max
from edgeloom.operators.reports import max_value_report
from tests.samples import (
    ROAD_EDGES,
    VALUE_EDGES,
    VERTEX_VALUES,
    make_graph,
    collect_as_dict,
    record_plans,
    rows,
    table,
)

LARGEST, SMALLEST = 2**31 - 1, -(2**31)


def make_valued_graph(spark, values, edges) -> Graph:
    vertices = table(spark, values, "id bigint, value int")
    return Graph(vertices, table(spark, edges, "src bigint, dst bigint"))


def test_aggregate_messages_uses_custom_message_and_aggregation(spark):
    send_expr = when(col("edge.weight") > 2, col("edge.weight") * col("src.id"))
    received = aggregate_messages(make_graph(spark, ROAD_EDGES), send_expr, F.sum)
    assert collect_as_dict(received) == {
        2: (4, 1),
        3: (10, 1),
        4: (40, 2),
        5: (9, 1),
        6: (44, 1),
    }


@pytest.mark.parametrize(
    ("max_iter", "expected"),
    [
        (0, {1: (9, 0), 2: (1, 0), 3: (6, 0), 4: (8, 0)}),
        (1, {1: (9, 0), 2: (9, 1), 3: (6, 0), 4: (8, 0)}),
        (None, {1: (9, 0), 2: (9, 1), 3: (9, 2), 4: (9, 2)}),
    ],
)
def test_pregel_stops_at_max_iter_or_when_no_messages_are_sent(
    spark, max_iter, expected
):
    send_expr = expr("IF(src.state > dst.state, src.state, NULL)")
    graph = make_valued_graph(spark, VERTEX_VALUES, VALUE_EDGES)
    assert (
        collect_as_dict(
            pregel(graph, col("value"), send_expr, F.max, col("msg"), max_iter)
        )
        == expected
    )


def test_only_vertices_that_receive_messages_stay_active(spark, nothing_is_small):
    graph = make_graph(spark, [("a", "b"), ("b", "c"), ("b", "c")])
    states = pregel(graph, lit(1), col("src.state"), F.sum, expr("state + msg"))
    assert collect_as_dict(states) == {"a": (1, 0), "b": (2, 1), "c": (7, 2)}


def test_superstep_shuffles_at_most_twice_and_splits_skewed_destination(
    spark, nothing_is_small, monkeypatch
):
    plans = record_plans(monkeypatch, messages)
    edges = [(n, 0, 2) for n in range(1, 300)] + [(n, n + 1, 1) for n in range(1, 299)]
    graph = make_graph(spark, edges)
    graph = Graph(
        graph.vertices, graph.edges.withColumn("remark", col("src").cast("string"))
    )
    send_expr = expr("IF(dst.state < 1000, edge.weight, NULL)")
    states = collect_as_dict(
        pregel(graph, lit(0), send_expr, F.sum, expr("state + msg"), max_iter=4)
    )
    assert states == {0: (2 * (299 + 298), 2)} | {
        n: 2 * (min(n - 1, 4),) for n in range(1, 300)
    }
    for plan in plans[1:]:
        assert plan.count("Exchange hashpartitioning") == 2
        assert "BroadcastHashJoin" in plan and "remark" not in plan


def test_max_propagates_to_every_vertex_in_cycle(spark):
    values = propagate_max(
        make_valued_graph(spark, VERTEX_VALUES, VALUE_EDGES), "value"
    )
    assert collect_as_dict(values) == {1: 9, 2: 9, 3: 9, 4: 9}
    report = max_value_report(values, "value")
    assert rows(report) == [(9, 4, "9 is the maximum value in the graph")]


def test_propagation_follows_edge_direction_and_handles_int_bounds(spark):
    initial_values = {1: 3, 2: 7, 3: LARGEST, 4: 0, 5: SMALLEST, 6: None, 7: None}
    graph = make_valued_graph(
        spark, initial_values.items(), [(1, 2), (3, 4), (5, 6), (7, 5), (7, 7)]
    )
    assert collect_as_dict(propagate_max(graph, "value")) == {
        **initial_values,
        4: LARGEST,
        6: SMALLEST,
    }
    assert rows(max_value(graph, "value")) == [(LARGEST,)]


def test_max_is_null_when_all_values_are_null(spark):
    values = table(spark, [(1, None)], "id bigint, value int")
    assert rows(max_value_report(values, "value")) == [(None, 0, None)]
