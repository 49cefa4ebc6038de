"""Small sample graphs and helpers for the tests. All names and ages are fictional."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from edgeloom.functions.rows import create_summary_df as table
from edgeloom.graph import Graph
from edgeloom.plans.sessions import with_settings

VERTEX_VALUES = [(1, 9), (2, 1), (3, 6), (4, 8)]
VALUE_EDGES = [(1, 2), (2, 3), (2, 4), (3, 4), (3, 1)]

ROAD_LABELS = list(enumerate("ABCDEF", start=1))
ROAD_EDGES = [
    (1, 2, 4),
    (1, 3, 2),
    (2, 3, 5),
    (2, 4, 10),
    (3, 5, 3),
    (5, 4, 4),
    (4, 6, 11),
]

# Seven vertices, a to g: g is isolated, d ties with f, and b and c alternate as the top rank.
SOCIAL_IDS = "abcdefg"
SOCIAL_EDGES = [
    tuple(pair) for pair in ("ab", "bc", "cb", "fc", "ef", "ed", "da", "ae")
]


def make_graph(spark, edges, ids=None, weight: str = "int") -> Graph:
    """Build a graph from ``(src, dst[, weight])`` tuples; ``ids`` defaults to their endpoints."""
    ids = (
        sorted({vertex for edge in edges for vertex in edge[:2]})
        if ids is None
        else list(ids)
    )
    id_type = "string" if ids and isinstance(ids[0], str) else "bigint"
    weighted_edges = [edge if len(edge) == 3 else (*edge, 1) for edge in edges]
    return Graph(
        table(spark, [(vertex,) for vertex in ids], f"id {id_type}"),
        table(spark, weighted_edges, f"src {id_type}, dst {id_type}, weight {weight}"),
    )


def make_id_df(spark, ids) -> DataFrame:
    """Create a single-column DataFrame from integer ``ids``."""
    return table(spark, [(vertex,) for vertex in ids], "id bigint")


def generate_random_edges(
    seed: int, vertices: int, edges: int, max_weight: int = 3
) -> list[tuple]:
    """Generate weighted edges with duplicates, self-loops, zero weights and many ties."""
    randrange = random.Random(seed).randrange
    return [
        (randrange(vertices), randrange(vertices), randrange(max_weight + 1))
        for _ in range(edges)
    ]


def generate_skewed_edges(seed: int, vertices: int = 300) -> list[tuple]:
    """Generate edges where vertex 0 is the source of a third and the target of another third."""
    out_edges = [(0, vertex, 1 + vertex % 7) for vertex in range(1, vertices)]
    in_edges = [(vertex, 0, 1 + vertex % 5) for vertex in range(1, vertices)]
    return out_edges + in_edges + generate_random_edges(seed, vertices, vertices)


def rows(frame: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    collected = [tuple(row) for row in frame.collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_as_dict(frame: DataFrame) -> dict:
    """Map the first column to the second, or to a tuple of the rest if there are more than two."""
    collected = frame.collect()
    values = {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in collected}
    assert len(values) == len(collected), "the first column is not unique"
    return values


def get_executed_plan(frame: DataFrame) -> str:
    """Execute ``frame`` and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def record_plans(monkeypatch, module) -> list[str]:
    """Return a list that captures the physical plan of each later checkpoint in ``module``."""
    plans, original_checkpoint = [], module.checkpoint

    def checkpoint_spy(frame: DataFrame, partitions: int, **metrics):
        conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": partitions,
        }
        plan = with_settings(frame, conf)._jdf.queryExecution().executedPlan()
        plans.append(plan.toString())
        return original_checkpoint(frame, partitions, **metrics)

    monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    return plans


def record_shuffle_row_counts(monkeypatch) -> list[int]:
    """Return a list that captures the number of rows shuffled by each later checkpoint."""
    counts = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def count_shuffled_rows(plan) -> int:
        children = plan.children()
        metric = plan.metrics().get("shuffleRecordsWritten")
        node_rows = metric.get().value() if metric.isDefined() else 0
        return node_rows + sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )

    def checkpoint_spy(frame: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(frame)
        counts.append(count_shuffled_rows(frame._jdf.queryExecution().executedPlan()))
        return checkpointed_df

    monkeypatch.setattr(ClassicDataFrame, "checkpoint", checkpoint_spy)
    return counts
