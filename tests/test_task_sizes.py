"""Test that more stored links increase task count, not task size, for any shuffle partition setting."""

import pytest

from edgeloom.graph import build_graph
from edgeloom.operators.degrees import degrees
from edgeloom.operators.history import link_history
from edgeloom.plans import sizing
from edgeloom.plans.storage import materialize
from tests.samples import get_executed_plan
from tests.settings import session_settings
from tests.stages import recorded_stages

NUM_LINKS = 20_000


@pytest.fixture
def links(spark, nothing_is_small, monkeypatch):
    monkeypatch.setattr(sizing, "SMALL_TASK_BYTES", 2**15, raising=False)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(spark, shuffle_conf):
        yield materialize(
            spark.range(NUM_LINKS).selectExpr("id src", f"id * 7 % {NUM_LINKS} dst")
        ).frame


def test_link_history_bounds_rows_per_task(spark, links):
    changes_df = links.filter("src < 10").selectExpr(
        "*",
        "src AS change_id",
        "timestamp_seconds(src) AS changed_at",
        "'remove' AS op",
    )
    with recorded_stages(spark) as stages:
        periods = link_history(links, changes_df).collect()
    assert (
        len(periods) == NUM_LINKS
        and sum(row.valid_to is not None for row in periods) == 10
    )
    assert max(stage.rows_fetched / stage.tasks for stage in stages) < NUM_LINKS / 3


def test_degrees_bounds_rows_per_task(spark, links):
    with recorded_stages(spark) as stages:
        degree_rows = degrees(build_graph(spark.range(NUM_LINKS), links)).collect()
    assert sorted(degree_rows) == [(vertex, 1, 1) for vertex in range(NUM_LINKS)]
    assert max(stage.rows_fetched / stage.tasks for stage in stages) < NUM_LINKS / 3


def test_bounded_edge_partitions_do_not_broadcast_vertex_ids(spark, links):
    vertices_df = materialize(spark.range(NUM_LINKS)).frame
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "64m"}
    with session_settings(spark, broadcast_conf):
        edges_df = sizing.with_bounded_partition_size(
            build_graph(vertices_df, links).edges
        )
        assert (
            "Broadcast" not in get_executed_plan(edges_df)
            and edges_df.count() == NUM_LINKS
        )
