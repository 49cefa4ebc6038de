"""Test stream consumers with late, duplicate and out-of-order input, and crash recovery."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from edgeloom.plans import files
from edgeloom.plans.storage import get_shared_folder
from edgeloom.streaming import growing_graph, tables
from edgeloom.streaming.activity import LinkActivity, TrendingTargets
from edgeloom.streaming.growing_graph import FriendComponents, ShortestCosts
from edgeloom.streaming.ingest import EdgeIngest
from edgeloom.streaming.link_state import InDegrees
from edgeloom.streaming.tables import BatchTable
from tests.samples import make_id_df, collect_as_dict, rows, table
from tests.settings import session_settings

CHANGES_SCHEMA = (
    "change_id bigint, changed_at timestamp, op string, src string, dst string"
)
BASE_TIMESTAMP = datetime(2024, 3, 5, tzinfo=UTC)


def change(change_id: int, offset_minutes: int, op: str | None, edge) -> tuple:
    return change_id, BASE_TIMESTAMP + timedelta(minutes=offset_minutes), op, *edge


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a batch to the input directory and run a consumer until all input is processed."""

    def run_consumer(consumer, batch, schema, state_partitions=2):
        input_path = str(tmp_path / "inbox")
        if batch:
            table(spark, batch, schema).write.mode("append").parquet(input_path)
        query = consumer.start(
            spark.readStream.schema(schema).parquet(input_path), state_partitions
        )
        query.awaitTermination()
        return query

    return run_consumer


def test_batch_table_supports_versioned_reads_and_idempotent_upserts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "UPSERTS_PER_SNAPSHOT", 3)

    def make_df(**values):
        return table(spark, values.items(), "key string, n int")

    for versions in ([1, 2], [3, 4, 5, 6]):
        batch_table = BatchTable(str(tmp_path), ["key"], make_df(a=0, b=0))
        for n in versions:
            batch_table.upsert(make_df(a=n, c=-n) if n % 2 else make_df(a=n), version=n)
    batch_table.upsert(make_df(a=99), version=2)
    # Simulate a partial write left by a crash.
    (tmp_path / "upserts-7/attempt-0").mkdir(parents=True)
    (tmp_path / "upserts-7/attempt-0/part-0.parquet").write_text("cut short")

    reopened = BatchTable(str(tmp_path), ["key"], make_df(z=1))
    assert collect_as_dict(reopened.read()) == {"a": 6, "b": 0, "c": -5}
    assert collect_as_dict(reopened.read(2)) == {"a": 2, "b": 0, "c": -1}
    assert collect_as_dict(reopened.read(4, keys=make_df(c=0, x=0).select("key"))) == {
        "c": -3
    }
    superseded = [Path(path).name for path in reopened.superseded()]
    assert superseded == ["snapshot-0", "upserts-1", "upserts-2"]


def test_batch_table_deletes_only_old_versions_written_by_same_instance(
    spark, tmp_path
):
    BatchTable(str(tmp_path), ["id"], spark.range(1))
    batch_table = BatchTable(str(tmp_path), ["id"], spark.range(1))
    for version in (1, 2, 3):
        batch_table.replace(spark.range(version), version)
    assert files.list_folder_numbers(spark, str(tmp_path), "snapshot-") == [0, 2, 3]


def test_keyed_read_merges_copartitioned_versions(spark, tmp_path, nothing_is_small):
    batch_table = BatchTable(
        str(tmp_path), ["id"], spark.range(40).selectExpr("id", "0 AS n")
    )
    for version in (1, 2):
        batch_table.upsert(spark.range(30).selectExpr("id", f"{version} AS n"), version)
    keys_df = make_id_df(spark, range(20, 35)).distinct()
    result_df = keys_df.join(batch_table.read(keys=keys_df), "id", "left")
    assert collect_as_dict(result_df) == {
        key: 2 if key < 30 else 0 for key in range(20, 35)
    }


def test_in_degrees_handle_late_and_duplicate_changes_and_crash_between_writes(
    spark, tmp_path, deliver
):
    links_df = table(spark, ["ax", "ax", "bx", (None, "x")], "src string, dst string")

    def make_consumer():
        return InDegrees(str(tmp_path / "state"), links_df)

    def simulate_crash(*_):
        raise OSError("a made-up crash")

    first_batch = [
        change(1, 30, "remove", "ax"),
        change(2, 30, "add", "cx"),
        change(3, 5, "add", "bx"),
    ]
    deliver(make_consumer(), first_batch, CHANGES_SCHEMA)
    second_batch = [
        *[
            change(4, 10, "add", "ax"),
            change(2, 30, "add", "cx"),
            change(5, 0, "remove", "dx"),
        ],
        *[
            change(7, 9, "add", "ay"),
            change(6, 9, "remove", "ay"),
            change(8, 9, "REMOVE", "bx"),
        ],
    ]
    failing_consumer = make_consumer()
    failing_consumer.counts.upsert = simulate_crash
    with pytest.raises(StreamingQueryException, match="a made-up crash"):
        deliver(failing_consumer, second_batch, CHANGES_SCHEMA)
    deliver(make_consumer(), [], CHANGES_SCHEMA)

    assert rows(make_consumer().live_links()) == [
        ("a", "y", 7),
        ("b", "x", 3),
        ("c", "x", 2),
    ]
    assert collect_as_dict(make_consumer().result()) == {"x": 2, "y": 1}


def test_link_activity_uses_utc_hours_and_counts_late_changes_once(
    spark, tmp_path, deliver
):
    first_batch = [change(1, 0, "add", "ax"), change(2, 9000, "remove", "ax")]
    late_batch = [
        change(1, 0, "add", "ax"),
        change(3, 59, "remove", "ay"),
        change(4, 1, None, "by"),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        consumer = LinkActivity(spark, str(tmp_path / "state"))
        deliver(consumer, first_batch, CHANGES_SCHEMA)
        deliver(consumer, late_batch, CHANGES_SCHEMA)
    hourly_counts = {
        start.astimezone(UTC): counts
        for start, counts in collect_as_dict(consumer.result()).items()
    }
    assert hourly_counts == {
        BASE_TIMESTAMP: (1, 1, 1),
        BASE_TIMESTAMP + timedelta(hours=150): (0, 1, 1),
    }


def test_trending_targets_retain_counts_outside_top_k(spark, tmp_path, deliver):
    consumer = TrendingTargets(spark, str(tmp_path / "state"), k=1)
    deliver(
        consumer,
        [change(1, -1, "add", "ax"), change(2, -2, "add", "ay")],
        CHANGES_SCHEMA,
    )
    deliver(
        consumer,
        [change(3, -3, "add", "ax"), change(4, -4, "add", "by")],
        CHANGES_SCHEMA,
    )
    assert rows(consumer.result()) == [(date(2024, 3, 4), 1, "y", 2)]


def test_ingest_quarantines_malformed_lines_and_does_not_reprocess_input(
    spark, tmp_path, deliver
):
    schema = "line_id bigint, line string"
    consumer = EdgeIngest(spark, str(tmp_path / "state"))
    assert consumer.result().isEmpty()
    deliver(consumer, [(1, "a b"), (2, " "), (3, "a b c")], schema)
    deliver(consumer, [(4, "a b")], schema)
    assert rows(consumer.result()) == [(1, "a", "b"), (4, "a", "b")]
    assert rows(consumer.quarantine()) == [(3, "a b c")]


def test_shortest_costs_use_edge_received_before_its_source_is_reachable(
    spark, tmp_path, deliver
):
    schema = "src bigint, dst bigint, weight int"
    consumer = ShortestCosts(
        str(tmp_path / "state"), make_id_df(spark, [1, 1, 6]), source=1
    )
    deliver(consumer, [(2, 3, 1), (1, 3, 9), (1, 4, -1), (1, 5, None)], schema)
    assert collect_as_dict(consumer.result()) == {
        1: 0,
        2: None,
        3: 9,
        4: None,
        5: None,
        6: None,
    }
    deliver(consumer, [(1, 2, 2)], schema)
    assert collect_as_dict(consumer.costs.upserted(2)) == {2: 2, 3: 3}


def test_small_batch_updates_costs_without_building_full_adjacency(
    spark, tmp_path, deliver, monkeypatch
):
    schema = "src bigint, dst bigint, weight int"
    consumer = ShortestCosts(str(tmp_path / "state"), make_id_df(spark, [0]), source=0)
    deliver(
        consumer,
        [(0, n, 9) for n in range(1, 99)] + [(1, 2, 1), (2, 3, 1), (3, 1, 0)],
        schema,
    )
    monkeypatch.setattr(growing_graph, "Adjacency", None)
    deliver(consumer, [(0, 1, 2), (200, 1, 0)], schema)
    assert collect_as_dict(consumer.costs.upserted(2)) == {1: 2, 2: 3, 3: 4, 200: None}


def test_single_edge_batch_prunes_stored_edge_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 50)
    schema = "src bigint, dst bigint, weight int"
    arcs = [(0, n, 9) for n in range(1, 30)] + [
        (n, n + 1000, 1) for n in range(1, 1001)
    ]
    consumer = ShortestCosts(str(tmp_path), make_id_df(spark, [0]), source=0)
    consumer._apply(table(spark, arcs, schema), 1)
    stored_files = set(consumer.edges.upserted(1).inputFiles())
    scanned_files = set()
    original_read = consumer.edges.read

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        scanned_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(consumer.edges, "read", spy_read)
    consumer._apply(table(spark, [(0, 7, 2)], schema), 2)
    assert collect_as_dict(consumer.costs.upserted(2)) == {7: 2, 1007: 3}
    assert len(stored_files) == 32 and 1 <= len(scanned_files & stored_files) <= 2
    assert consumer.result().filter("cost IS NOT NULL").count() == 59


def test_state_store_uses_rocksdb_and_requested_partition_count(
    spark, tmp_path, deliver
):
    consumer = LinkActivity(spark, str(tmp_path / "state"))
    query = deliver(
        consumer, [change(1, 0, "add", "ax")], CHANGES_SCHEMA, state_partitions=11
    )
    for operator in query.lastProgress["stateOperators"]:
        assert operator["numShufflePartitions"] == 11
        assert any(name.startswith("rocksdb") for name in operator["customMetrics"])


def test_component_merge_upserts_only_relabelled_members(spark, tmp_path, deliver):
    schema = "src bigint, dst bigint, relationship string"
    consumer = FriendComponents(
        str(tmp_path / "state"), make_id_df(spark, [1, 2, 3, 4, 5, None])
    )
    deliver(consumer, [(2, 1, "friend"), (3, 4, "friend"), (5, 0, "friend")], schema)
    entries_before = files.entries(spark, get_shared_folder(spark))
    deliver(consumer, [(4, 2, "friend"), (0, 1, "friend"), (5, 1, "follow")], schema)
    assert files.entries(spark, get_shared_folder(spark)) == entries_before
    assert collect_as_dict(consumer.result()) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5}
    assert collect_as_dict(consumer.members.upserted(2)) == {3: 1, 4: 1}
