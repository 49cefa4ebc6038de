"""Tests for the shared plan utilities: correctness, skew handling and resource cleanup."""

import time
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    rand,
    spark_partition_id,
)

from edgeloom.operators.propagation import (
    propagate_until_converged,
    propagate_in_stages,
)
from edgeloom.plans import adjacency as loops
from edgeloom.plans import files
from edgeloom.plans.adjacency import Adjacency, own_state_value, sent
from edgeloom.plans.joins import lookup_join, tiled_join
from edgeloom.plans.ordering import (
    with_row_numbers,
    with_running_total,
    top_k_per_group,
)
from edgeloom.plans.savepoints import Savepoints
from edgeloom.plans.sizing import (
    MAX_STEP_PARTITIONS,
    estimated_bytes,
    is_file_scan,
    width_for,
)
from edgeloom.plans.storage import (
    checkpoint,
    materialize,
    get_shared_folder,
    drop_size_estimate,
)
from tests.samples import (
    make_graph,
    generate_skewed_edges,
    collect_as_dict,
    get_executed_plan,
    record_shuffle_row_counts,
    rows,
    table,
)
from tests.settings import session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "save", [materialize, lambda df, **metrics: checkpoint(df, 2, **metrics)]
)
def test_saved_results_remain_in_shared_folder_until_released(spark, save):
    entries_before = files.entries(spark, get_shared_folder(spark))
    conf_before = spark.conf.getAll
    saved = save(spark.range(10), total=F.sum("id"))
    assert (saved.rows, saved.metrics["total"], saved.frame.count()) == (10, 45, 10)
    assert (
        len(files.entries(spark, get_shared_folder(spark))) == len(entries_before) + 1
    )
    saved.release()
    assert files.entries(spark, get_shared_folder(spark)) == entries_before
    assert spark.conf.getAll == conf_before


def test_checkpoint_cleans_up_upstream_shuffle_files(spark):
    def list_shuffle_files() -> set[str]:
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        file_names = disk_manager.getAllFiles().mkString("\n").splitlines()
        return {name for name in file_names if "shuffle_" in name}

    files_before = list_shuffle_files()
    counts_df = spark.range(99).groupBy(col("id") % 9).count()
    saved = checkpoint(counts_df, 3)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before and len(rows(saved.frame)) == 9


def test_partition_count_scales_with_data_size_up_to_limit():
    assert width_for(cores=8, rows=10**5) == 8
    assert width_for(cores=8, rows=2**24, row_bytes=512) == 64
    assert width_for(cores=8000, rows=10**7) == 200
    assert width_for(cores=8000, rows=10**12) == MAX_STEP_PARTITIONS


def test_is_file_scan_accepts_only_deterministic_file_scans(spark):
    stored_df = materialize(spark.range(9)).frame
    assert is_file_scan(stored_df.filter("id > 2").selectExpr("explode(array(id, 1))"))
    assert not any(
        map(
            is_file_scan,
            [stored_df.distinct(), stored_df.select(rand()), spark.range(9)],
        )
    )


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(
    spark, nothing_is_small
):
    fact_df = spark.range(60_000).selectExpr(
        "IF(id & 1 = 0, 0, id) AS key", "hash(id) AS payload"
    )
    dimension_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, low_skew_thresholds):
        sums_df = (
            lookup_join(fact_df, dimension_df, "key")
            .groupBy("key")
            .agg(F.sum("count"), F.max("payload"))
        )
        assert "skew=true" in get_executed_plan(sums_df)
        assert collect_as_dict(sums_df)[0][0] == 30_000


def test_tiled_join_matches_inner_join_and_spreads_hot_key_across_partitions(spark):
    left = table(
        spark, [(int(n > 3), n) for n in range(60)] + [(1, 9)], "key int, a int"
    )
    right = table(
        spark, [(int(n > 1), n) for n in range(50)] + [(2, 0)], "key int, b int"
    )
    joined_df = tiled_join(left, right, "key", tile_rows=8).select(
        "*", spark_partition_id()
    )
    assert [row[:3] for row in rows(joined_df)] == rows(left.join(right, "key"))
    rows_per_partition = Counter(row[3] for row in rows(joined_df))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_running_totals_continue_across_range_partitions(spark):
    records = [("hot" if n % 4 else f"g{n % 12}", n, n % 5) for n in range(400)]
    df = table(spark, records, "team string, n int, amount int")
    with session_settings(spark, NO_COALESCE_CONF):
        totals = rows(with_running_total(df, ["team"], ["n"], col("amount"), "total"))
        row_numbers = rows(with_row_numbers(df.select("n"), [], [desc("n")]))
    for team in {record[0] for record in records}:
        team_rows = [row for row in totals if row[0] == team]
        assert [row[3] for row in team_rows] == list(
            accumulate(row[2] for row in team_rows)
        )
    assert row_numbers == [(n, 400 - n) for n in range(400)]


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(100).selectExpr("id > 0 AS hot", "id"), ["hot"], ["id"], 2
    )
    assert rows(top_df) == [(False, 0, 1), (True, 1, 1), (True, 2, 2)]
    assert "Partial" in get_executed_plan(top_df)


def test_superstep_shuffles_only_partially_aggregated_messages(spark):
    graph = make_graph(spark, generate_skewed_edges(1))
    with Adjacency(graph.pairs) as adjacency:
        step = adjacency.superstep([F.sum(sent("n")).alias("n")])
        state = adjacency.repeat(graph.ids.selectExpr("id", "1L AS n"), step, 1)
        plan = get_executed_plan(step(state.frame))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_adjacency_shards_hubs_and_duplicate_edges(
    spark, nothing_is_small, broadcast_threshold
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    edges = generate_skewed_edges(2, vertices=600) + [(5, 6, 2)] * 900
    graph = make_graph(spark, edges)
    with Adjacency(graph.edges, ["weight"]) as adjacency:
        list_sizes = adjacency.lists.selectExpr(
            "spark_partition_id()", "size(targets)"
        ).collect()
        assert rows(adjacency.edges) == sorted(edges)
        count_exprs = [count("dst"), count_if(isnull("dst"))]
        step = adjacency.superstep(
            [*count_exprs, own_state_value("out_degree"), own_state_value("out_weight")]
        )
        stats_by_vertex = collect_as_dict(step(graph.ids))

    edges_per_partition = Counter()
    for partition, size in list_sizes:
        edges_per_partition[partition] += size
    assert max(size for _, size in list_sizes) < len(edges) / 12
    assert max(edges_per_partition.values()) < len(edges) / 4
    for vertex, stats in stats_by_vertex.items():
        weights = [weight for src, _, weight in edges if src == vertex]
        assert stats == (
            sum(dst == vertex for _, dst, _ in edges),
            1,
            len(weights),
            sum(weights),
        )


def simulate_executor_loss(spark) -> None:
    """Drop all cached blocks and shuffle outputs."""
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_propagation_survives_executor_loss_and_keeps_one_checkpoint(spark):
    graph = make_graph(spark, [(n, n + 1) for n in range(10)])
    entries_before = files.entries(spark, get_shared_folder(spark))
    with Adjacency(graph.pairs) as adjacency:
        initial_df = graph.ids.selectExpr("id", "id AS low")
        for _, state in propagate_in_stages(adjacency, initial_df, {"low": col("low")}):
            simulate_executor_loss(spark)
    assert collect_as_dict(state.frame.select("id", "low")) == dict.fromkeys(
        range(11), 0
    )
    assert (
        len(files.entries(spark, get_shared_folder(spark))) == len(entries_before) + 1
    )


@pytest.mark.parametrize("greatest", [False, True])
def test_late_supersteps_shuffle_only_the_frontier(
    spark, nothing_is_small, monkeypatch, greatest
):
    # The 2,000 targets of a sharded hub converge immediately, while the value keeps
    # propagating one hop per superstep along a chain with back edges.
    chain = [(-n, -n - 1) for n in range(9)]
    graph = make_graph(
        spark, [*((0, n) for n in range(1, 2001)), *chain, (-6, 0), (-7, -5)]
    )
    initial_df = graph.ids.filter("id > -8").selectExpr(
        "id", "IF(id = 0, 5, NULL) AS value"
    )
    shuffle_row_counts = record_shuffle_row_counts(monkeypatch)
    with Adjacency(graph.pairs) as adjacency:
        steps, state = propagate_until_converged(
            adjacency, initial_df, {"value": col("value")}, greatest=greatest
        )
    assert shuffle_row_counts[-3] > 4 * 2000 and max(shuffle_row_counts[-2:]) < 40
    hops = {n: 1 if n > 0 else -n for n in range(-9, 2001)}
    assert collect_as_dict(state.frame) == {
        vertex: (5, steps - hop) for vertex, hop in hops.items()
    }


def test_small_frontier_search_rarely_checkpoints_full_state_and_survives_executor_loss(
    spark, monkeypatch
):
    graph = make_graph(
        spark, [*((0, n) for n in range(1, 2001)), *((-n, -n - 1) for n in range(30))]
    )
    initial_df = graph.ids.selectExpr("id", "IF(id = 0, 0, NULL) AS hops")
    entries_before = files.entries(spark, get_shared_folder(spark))
    checkpoint_row_counts = []

    def checkpoint_then_lose_executor(df, partitions, **metrics):
        saved = checkpoint(df, partitions, **metrics)
        checkpoint_row_counts.append(saved.rows)
        simulate_executor_loss(spark)
        return saved

    with Adjacency(graph.pairs) as adjacency:
        monkeypatch.setattr(loops, "checkpoint", checkpoint_then_lose_executor)
        shuffle_row_counts = record_shuffle_row_counts(monkeypatch)
        steps, state = propagate_until_converged(
            adjacency, initial_df, {"hops": expr("hops + 1")}
        )
    assert checkpoint_row_counts == [2031, 2031, 2031, 4, 8, 2031, 4, 8, 10, 2031]
    assert shuffle_row_counts[0] > 4 * 2000 and max(shuffle_row_counts[1:]) < 50
    hops = {n: 1 if n > 0 else -n for n in range(-30, 2001)}
    assert collect_as_dict(state.frame) == {
        vertex: (hop, steps - hop) for vertex, hop in hops.items()
    }
    assert (
        len(files.entries(spark, get_shared_folder(spark))) == len(entries_before) + 1
    )
    join_plan = get_executed_plan(
        state.frame.join(state.frame.select("id").hint("merge"), "id")
    )
    assert "Sort [" not in join_plan and "Exchange" not in join_plan


def test_each_stage_matches_reference_supersteps_as_frontier_shrinks_and_grows(spark):
    # Vertex 0 reaches a large fan-out directly at high cost, and at lower cost
    # through a long chain that continues past it.
    edges = [(0, 100, 90), (14, 100, 0), *((n, n + 1, 1) for n in range(40))]
    edges += [(100, n, n % 5) for n in range(101, 300)] + [
        (n, 3, 0) for n in range(101, 300, 9)
    ]
    graph = make_graph(spark, edges)
    origins = {"near": 0, "far": 25}
    initial_df = graph.ids.withColumns(
        {n: expr(f"IF(id = {o}, 0, NULL)") for n, o in origins.items()}
    )

    def simulate_supersteps(steps: int, origin: int) -> dict:
        state = {origin: (0, 0)}
        for _ in range(steps):
            messages = [
                (dst, state[src][0] + weight)
                for src, dst, weight in edges
                if src in state
            ]
            state = {vertex: (cost, age + 1) for vertex, (cost, age) in state.items()}
            for vertex, cost in messages:
                if vertex not in state or cost < state[vertex][0]:
                    state[vertex] = cost, 0
        return state

    message_exprs = {name: expr(f"{name} + weight") for name in origins}
    steps_by_stage = []
    with Adjacency(graph.edges) as adjacency:
        for steps, state in propagate_in_stages(
            adjacency, initial_df, message_exprs, limit=35
        ):
            near, far = (
                simulate_supersteps(steps, origin) for origin in origins.values()
            )
            assert collect_as_dict(state.frame) == {
                vertex: near.get(vertex, (None, None)) + far.get(vertex, (None, None))
                for vertex in (*range(41), *range(100, 300))
            }
            steps_by_stage.append(steps)
    assert steps_by_stage == [4, 8, 12, 16, 20, 24, 28, 35]


def test_savepoints_ignore_partial_writes_and_different_inputs(spark, tmp_path):
    input_df = spark.range(5)
    savepoints = Savepoints(str(tmp_path), [input_df], ("job", 1))
    assert savepoints.latest() == (0, None)
    savepoints.save(2, input_df)
    later_run = Savepoints(str(tmp_path), [input_df], ("job", 1))
    later_run.save(6, spark.range(2))
    later_run.save(10, spark.range(1))
    # Simulate a partial write left behind by a crash.
    partial_dir = Path(savepoints.folder, "step=11", "attempt-0")
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_text("cut short")

    reordered = Savepoints(str(tmp_path), [input_df.orderBy(desc("id"))], ("job", 1))
    assert reordered.latest()[0] == 10
    assert reordered.latest(at_most=9)[1].count() == 5
    assert Savepoints(str(tmp_path), [spark.range(1, 6)], ("job", 1)).latest() == (
        0,
        None,
    )
    assert Savepoints(str(tmp_path), [input_df], ("job", 2)).latest() == (0, None)


def test_drop_size_estimate_preserves_checkpoint_partitioning(spark):
    saved_df = checkpoint(
        spark.range(99).groupBy((col("id") % 9).alias("key")).count(), 8
    ).frame
    unsized_df = drop_size_estimate(saved_df)
    assert estimated_bytes(saved_df) < estimated_bytes(unsized_df) == 2**63 - 1
    assert "Exchange" not in get_executed_plan(unsized_df.groupBy("key").sum("count"))
