"""Helpers for choosing partition counts and execution strategies from query plan statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from edgeloom.plans.sessions import with_settings

SMALL_TABLE_BYTES = 16 * 2**20
BYTES_PER_PARTITION = 128 * 2**20
ROW_BYTES = 64
# Minimum rows per core for extra parallelism to outweigh the cost of more shuffle blocks.
ROWS_PER_CORE = 50_000
BASELINE_CORES = 64
# Shuffle blocks grow quadratically with the partition count. Above this limit, spilling is cheaper.
MAX_STEP_PARTITIONS = 32_768
# Narrow rows expand to many times their on-disk size during a sort or hash aggregation.
SMALL_TASK_BYTES = 16 * 2**20
SHUFFLE_EXPANSION_FACTOR = 4

_SCAN_OPERATORS = {"LogicalRelation", "Project", "Filter", "Generate"}


def parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, capped at ``spark.sql.shuffle.partitions``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, spark.sparkContext.defaultParallelism)


def width_for(cores: int, rows: int, row_bytes: int = ROW_BYTES) -> int:
    """Return the partition count for a step that expands its input to ``rows`` output rows.

    Adaptive query execution (AQE) would size such a step by its input and use too few tasks.
    """
    partitions_by_cores = min(cores, max(BASELINE_CORES, rows // ROWS_PER_CORE))
    partitions_by_size = math.ceil(rows * row_bytes / BYTES_PER_PARTITION)
    return max(partitions_by_cores, min(partitions_by_size, MAX_STEP_PARTITIONS))


def with_bounded_partition_size(frame: DataFrame) -> DataFrame:
    """Rebind ``frame`` to an isolated session where larger inputs get more tasks, not larger ones."""
    input_bytes = 0
    leaves = _optimized_plan(frame).collectLeaves().iterator()
    while leaves.hasNext():
        leaf = leaves.next()
        input_bytes += (
            leaf.stats().sizeInBytes() if leaf.nodeName() == "LogicalRelation" else 0
        )
    partitions_by_size = min(
        MAX_STEP_PARTITIONS,
        math.ceil(input_bytes * SHUFFLE_EXPANSION_FACTOR / SMALL_TASK_BYTES),
    )
    num_partitions = max(
        partitions_by_size,
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    max_scan_bytes = SMALL_TASK_BYTES // SHUFFLE_EXPANSION_FACTOR
    broadcast_threshold = min(
        max_scan_bytes, frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(max_scan_bytes),
        # Every task holds the whole broadcast table, and an unsplit skewed key goes to one task.
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_threshold),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
            SMALL_TASK_BYTES
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SMALL_TASK_BYTES),
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    return with_settings(frame, settings)


def hash_join_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that let AQE use a shuffled hash join if one side's partitions are all small."""
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return {
        advisory_key: str(
            min(
                SMALL_TASK_BYTES,
                java_utils.byteStringAsBytes(spark.conf.get(advisory_key)),
            )
        ),
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(
            SMALL_TASK_BYTES
        ),
    }


def is_small(frame: DataFrame) -> bool:
    """Return whether the estimated size of ``frame`` is small enough to fit in a single task."""
    threshold = min(
        SMALL_TABLE_BYTES, frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return estimated_bytes(frame) <= threshold


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``, which tends to be too high after joins."""
    return _optimized_plan(frame).stats().sizeInBytes()


def is_file_scan(frame: DataFrame) -> bool:
    """Return whether ``frame`` is a simple file scan, so materializing would not speed up reads."""
    plan = _optimized_plan(frame)
    while plan.nodeName() in _SCAN_OPERATORS and plan.deterministic():
        if plan.children().isEmpty():
            return bool(frame.inputFiles())
        plan = plan.children().head()
    return False


def _optimized_plan(frame: DataFrame):
    return frame._jdf.queryExecution().optimizedPlan()
