"""Persist intermediate results to shared storage so that they survive executor loss.

There are two ways to truncate a plan's lineage. :func:`materialize` writes a Parquet table, which
gives downstream plans accurate size statistics and column pruning. :func:`checkpoint` preserves
partitioning instead, which lets iterative algorithms join without reshuffling.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any, ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from edgeloom.plans import files
from edgeloom.plans.sessions import dataframe_from_plan, moved, with_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")

# Shuffle files are never reused after the write, so delete them without waiting for GC.
_WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_CHECKPOINT_WRITE_SETTINGS = _WRITE_SETTINGS | {
    # Checkpointing an adaptive plan loses its output partitioning.
    "spark.sql.adaptive.enabled": "false",
    # Omit codegen stage IDs from class names so that all supersteps reuse the compiled classes.
    "spark.sql.codegen.useIdInClassName": "false",
    # Destination vertices per task far exceed the first-level hash map, so it only adds a probe.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


@dataclass(frozen=True)
class Materialized:
    """A materialized table or checkpoint, with the metrics observed during the write."""

    frame: DataFrame
    metrics: Mapping[str, Any]
    _path: str

    @property
    def rows(self) -> int:
        """The number of rows written."""
        return self.metrics["rows"]

    @property
    def _name(self) -> str:
        return self._path.rpartition("/")[2]

    def release(self) -> None:
        """Delete this result's files. Its DataFrame cannot be read afterwards."""
        file_system, hadoop_path = files.resolve_hadoop_path(
            self.frame.sparkSession, self._path
        )
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


_materialized_in_scope: ContextVar[list[Materialized]] = ContextVar("saved_in_block")


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Release all tables and checkpoints created inside the ``with`` block on exit.

    Long-running applications should wrap each unit of work in this and write their output before
    the block exits.
    """
    tracked: list[Materialized] = []
    token = _materialized_in_scope.set(tracked)
    try:
        yield
    finally:
        _materialized_in_scope.reset(token)
        for result in tracked:
            result.release()


def tidy(operator: Callable[_Arguments, _Result]) -> Callable[_Arguments, _Result]:
    """Decorate ``operator`` to release the intermediate tables that its result does not depend on.

    The operator must return a DataFrame or a tuple containing DataFrames.
    """

    @wraps(operator)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        outer_scope = _materialized_in_scope.get([])
        with released_afterwards():
            result = operator(*args, **kwargs)
            outputs = result if isinstance(result, tuple) else [result]
            frames = [output for output in outputs if isinstance(output, DataFrame)]
            tracked = _materialized_in_scope.get()
            referenced = set().union(*map(_input_folder_names, frames))
            outer_scope.extend(table for table in tracked if table._name in referenced)
            tracked[:] = [table for table in tracked if table._name not in referenced]
        return result

    return wrapper


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Without that setting, the context's own checkpoint folder serves. Only a single-machine session
    may have neither; it gets a temporary folder.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    if configured_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        file_system, hadoop_path = files.resolve_hadoop_path(spark, configured_dir)
        if not (current_dir or "").startswith(
            file_system.makeQualified(hadoop_path).toString()
        ):
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="edgeloom-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory in shared storage, deleted when Spark exits, and return its path."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(
    frame: DataFrame, read_in: SparkSession | None = None, **metrics: Column
) -> Materialized:
    """Write ``frame`` to shared storage as Parquet, collecting ``metrics`` in the same pass.

    The table is read back in the ``read_in`` session, which defaults to the session of ``frame``.
    """
    spark = read_in or frame.sparkSession
    path = scratch_path(spark, "table")
    # Each session has its own Python workers, so cloning it would double their memory per executor.
    write_df = (
        frame if _has_python_udf(frame) else with_settings(frame, _WRITE_SETTINGS)
    )
    observed_df, observation = _observe(write_df, metrics)
    observed_df.write.mode("append").parquet(path)
    return _track(
        Materialized(
            spark.read.schema(frame.schema).parquet(path), observation.get, path
        )
    )


def checkpoint(frame: DataFrame, partitions: int, **metrics: Column) -> Materialized:
    """Checkpoint ``frame`` using ``partitions`` shuffle partitions, collecting ``metrics``."""
    spark = frame.sparkSession
    get_shared_folder(spark)
    settings = _CHECKPOINT_WRITE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(partitions)
    }
    observed_df, observation = _observe(with_settings(frame, settings), metrics)
    checkpointed_df = moved(observed_df.checkpoint(), spark)
    path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return _track(Materialized(checkpointed_df, observation.get, path))


def cleanup_unused_shuffles(spark: SparkSession) -> None:
    """Trigger a driver GC to remove unreferenced shuffles ahead of Spark's 30-minute periodic GC.

    :func:`checkpoint` cleans up its own shuffles, as does :func:`materialize` unless the plan
    contains a Python UDF.
    """
    spark._jvm.System.gc()


def drop_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Drop the size statistics from a checkpointed DataFrame, preserving its partitioning.

    In an iterative self-join, the estimate's digit count would otherwise multiply every iteration.
    """
    spark = checkpointed_df.sparkSession
    plan = checkpointed_df._jdf.logicalPlan()
    scala_none = spark._jvm.scala.Option.empty()
    plan_args = (
        plan.output(),
        plan.rdd(),
        plan.outputPartitioning(),
        plan.outputOrdering(),
    )
    plan_without_stats = plan.copy(
        *plan_args, False, scala_none, spark._jsparkSession, scala_none, scala_none
    )
    return dataframe_from_plan(plan_without_stats, spark)


def _has_python_udf(frame: DataFrame) -> bool:
    patterns = getattr(
        frame.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return frame._jdf.logicalPlan().containsPattern(patterns.PYTHON_UDF())


def _input_folder_names(frame: DataFrame) -> set[str]:
    """Return the directory names of the tables and checkpoints read by the plan's leaf nodes."""
    names = set()
    leaves = frame._jdf.logicalPlan().collectLeaves().iterator()
    while leaves.hasNext():
        leaf = leaves.next()
        node_name = leaf.nodeName()
        if node_name == "LogicalRDD" and leaf.rdd().getCheckpointFile().isDefined():
            names.add(leaf.rdd().getCheckpointFile().get().rpartition("/")[2])
        elif node_name == "LogicalRelation":
            if leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                roots = (
                    leaf.relation().location().rootPaths().mkString("\n").splitlines()
                )
                names.update(root.rpartition("/")[2] for root in roots)
    return names


def _track(result: Materialized) -> Materialized:
    _materialized_in_scope.get([]).append(result)
    return result


def _observe(
    frame: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Observe the row count and ``metrics`` at the plan root, where retried tasks count only once."""
    observation = Observation()
    metric_cols = [column.alias(name) for name, column in metrics.items()]
    return (
        frame.observe(observation, expr("count(1) AS `rows`"), *metric_cols),
        observation,
    )
