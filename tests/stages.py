"""Collect task and shuffle metrics from Spark stages."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_fetched: int
    rows_shuffled: int
    bytes_shuffled: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks:
            attempt = status_store.lastStageAttempt(stage_id)
            shuffle_metrics = (
                attempt.shuffleReadRecords(),
                attempt.shuffleWriteRecords(),
                attempt.shuffleWriteBytes(),
            )
            stages.append(StageMetrics(info.numCompletedTasks, *shuffle_metrics))
