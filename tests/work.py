"""Collect Spark stage metrics for the jobs run within a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with stage metrics for the jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(status_store.lastStageAttempt, stage_ids):
        stage_metrics.append(
            StageMetrics(stage.inputRecords(), stage.shuffleWriteRecords())
        )
