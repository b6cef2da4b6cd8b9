"""Collect shuffle metrics for a block of code from Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle rows and bytes written, and the highest mean shuffle rows read per task in any stage."""

    rows: int = 0
    size: int = 0
    task_rows: float = 0


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Collect shuffle metrics for the current thread's jobs only, since other tests' jobs run in the background."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.rows += stage_data.shuffleWriteRecords()
        metrics.size += stage_data.shuffleWriteBytes()
        metrics.task_rows = max(
            metrics.task_rows,
            stage_data.shuffleReadRecords() / max(stage_data.numTasks(), 1),
        )
