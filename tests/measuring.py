"""Spark task metrics for tests that assert limits on resource usage."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def task_figures(spark):
    """On exit, record the bytes ``shuffled``, ``spilled`` and ``collected`` by the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
    ]
    metrics.shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.spilled = sum(stage.diskBytesSpilled() for stage in stages)
    metrics.collected = sum(stage.resultSize() for stage in stages)
