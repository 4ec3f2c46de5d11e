"""Capture the Spark stages run by a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkStageInfo
from pyspark.sql import SparkSession


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list[SparkStageInfo]]:
    """Yield a list that is populated with the block's Spark stages on exit."""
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
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(filter(None, map(tracker.getStageInfo, stage_ids)))
