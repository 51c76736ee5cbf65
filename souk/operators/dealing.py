"""Numbers of tasks that follow the amount of work."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def tasks_for(spark: SparkSession, work: float, per_task: int) -> int:
    """Tasks for ``work`` units, so that each has about ``per_task`` at most; never fewer than the cores.

    Sizes of shuffled data say little where a few bytes unfold into many rows. A number of tasks that follows the rows
    keeps a task's memory the same, however large the tables are.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(work / per_task))
