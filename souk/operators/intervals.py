"""Sweeps over intervals of time: how many hold at once, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.periods import instant_of
from souk.operators.dealing import tasks_for

HOUR = 3_600_000_000  # microseconds
INTERVALS = 200_000  # that one task sweeps


def in_use(events: DataFrame, time: str = "eventTime", duration: str = "duration") -> DataFrame:
    """``events`` with ``start`` and ``end`` in microseconds; those without a valid instant or a duration above 0 are left out."""
    start = F.unix_micros(instant_of(time))
    timed = events.withColumn("start", start).where(F.col("start").isNotNull() & (F.col(duration) > 0))
    return timed.withColumn("end", F.col("start") + F.col(duration).cast("long") * 1_000_000)


def end_points(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, ``at``, ``change``): +1 where an interval starts, -1 where it ends."""
    points = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    return intervals.select(*keys, F.inline(points))


def by_hour(intervals: DataFrame, keys: list[str], events: int) -> DataFrame:
    """``intervals`` cut at full hours, with their ``hour`` since 1970; the parts of one hour of ``keys`` are in one task.

    No part reaches into another hour, so every hour can be swept by itself. ``events`` is about the number of
    intervals, which the number of tasks follows.
    """
    hours = F.sequence(F.floor(F.col("start") / F.lit(HOUR)), F.floor((F.col("end") - 1) / F.lit(HOUR)))
    first, others = F.col("hour") * HOUR, [c for c in intervals.columns if c not in ("start", "end")]
    cut = intervals.withColumn("hour", F.explode(hours)).select(
        *others, "hour", F.greatest("start", first).alias("start"), F.least("end", first + HOUR).alias("end"))
    return cut.repartition(tasks_for(intervals.sparkSession, events, INTERVALS), *keys, "hour")


def levels(points: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, ``at``, ``before``, ``level``): the sum of ``change`` before and from each instant on. Null keys are a group."""
    instants = points.groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    level = F.sum("change").over(Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    return instants.withColumn("level", level).select(*keys, "at", (F.col("level") - F.col("change")).alias("before"), "level")
