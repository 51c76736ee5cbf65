"""Approximate variants of the reach and distribution reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.sketches import approx_distinct, approx_quantiles
from souk.plans.daily import dated_events
from souk.plans.monthly import monthly_events


def daily_active_users_approx(usage_events: DataFrame) -> DataFrame:
    """Estimated distinct users per processing day, exact events; one aggregation pass."""
    events = dated_events(usage_events, ["userId"])
    return events.groupBy("date").agg(approx_distinct("userId").alias("users_estimate"),
                                      F.count(F.lit(1)).alias("events"))


def distinct_users_per_resource_approx(usage_events: DataFrame) -> DataFrame:
    """Estimated distinct users per (month, resourceId), exact events.

    The sketch is combined map-side, so a resource holding a large share of
    all events costs one sketch per map task in the shuffle.
    """
    events = monthly_events(usage_events, ["userId", "resourceId"])
    return events.groupBy("month", "resourceId").agg(approx_distinct("userId").alias("users_estimate"),
                                                     F.count(F.lit(1)).alias("events"))


def duration_quantiles_approx(usage_events: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of usage seconds per (month, resourceId)."""
    events = monthly_events(usage_events, ["resourceId", "duration"]).where(F.col("duration").isNotNull())
    grouped = events.groupBy("month", "resourceId").agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles("duration", [0.5, 0.9]).alias("_q"))
    return grouped.select("month", "resourceId", "n", F.col("_q")[0].cast("int").alias("p50"),
                          F.col("_q")[1].cast("int").alias("p90"))


def heavy_hitter_resources(usage_events: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Resources holding at least ``threshold`` of a month's events.

    Counts per (month, resource) are combined map-side in the same pass
    that reads the log, so the estimate is exact and the shuffle carries one
    row per resource and map task; the month total is a small aggregate of
    those counts joined back.
    """
    counts = monthly_events(usage_events, ["resourceId"]).groupBy("month", "resourceId").agg(
        F.count(F.lit(1)).alias("events_estimate"))
    totals = counts.groupBy("month").agg(F.sum("events_estimate").cast("bigint").alias("month_events")) \
        .withColumnRenamed("month", "_m")
    joined = counts.join(totals, F.col("month") == F.col("_m"))
    return joined.where(F.col("events_estimate") >= F.lit(threshold) * F.col("month_events")).select(
        "month", "resourceId", "events_estimate", "month_events")
