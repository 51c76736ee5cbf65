"""Resources and accounts in use at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.intervals import by_hour, end_points, in_use, levels
from souk.operators.versions import count_stored, current_events
from souk.plans.sqlparts import with_current

DAY = 86_400_000_000  # microseconds


def peak_concurrent_usage(usage_events: DataFrame) -> DataFrame:
    """Per UTC day and resource, the greatest number of events in use at once and the earliest instant of it.

    An event is in use from its event time until its duration later, that instant excluded. It counts on every day
    that it touches, from the day's start if it began earlier.
    """
    used = in_use(current_events(usage_events, ["resourceId", "eventTime", "duration"])).select("resourceId", "start", "end")
    hourly = ["resourceId", "hour"]
    level = levels(end_points(by_hour(used, ["resourceId"], count_stored(usage_events)), hourly), hourly)
    peak = level.groupBy(F.floor(F.col("hour") / 24).alias("day"), "resourceId").agg(
        F.max(F.struct("level", (-F.col("at")).alias("early"))).alias("peak"))
    return peak.select(F.date_from_unix_date(F.col("day").cast("int")).cast("string").alias("date"), "resourceId",
                       F.col("peak.level").alias("peak"), F.timestamp_micros(-F.col("peak.early")).alias("peak_at"))


def shared_accounts(usage_events: DataFrame) -> DataFrame:
    """Users with events in use from two or more countries at once: for how long in all, from when, and how many countries.

    Countries are compared without outer spaces and with ASCII letters in upper case. Overlapping events from one
    country count once: only the instants where a country's use begins and ends change the number of countries.
    """
    upper = F.translate(F.trim("countryCode"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    events = current_events(usage_events, ["userId", "countryCode", "eventTime", "duration"]).withColumn("country", upper)
    used = in_use(events.where(F.col("userId").isNotNull() & (F.col("country") != "")))
    cut = by_hour(used.select("userId", "country", "start", "end"), ["userId"], count_stored(usage_events))
    held = levels(end_points(cut, ["userId", "hour", "country"]), ["userId", "hour", "country"])
    change = F.when((F.col("before") == 0) & (F.col("level") > 0), 1).when((F.col("before") > 0) & (F.col("level") == 0), -1)
    countries = levels(held.select("userId", "hour", "at", change.alias("change")).where(F.col("change").isNotNull()), ["userId", "hour"])
    begins, ends = (F.col("before") < 2) & (F.col("level") >= 2), (F.col("before") >= 2) & (F.col("level") < 2)
    at = F.col("at").cast("decimal(20,0)")
    shared = countries.groupBy("userId").agg(
        F.sum(F.when(ends, at).when(begins, -at)).alias("micros"), F.min(F.when(begins, F.col("at"))).alias("first"),
        F.max("level").alias("countries"))
    return shared.where(F.col("countries") >= 2).select(
        "userId", (F.col("micros").cast("double") / 1_000_000).alias("shared_seconds"), F.timestamp_micros("first").alias("first_at"), "countries")


_INSTANT = ("CASE WHEN regexp_full_match(eventTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)') "
            "THEN epoch_us(TRY_CAST(eventTime AS TIMESTAMPTZ)) END")
_USED = f"(SELECT *, t + duration::BIGINT * 1000000 AS u FROM (SELECT *, {_INSTANT} AS t FROM cur) WHERE t IS NOT NULL AND duration > 0)"

PEAK_CONCURRENT_USAGE_SQL = with_current(f"""
, cut AS (SELECT d, resourceId, greatest(t, d * {DAY}) AS t, least(u, (d + 1) * {DAY}) AS u
          FROM (SELECT *, unnest(range(t // {DAY}, (u - 1) // {DAY} + 1)) AS d FROM {_USED})),
level AS (SELECT a.d, a.resourceId, a.t, count(*) AS n
       FROM (SELECT DISTINCT d, resourceId, t FROM cut) a
       JOIN cut b ON a.d = b.d AND a.resourceId IS NOT DISTINCT FROM b.resourceId AND b.t <= a.t AND a.t < b.u GROUP BY ALL)
SELECT strftime(make_timestamp(d * {DAY}), '%Y-%m-%d') AS date, resourceId, n AS peak, make_timestamp(t)::TIMESTAMPTZ AS peak_at
FROM level QUALIFY row_number() OVER (PARTITION BY d, resourceId ORDER BY n DESC, t) = 1
""")
