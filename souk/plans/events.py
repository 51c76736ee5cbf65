"""The current event log and the time parts every report derives from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.periods import day_of, month_of, utc_offset_of
from souk.operators.versions import current_events
from souk.plans.sqlparts import CURRENT_EVENTS_SQL, OFFSET_SQL, with_current

CURRENT_EVENT_COLUMNS = ["eventId", "eventTime", "processTime", "resourceId", "userId",
                         "countryCode", "duration", "itemPrice", "generation"]


def compact_event_log(usage_events: DataFrame) -> DataFrame:
    """One row per eventId: its greatest generation, userId folded from useId."""
    return current_events(usage_events).select(*CURRENT_EVENT_COLUMNS)


CURRENT_EVENTS_REPORT_SQL = CURRENT_EVENTS_SQL


def event_time_parts(usage_events: DataFrame) -> DataFrame:
    """Processing day, local month and UTC offset of each current event."""
    cur = current_events(usage_events, ["eventTime", "processTime"])
    return cur.select("eventId", day_of().alias("date"), month_of().alias("month"),
                      utc_offset_of().alias("timeZone"))


EVENT_TIME_PARTS_SQL = with_current(f"""
SELECT eventId, substr(processTime, 1, 10) AS date, substr(eventTime, 1, 7) AS month,
       {OFFSET_SQL} AS timeZone
FROM cur
""")


def report_periods(usage_events: DataFrame) -> DataFrame:
    """Days and months present in current events, with their event counts."""
    cur = current_events(usage_events, ["eventTime", "processTime"])
    periods = cur.select(F.explode(F.array(
        F.struct(F.lit("day").alias("kind"), day_of().alias("period")),
        F.struct(F.lit("month").alias("kind"), month_of().alias("period")))).alias("p")).select("p.*")
    return (periods.where(F.col("period").isNotNull())
                   .groupBy("kind", "period").agg(F.count(F.lit(1)).alias("events")))


REPORT_PERIODS_SQL = with_current("""
SELECT 'day' AS kind, substr(processTime, 1, 10) AS period, count(*) AS events
FROM cur WHERE processTime IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month' AS kind, substr(eventTime, 1, 7) AS period, count(*) AS events
FROM cur WHERE eventTime IS NOT NULL GROUP BY 2
""")


def event_json(events: DataFrame) -> DataFrame:
    """Each event as one JSON object with all eight fields; nulls are written as null."""
    fields = ["eventId", "eventTime", "processTime", "resourceId", "userId", "countryCode",
              "duration", "itemPrice"]
    return events.select("eventId", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


def event_log_json_export(usage_events: DataFrame) -> DataFrame:
    """Current events as JSON text objects (eventId, json)."""
    return event_json(current_events(usage_events))
