"""Whole runs of the marketplace: from requests to a store of JSON events, and from that store to the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk import jobs
from souk.functions.periods import week_of
from souk.operators.versions import current_events
from souk.plans import daily, monthly
from souk.session import new_run_folder
from souk.sources import sinks, tables
from souk.sources.event_store import OUTCOMES, EventStore

REPORT_COLUMNS = {
    "report": "string", "period": "string", "resourceId": "string", "value": "string", "position": "int", "categoryName": "string",
    "resourceName": "string", "usagePercentTotal": "double", "usagePercentRelative": "double", "totalDurationInSec": "bigint"}


def open_event_store(spark: SparkSession, tables_dir: str, path: str) -> EventStore:
    """The store below ``path``; a new one begins with the current events of the log."""
    store = EventStore(spark, path)
    if not store.batches():
        store.create(current_events(tables.usage_events(spark, tables_dir)))
    return store


def reports_from_json_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batches: int = 1) -> DataFrame:
    """Take in the event and resource requests, then make the best-seller and both usage reports from the stored events.

    Below ``out_dir`` stand the event store, the catalog as the requests leave it, and the reports. A later run with the
    same folder adds to the store, replaces the reports' periods, and clears those that became empty. ``batches`` splits
    the requests by ``request_id`` into as many equal ranges. Returns all rows of the three written reports.
    """
    out = out_dir or new_run_folder(spark, "reports_from_json_store")
    store = open_event_store(spark, tables_dir, f"{out}/store")
    requests = tables.event_requests(spark, tables_dir)
    if batches == 1:
        store.add(requests)
    else:
        first, last = requests.agg(F.min("request_id"), F.max("request_id")).first()
        part = F.floor((F.col("request_id") - F.lit(first)) * batches / F.lit((last or 0) - (first or 0) + 1))
        for number in range(batches):
            store.add(requests.where(part == number))
    catalog = jobs.upsert_resources(spark, tables_dir, new_run_folder(spark, "catalog"))
    feed, events = tables.category_feed(spark, tables_dir), store.for_reports()
    sinks.write_daily_report_csv(daily.daily_top_resources(events, catalog, feed), f"{out}/daily", None)
    sinks.write_period_parquet(monthly.monthly_usage_by_country(events), f"{out}/country", periods=None)
    sinks.write_period_parquet(monthly.monthly_usage_by_timezone(events), f"{out}/timezone", periods=None)
    return read_reports(spark, out)


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The three written reports as one table; columns that a report lacks are null."""
    parts = [("daily", sinks.read_daily_report_csv(spark, f"{out_dir}/daily"), {"period": "date", "value": "categoryId"})]
    for name, schema, relative in (("country", sinks.COUNTRY_REPORT_SCHEMA, "usagePercentRelativeCountry"),
                                   ("timezone", sinks.ZONE_REPORT_SCHEMA, "usagePercentRelativeTz")):
        parts.append((name, sinks.read_period_parquet(spark, f"{out_dir}/{name}", schema),
                      {"period": "month", "value": "countryCode" if name == "country" else "timeZone", "usagePercentRelative": relative}))
    result = None
    for name, report, renamed in parts:
        columns = {"report": F.lit(name)} | {c: F.col(renamed.get(c, c)) if renamed.get(c, c) in report.columns else F.lit(None)
                                             for c in REPORT_COLUMNS if c != "report"}
        rows = report.select(*[columns[c].cast(kind).alias(c) for c, kind in REPORT_COLUMNS.items()])
        result = rows if result is None else result.unionByName(rows)
    return result


def update_event_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the event requests to the stored events week by week, by the Monday (UTC) of their arrival.

    Returns (week, added, rewritten, unchanged, stored): the events that are new, whose fields changed and all others
    of the week's accepted requests, and the events in the store afterwards.
    """
    store = open_event_store(spark, tables_dir, out_dir or new_run_folder(spark, "update_event_store"))
    requests = tables.event_requests(spark, tables_dir).withColumn("week", week_of("received_at"))
    held, rows = store.size(), []
    for (week,) in requests.select("week").distinct().orderBy("week").collect():  # one row a week
        counts = store.add(requests.where(F.col("week") == week).drop("week")).first()
        held += counts.added
        rows.append((week, *(counts[name] for name in OUTCOMES), held))
    return spark.createDataFrame(rows, "week string, added bigint, rewritten bigint, unchanged bigint, stored bigint")
