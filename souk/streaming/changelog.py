"""Continuously maintained event aggregates, with retraction of superseded versions.

The stream stores each event's versions in buckets by event id. A request that
beats the current one (later received_at, ties to the larger request_id) adds a change pair
to the changelog: the old version with sign -1 and the new one with sign +1.
Any additive report (counts, sums) is then the signed sum of the changelog, so
a correction moves its event from the old day, month or resource to the new
one, and a late request is never dropped. Each batch's changes are written
under its batch id (and processing day); a repeated batch looks only at the
versions of earlier batches and writes the same changes again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.functions.periods import day_of, month_of
from souk.operators.membership import perhaps_wanted
from souk.operators.upsert import latest_accepted
from souk.operators.validation import EVENT_REQUEST, classify_requests
from souk.operators.versions import latest_per_key
from souk.sources.sinks import path_exists
from souk.streaming.requests import read_request_stream

VERSION_FIELDS = ["eventTime", "processTime", "resourceId", "userId", "countryCode", "duration", "itemPrice"]
CHANGE_SCHEMA = ("eventId string, sign int, eventTime string, processTime string, resourceId string, "
                 "userId string, countryCode string, duration int, itemPrice double, received_us long, "
                 "request_id long")
VERSION = [*VERSION_FIELDS, "received_us", "request_id"]
BUCKETS = 32  # of event ids, in the stored versions
TASKS_PER_DAY = 4  # that write a day's changes of one batch


def latest_versions(requests: DataFrame) -> DataFrame:
    """The version of each event that counts among ``requests``, with its bucket."""
    latest = latest_accepted(classify_requests(requests, EVENT_REQUEST), "eventId", VERSION_FIELDS)
    return latest.select("eventId", *VERSION_FIELDS, F.unix_micros("received_at").alias("received_us"), "request_id").withColumn("bucket", F.pmod(F.xxhash64("eventId"), F.lit(BUCKETS)).cast("int"))


def version_changes(latest: DataFrame, earlier: DataFrame) -> DataFrame:
    """Signed changes that a batch's ``latest`` versions make to the current ones of the ``earlier`` stored versions."""
    known = perhaps_wanted(earlier, "eventId", latest.select("eventId"))
    old = latest_per_key(known, "eventId", ["received_us", "request_id"], columns=VERSION).select("eventId", F.struct(*VERSION).alias("old"))
    met = latest.select("eventId", F.struct(*VERSION).alias("new")).join(old, "eventId", "left")
    newer = F.struct("new.received_us", "new.request_id") > F.struct("old.received_us", "old.request_id")
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("version")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("version")))
    return (met.where(F.col("old").isNull() | newer).select("eventId", F.inline(signed))
               .where(F.col("version").isNotNull()).select("eventId", "sign", "version.*"))


def _earlier_versions(latest: DataFrame, store_dir: str, batch_id: int) -> DataFrame:
    """The versions that earlier batches stored in the buckets of ``latest``."""
    spark, path = latest.sparkSession, f"{store_dir}/versions"
    schema = CHANGE_SCHEMA.replace("sign int, ", "") + ", bucket int, batch_id long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    buckets = [r[0] for r in latest.select("bucket").distinct().collect()]  # BUCKETS numbers at most
    return spark.read.schema(schema).parquet(path).where(F.col("bucket").isin(buckets) & (F.col("batch_id") < batch_id))


def _write(rows: DataFrame, path: str, part: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part, "batch_id").parquet(path)


def start_event_changelog(spark: SparkSession, source: str, store_dir: str, checkpoint_dir: str,
                          on_batch: Callable[[DataFrame, int], None] | None = None, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start maintaining ``store_dir/changes`` (partitioned by processing day and batch id).

    ``on_batch(changes, batch_id)`` runs after a batch's changes are stored,
    e.g. to rewrite the reports of the days they touch.
    """
    requests = read_request_stream(spark, source, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_versions(batch).persist()
        changes = version_changes(latest, _earlier_versions(latest, store_dir, batch_id))
        tagged = changes.withColumn("date", day_of()).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            # Without this each task would write a file of its own for every day.
            spread = F.pmod(F.xxhash64("eventId"), F.lit(TASKS_PER_DAY))
            _write(tagged.repartition("date", spread), f"{store_dir}/changes", "date")
            versions = tagged.where(F.col("sign") == 1).withColumn("bucket", F.pmod(F.xxhash64("eventId"), F.lit(BUCKETS)).cast("int"))
            _write(versions.drop("sign", "date").repartition("bucket"), f"{store_dir}/versions", "bucket")
            if on_batch is not None:
                on_batch(tagged, batch_id)
        finally:
            tagged.unpersist()
            latest.unpersist()

    writer = requests.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


STORED_CHANGE_SCHEMA = CHANGE_SCHEMA + ", date string, batch_id long"


def read_changes(spark: SparkSession, store_dir: str, days: list[str] | None = None) -> DataFrame | None:
    """The stored changelog; with ``days``, only the folders of those processing days are read."""
    path = f"{store_dir}/changes"
    if not path_exists(spark, path):
        return None
    if days is not None and all(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d) for d in days):
        # Well-formed days name their folders directly: only those folders are listed,
        # not every file the changelog has accumulated.
        folders = [f"{path}/date={d}" for d in days if path_exists(spark, f"{path}/date={d}")]
        if not folders:
            return spark.createDataFrame([], STORED_CHANGE_SCHEMA)
        return spark.read.schema(STORED_CHANGE_SCHEMA).option("basePath", path).parquet(*folders)
    changes = spark.read.schema(STORED_CHANGE_SCHEMA).parquet(path)
    if days is not None:
        changes = changes.where(F.col("date").isin(days))
    return changes


def daily_counts_from_changes(changes: DataFrame) -> DataFrame:
    """Events per (processing day, resourceId) of the current versions."""
    dated = changes.where(F.col("date").isNotNull())
    counts = dated.groupBy("date", "resourceId").agg(F.sum("sign").cast("bigint").alias("count"))
    return counts.where(F.col("count") > 0)


def monthly_usage_from_changes(changes: DataFrame) -> DataFrame:
    """Usage seconds and events per (local month, resourceId, countryCode) of the current versions."""
    monthly = changes.withColumn("month", month_of()).where(F.col("month").isNotNull())
    agg = monthly.groupBy("month", "resourceId", "countryCode").agg(
        F.sum("sign").cast("bigint").alias("events"),
        F.sum(F.col("sign") * F.col("duration")).cast("bigint").alias("_seconds"),
        F.sum(F.when(F.col("duration").isNotNull(), F.col("sign")).otherwise(0)).alias("_with_duration"))
    return agg.where(F.col("events") > 0).select(
        "month", "resourceId", "countryCode",
        F.when(F.col("_with_duration") > 0, F.col("_seconds")).alias("durationInSec"), "events")
