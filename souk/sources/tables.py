"""Declared schemas and readers for the marketplace tables.

Schemas are declared, never inferred: a reader that infers would change
column types with the data it happens to see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight fields of an event as clients send it.
EVENT_FIELDS = ["eventId", "eventTime", "processTime", "resourceId", "userId",
                "countryCode", "duration", "itemPrice"]

USAGE_EVENTS = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("eventTime", T.StringType()),
    T.StructField("processTime", T.StringType()),
    T.StructField("resourceId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("useId", T.StringType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("itemPrice", T.DoubleType()),
    T.StructField("generation", T.LongType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

RESOURCE_CATALOG = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("categoryId", T.StringType()),
    T.StructField("providerId", T.StringType()),
    T.StructField("promotion", T.BooleanType()),
    T.StructField("update_time", T.TimestampType()),
])

USER_REGISTRY = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("update_time", T.TimestampType()),
])

FEED_ENTRY = T.StructType([
    T.StructField("tenant", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("percent", T.DoubleType()),
])

CATEGORY_FEED = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("content", T.ArrayType(FEED_ENTRY)),
])

SCHEMAS = {
    "usage_events": USAGE_EVENTS,
    "event_requests": REQUESTS,
    "resource_requests": REQUESTS,
    "user_requests": REQUESTS,
    "resource_catalog": RESOURCE_CATALOG,
    "user_registry": USER_REGISTRY,
    "category_feed": CATEGORY_FEED,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the marketplace tables stored as Parquet under ``tables_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def usage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "usage_events")


def event_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_requests")


def resource_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "resource_requests")


def user_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_requests")


def resource_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "resource_catalog")


def user_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_registry")


def category_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_feed")


# Stored event objects in the JSON event store: the eight fields, plus the
# misspelt user key some writers used.
STORED_EVENT_JSON = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("eventTime", T.StringType()),
    T.StructField("processTime", T.StringType()),
    T.StructField("resourceId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("useId", T.StringType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("itemPrice", T.DoubleType()),
])


def read_stored_events(spark: SparkSession, path: str):
    """Open a JSON event store for the reports: each event is stored once, so its object is current."""
    from souk.functions.periods import day_of, month_of
    from souk.operators.versions import CompactedEvents
    return CompactedEvents(read_event_store_json(spark, path).withColumn("month", month_of()).withColumn("date", day_of()))


def read_event_store_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON event objects (one per line, many per file) with a declared schema.

    ``useId`` is accepted on read and folded into ``userId``.
    """
    raw = spark.read.schema(STORED_EVENT_JSON).json(path)
    return raw.select(*[F.coalesce("userId", "useId").alias("userId") if c == "userId" else F.col(c)
                        for c in EVENT_FIELDS])


FEED_ENVELOPE = T.StructType([T.StructField("content", T.ArrayType(FEED_ENTRY))])


def read_category_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed copies of the category feed, one JSON envelope ``{"content": [...]}`` per file.

    Each file is one fetch; its modification time is taken as ``fetched_at``.
    """
    raw = spark.read.schema(FEED_ENVELOPE).option("multiLine", "true").json(path)
    return raw.select(F.col("_metadata.file_modification_time").alias("fetched_at"), "content")


# A compacted snapshot of current events, partitioned by local month and processing day.
CURRENT_SNAPSHOT = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("eventTime", T.StringType()),
    T.StructField("processTime", T.StringType()),
    T.StructField("resourceId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("itemPrice", T.DoubleType()),
    T.StructField("generation", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("date", T.StringType()),
])


def read_current_snapshot(spark: SparkSession, path: str):
    """Open a snapshot written by the compaction job, for the reports to read."""
    # Imported here: the versions operator itself builds on this module's schemas.
    from souk.operators.versions import CompactedEvents
    return CompactedEvents(spark.read.schema(CURRENT_SNAPSHOT).option("basePath", path).parquet(path))
