"""Daily reports over the processing day (first 10 characters of processTime)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.measures import percent_of
from souk.functions.periods import day_of, valid_date
from souk.operators.dimensions import attach_category_names, attach_resources
from souk.operators.ranking import top_n_per_group
from souk.operators.versions import CompactedEvents, current_events, with_versions_in_period
from souk.plans.sqlparts import CATEGORY_NAMES_SQL, with_current

TOP_N = 10
REPORT_COLUMNS = ["position", "date", "categoryId", "categoryName", "resourceId", "resourceName"]


def dated_events(usage_events: DataFrame, fields: list[str], day: str | None = None) -> DataFrame:
    """Current events with ``date`` = processing day, events without one dropped.

    With ``day`` only that processing day is kept. The filter applies to
    the current version: an event corrected into another day leaves this one.
    """
    wanted = sorted(set(fields) | {"processTime"})
    if day is not None and isinstance(usage_events, CompactedEvents):
        usage_events = usage_events.for_day(day)
    elif day is not None:
        usage_events = with_versions_in_period(usage_events, "processTime", day)
    cur = current_events(usage_events, wanted).withColumn("date", day_of())
    cur = cur.where(F.col("date").isNotNull())
    if day is not None:
        cur = cur.where(F.col("date") == F.lit(day))
    return cur


def daily_purchase_counts(usage_events: DataFrame, day: str | None = None) -> DataFrame:
    """Current events per (date, resourceId); NULL resourceId is one group."""
    return (dated_events(usage_events, ["resourceId"], day)
            .groupBy("date", "resourceId").agg(F.count(F.lit(1)).alias("count")))


DAILY_PURCHASE_COUNTS_SQL = with_current("""
SELECT substr(processTime, 1, 10) AS date, resourceId, count(*) AS count
FROM cur WHERE processTime IS NOT NULL GROUP BY 1, 2
""")


def enriched_daily_counts(usage_events: DataFrame, resource_catalog: DataFrame,
                          category_feed: DataFrame, day: str | None = None) -> DataFrame:
    """Daily counts with resource name, category id and category name attached.

    Aggregating before the joins means the joins see one row per (day,
    resource), not one per event.
    """
    counts = daily_purchase_counts(usage_events, day)
    with_res = attach_resources(counts, resource_catalog,
                                [F.col("name").alias("resourceName"), F.col("categoryId")])
    return attach_category_names(with_res, category_feed).select(
        "date", "resourceId", "count", "resourceName", "categoryId", "categoryName")


ENRICHED_DAILY_COUNTS_SQL = with_current(f"""
, counts AS (SELECT substr(processTime, 1, 10) AS date, resourceId, count(*) AS count
             FROM cur WHERE processTime IS NOT NULL GROUP BY 1, 2)
, names AS ({CATEGORY_NAMES_SQL})
SELECT c.date, c.resourceId, c.count, r.name AS resourceName, r.categoryId, n.categoryName
FROM counts c LEFT JOIN resource_catalog r ON r.id = c.resourceId
LEFT JOIN names n ON n.categoryId = r.categoryId
""")


def daily_top_resources(usage_events: DataFrame, resource_catalog: DataFrame,
                        category_feed: DataFrame, day: str | None = None, n: int = TOP_N) -> DataFrame:
    """Best sellers: dense rank of the daily count within (date, categoryId), kept up to ``n``."""
    enriched = enriched_daily_counts(usage_events, resource_catalog, category_feed, day)
    ranked = top_n_per_group(enriched, ["date", "categoryId"], "count", n)
    return ranked.select(*REPORT_COLUMNS)


DAILY_TOP_RESOURCES_BODY_SQL = f"""
, counts AS (SELECT substr(processTime, 1, 10) AS date, resourceId, count(*) AS n
             FROM cur WHERE processTime IS NOT NULL GROUP BY 1, 2)
, names AS ({CATEGORY_NAMES_SQL})
, joined AS (SELECT c.date, c.resourceId, c.n, r.name AS resourceName, r.categoryId, nm.categoryName
             FROM counts c LEFT JOIN resource_catalog r ON r.id = c.resourceId
             LEFT JOIN names nm ON nm.categoryId = r.categoryId)
SELECT CAST(position AS INTEGER) AS position, date, categoryId, categoryName, resourceId, resourceName
FROM (SELECT *, dense_rank() OVER (PARTITION BY date, categoryId ORDER BY n DESC) AS position FROM joined)
WHERE position <= 10
"""
DAILY_TOP_RESOURCES_SQL = with_current(DAILY_TOP_RESOURCES_BODY_SQL)


def top_resources_for_day(usage_events: DataFrame, resource_catalog: DataFrame,
                          category_feed: DataFrame, day: str) -> DataFrame:
    """The best-seller report of one processing day."""
    return daily_top_resources(usage_events, resource_catalog, category_feed, day=day)


def resource_rank_movers(report: DataFrame) -> DataFrame:
    """Day-over-day position change of each report row within its category.

    ``previous_position`` is the row of the same resource and category
    (NULL matching NULL) on the calendar day before; the report is small, so
    it is joined to itself shifted by one day.
    """
    current = report.select("date", "categoryId", "resourceId", "position",
                            F.date_sub(valid_date("date"), 1).alias("_prev_day"))
    previous = report.select(F.col("date").alias("_pdate"), F.col("categoryId").alias("_pcat"),
                             F.col("resourceId").alias("_pres"), F.col("position").alias("previous_position"))
    joined = current.join(
        previous,
        (F.col("_prev_day").cast("string") == F.col("_pdate"))
        & F.col("categoryId").eqNullSafe(F.col("_pcat"))
        & F.col("resourceId").eqNullSafe(F.col("_pres")),
        "left")
    return joined.select("date", "categoryId", "resourceId", "position", "previous_position",
                         (F.col("previous_position") - F.col("position")).alias("change"))


def _rank_movers_sql() -> str:
    base = DAILY_TOP_RESOURCES_SQL
    return f"""
WITH rep AS ({base})
SELECT a.date, a.categoryId, a.resourceId, a.position, b.position AS previous_position,
       b.position - a.position AS change
FROM rep a LEFT JOIN rep b
  ON b.date = strftime(try_strptime(a.date, '%Y-%m-%d') - INTERVAL 1 DAY, '%Y-%m-%d')
 AND b.categoryId IS NOT DISTINCT FROM a.categoryId
 AND b.resourceId IS NOT DISTINCT FROM a.resourceId
"""


RESOURCE_RANK_MOVERS_SQL = _rank_movers_sql()


def rolling_7day_resource_counts(usage_events: DataFrame) -> DataFrame:
    """Trailing seven-day count per resource for each day it has events.

    A range window over the day number of each (resource, day) count: the
    window holds one resource's days, never its events.
    """
    counts = daily_purchase_counts(usage_events).withColumn("_d", valid_date("date"))
    counts = counts.where(F.col("_d").isNotNull()).withColumn("_dn", F.unix_date("_d"))
    window = Window.partitionBy("resourceId").orderBy("_dn").rangeBetween(-6, 0)
    return counts.select(
        "date", "resourceId", "count",
        F.sum("count").over(window).alias("count7"),
        F.count(F.when(F.col("count") > 0, 1)).over(window).cast("int").alias("days_active"))


ROLLING_7DAY_RESOURCE_COUNTS_SQL = with_current("""
, counts AS (SELECT substr(processTime, 1, 10) AS date, resourceId, count(*) AS count
             FROM cur WHERE processTime IS NOT NULL GROUP BY 1, 2)
, dated AS (SELECT *, try_strptime(date, '%Y-%m-%d')::DATE AS d FROM counts
            WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT a.date, a.resourceId, a.count, sum(b.count) AS count7, CAST(count(b.count) AS INTEGER) AS days_active
FROM dated a JOIN dated b
  ON a.resourceId IS NOT DISTINCT FROM b.resourceId AND b.d BETWEEN a.d - 6 AND a.d
WHERE a.d IS NOT NULL
GROUP BY a.date, a.resourceId, a.count
""")


def daily_revenue_by_category(usage_events: DataFrame, resource_catalog: DataFrame,
                              category_feed: DataFrame) -> DataFrame:
    """Events and item-price revenue per (date, categoryId), with the category name."""
    events = dated_events(usage_events, ["resourceId", "itemPrice"])
    per_res = events.groupBy("date", "resourceId").agg(
        F.count(F.lit(1)).alias("events"), F.sum("itemPrice").alias("revenue"))
    with_cat = attach_resources(per_res, resource_catalog, [F.col("categoryId")])
    per_cat = with_cat.groupBy("date", "categoryId").agg(
        F.sum("events").alias("events"), F.sum("revenue").alias("revenue"))
    return attach_category_names(per_cat, category_feed).select(
        "date", "categoryId", "categoryName", F.col("events").cast("bigint"), "revenue")


DAILY_REVENUE_BY_CATEGORY_SQL = with_current(f"""
, names AS ({CATEGORY_NAMES_SQL})
, per AS (SELECT substr(c.processTime, 1, 10) AS date, r.categoryId, count(*) AS events,
                 sum(c.itemPrice) AS revenue
          FROM cur c LEFT JOIN resource_catalog r ON r.id = c.resourceId
          WHERE c.processTime IS NOT NULL GROUP BY 1, 2)
SELECT p.date, p.categoryId, n.categoryName, p.events, p.revenue
FROM per p LEFT JOIN names n ON n.categoryId = p.categoryId
""")


def daily_active_users(usage_events: DataFrame) -> DataFrame:
    """Distinct users, events and events without a user per processing day.

    Distinct users are counted in two aggregation steps (day, user) then
    day, so no task holds a day's user set.
    """
    events = dated_events(usage_events, ["userId"])
    per_user = events.groupBy("date", "userId").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("date").agg(
        F.count("userId").alias("users"),
        F.sum("_n").cast("bigint").alias("events"),
        F.coalesce(F.sum(F.when(F.col("userId").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
         .alias("events_without_user"))


DAILY_ACTIVE_USERS_SQL = with_current("""
SELECT substr(processTime, 1, 10) AS date, count(DISTINCT userId) AS users, count(*) AS events,
       count(*) FILTER (WHERE userId IS NULL) AS events_without_user
FROM cur WHERE processTime IS NOT NULL GROUP BY 1
""")


def daily_category_share(usage_events: DataFrame, resource_catalog: DataFrame) -> DataFrame:
    """Each category's share of the day's events."""
    counts = daily_purchase_counts(usage_events)
    with_cat = attach_resources(counts, resource_catalog, [F.col("categoryId")])
    per_cat = with_cat.groupBy("date", "categoryId").agg(F.sum("count").cast("bigint").alias("events"))
    day_total = per_cat.groupBy("date").agg(F.sum("events").alias("_day")).withColumnRenamed("date", "_dd")
    joined = per_cat.join(day_total, F.col("date") == F.col("_dd"))
    return joined.select("date", "categoryId", "events", percent_of("events", "_day").alias("share"))


DAILY_CATEGORY_SHARE_SQL = with_current("""
, per AS (SELECT substr(c.processTime, 1, 10) AS date, r.categoryId, count(*) AS events
          FROM cur c LEFT JOIN resource_catalog r ON r.id = c.resourceId
          WHERE c.processTime IS NOT NULL GROUP BY 1, 2)
SELECT date, categoryId, events, (events::DOUBLE / sum(events) OVER (PARTITION BY date)) * 100 AS share
FROM per
""")


def _daily_by_catalog_field(usage_events: DataFrame, resource_catalog: DataFrame, field: str,
                            with_resources: bool) -> DataFrame:
    events = dated_events(usage_events, ["resourceId", "itemPrice"])
    per_res = events.groupBy("date", "resourceId").agg(
        F.count(F.lit(1)).alias("events"), F.sum("itemPrice").alias("revenue"))
    with_field = attach_resources(per_res, resource_catalog, [F.col(field)])
    aggs = [F.sum("events").cast("bigint").alias("events")]
    if with_resources:
        aggs.append(F.count("resourceId").alias("resources"))
    aggs.append(F.sum("revenue").alias("revenue"))
    return with_field.groupBy("date", field).agg(*aggs)


def provider_daily_sales(usage_events: DataFrame, resource_catalog: DataFrame) -> DataFrame:
    """Events and revenue per (date, providerId); unknown resources under NULL."""
    return _daily_by_catalog_field(usage_events, resource_catalog, "providerId", False)


PROVIDER_DAILY_SALES_SQL = with_current("""
SELECT substr(c.processTime, 1, 10) AS date, r.providerId, count(*) AS events, sum(c.itemPrice) AS revenue
FROM cur c LEFT JOIN resource_catalog r ON r.id = c.resourceId
WHERE c.processTime IS NOT NULL GROUP BY 1, 2
""")


def daily_sales_by_promotion(usage_events: DataFrame, resource_catalog: DataFrame) -> DataFrame:
    """Events, distinct resources and revenue per (date, promotion flag)."""
    return _daily_by_catalog_field(usage_events, resource_catalog, "promotion", True)


DAILY_SALES_BY_PROMOTION_SQL = with_current("""
SELECT substr(c.processTime, 1, 10) AS date, r.promotion, count(*) AS events,
       count(DISTINCT c.resourceId) AS resources, sum(c.itemPrice) AS revenue
FROM cur c LEFT JOIN resource_catalog r ON r.id = c.resourceId
WHERE c.processTime IS NOT NULL GROUP BY 1, 2
""")


def country_daily_sales(usage_events: DataFrame) -> DataFrame:
    """Events, revenue and usage seconds per (date, countryCode as stored)."""
    events = dated_events(usage_events, ["countryCode", "itemPrice", "duration"])
    return events.groupBy("date", "countryCode").agg(
        F.count(F.lit(1)).alias("events"), F.sum("itemPrice").alias("revenue"),
        F.sum("duration").cast("bigint").alias("durationInSec"))


COUNTRY_DAILY_SALES_SQL = with_current("""
SELECT substr(processTime, 1, 10) AS date, countryCode, count(*) AS events, sum(itemPrice) AS revenue,
       CAST(sum(duration) AS BIGINT) AS durationInSec
FROM cur WHERE processTime IS NOT NULL GROUP BY 1, 2
""")


def resource_first_sale(usage_events: DataFrame) -> DataFrame:
    """First and last processing day, events and active days of each resource."""
    counts = daily_purchase_counts(usage_events).where(F.col("resourceId").isNotNull())
    return counts.groupBy("resourceId").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.sum("count").cast("bigint").alias("events"), F.count(F.lit(1)).alias("days"))


RESOURCE_FIRST_SALE_SQL = with_current("""
SELECT resourceId, min(substr(processTime, 1, 10)) AS first_day, max(substr(processTime, 1, 10)) AS last_day,
       count(*) AS events, count(DISTINCT substr(processTime, 1, 10)) AS days
FROM cur WHERE processTime IS NOT NULL AND resourceId IS NOT NULL GROUP BY 1
""")


def event_field_completeness(usage_events: DataFrame) -> DataFrame:
    """Per processing day (NULL its own group), how many current events miss each field."""
    cur = current_events(usage_events, ["processTime", "eventTime", "resourceId", "userId",
                                        "countryCode", "duration", "itemPrice"])
    cur = cur.withColumn("date", day_of())

    def nulls(c: str):
        return F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}")

    return cur.groupBy("date").agg(
        F.count(F.lit(1)).alias("events"), nulls("eventTime"), nulls("resourceId"), nulls("userId"),
        nulls("countryCode"), nulls("duration"), nulls("itemPrice"))


EVENT_FIELD_COMPLETENESS_SQL = with_current("""
SELECT substr(processTime, 1, 10) AS date, count(*) AS events,
       count(*) FILTER (WHERE eventTime IS NULL) AS null_eventTime,
       count(*) FILTER (WHERE resourceId IS NULL) AS null_resourceId,
       count(*) FILTER (WHERE userId IS NULL) AS null_userId,
       count(*) FILTER (WHERE countryCode IS NULL) AS null_countryCode,
       count(*) FILTER (WHERE duration IS NULL) AS null_duration,
       count(*) FILTER (WHERE itemPrice IS NULL) AS null_itemPrice
FROM cur GROUP BY 1
""")


# The latest well-formed processing day stored in the log, the default day of a rerun.
LATEST_DAY_SQL = """
SELECT max(substr(processTime, 1, 10)) FROM usage_events
WHERE regexp_full_match(substr(processTime, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
"""

TOP_RESOURCES_FOR_LATEST_DAY_SQL = f"SELECT * FROM ({DAILY_TOP_RESOURCES_SQL}) WHERE date = ({LATEST_DAY_SQL})"
