"""Monthly reports over the client's local month (first 7 characters of eventTime)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.measures import percent_of
from souk.functions.periods import local_hour_of, month_of, utc_offset_of, valid_month_start
from souk.operators.dimensions import attach_category_names, attach_resources
from souk.operators.ranking import top_n_per_group
from souk.operators.shares import share_of_total
from souk.operators.versions import CompactedEvents, current_events, with_versions_in_period
from souk.plans.sqlparts import CATEGORY_NAMES_SQL, OFFSET_SQL, with_current

TOP_N = 10
COUNTRY_REPORT_COLUMNS = ["month", "resourceId", "countryCode", "usagePercentTotal",
                          "usagePercentRelativeCountry", "totalDurationInSec"]
ZONE_REPORT_COLUMNS = ["month", "resourceId", "timeZone", "usagePercentTotal",
                       "usagePercentRelativeTz", "totalDurationInSec"]
USAGE_UNION_COLUMNS = ["dimension", "value", "month", "resourceId", "usagePercentTotal",
                       "usagePercentRelative", "totalDurationInSec"]


def monthly_events(usage_events: DataFrame, fields: list[str], month: str | None = None) -> DataFrame:
    """Current events with ``month`` = local month; events without eventTime dropped.

    With ``month`` only that month is kept; the filter applies to current
    versions, so a correction that moved an event out of the month removes it.
    """
    wanted = sorted(set(_base_fields(fields)) | {"eventTime"})
    if month is not None and isinstance(usage_events, CompactedEvents):
        usage_events = usage_events.for_month(month)
    elif month is not None:
        usage_events = with_versions_in_period(usage_events, "eventTime", month)
    cur = current_events(usage_events, wanted).withColumn("month", month_of())
    cur = cur.where(F.col("month").isNotNull())
    if month is not None:
        cur = cur.where(F.col("month") == F.lit(month))
    if "timeZone" in fields:
        cur = cur.withColumn("timeZone", utc_offset_of())
    return cur


def _base_fields(fields: list[str]) -> list[str]:
    return [f for f in fields if f != "timeZone"]


def monthly_resource_usage(usage_events: DataFrame) -> DataFrame:
    """Usage seconds and events per (month, resourceId)."""
    events = monthly_events(usage_events, ["resourceId", "duration"])
    return events.groupBy("month", "resourceId").agg(
        F.sum("duration").cast("bigint").alias("totalDurationResource"), F.count(F.lit(1)).alias("events"))


MONTHLY_RESOURCE_USAGE_SQL = with_current("""
SELECT substr(eventTime, 1, 7) AS month, resourceId, CAST(sum(duration) AS BIGINT) AS totalDurationResource,
       count(*) AS events
FROM cur WHERE eventTime IS NOT NULL GROUP BY 1, 2
""")


def monthly_platform_usage(usage_events: DataFrame) -> DataFrame:
    """Platform usage seconds, events and distinct resources per month."""
    per_res = monthly_resource_usage(usage_events)
    return per_res.groupBy("month").agg(
        F.sum("totalDurationResource").cast("bigint").alias("totalDurationAll"),
        F.sum("events").cast("bigint").alias("events"),
        F.count("resourceId").alias("resources"))


MONTHLY_PLATFORM_USAGE_SQL = with_current("""
SELECT substr(eventTime, 1, 7) AS month, CAST(sum(duration) AS BIGINT) AS totalDurationAll, count(*) AS events,
       count(DISTINCT resourceId) AS resources
FROM cur WHERE eventTime IS NOT NULL GROUP BY 1
""")


def _monthly_totals(usage_events: DataFrame, dimension: str, total_col: str) -> DataFrame:
    events = monthly_events(usage_events, [dimension, "duration"] if dimension != "timeZone"
                            else ["timeZone", "duration"])
    return events.groupBy("month", dimension).agg(
        F.sum("duration").cast("bigint").alias(total_col), F.count(F.lit(1)).alias("events"))


def monthly_country_totals(usage_events: DataFrame) -> DataFrame:
    """Usage seconds and events per (month, countryCode as stored)."""
    return _monthly_totals(usage_events, "countryCode", "totalDurationResourceAllByCountry")


MONTHLY_COUNTRY_TOTALS_SQL = with_current("""
SELECT substr(eventTime, 1, 7) AS month, countryCode,
       CAST(sum(duration) AS BIGINT) AS totalDurationResourceAllByCountry, count(*) AS events
FROM cur WHERE eventTime IS NOT NULL GROUP BY 1, 2
""")


def monthly_timezone_totals(usage_events: DataFrame) -> DataFrame:
    """Usage seconds and events per (month, UTC offset)."""
    return _monthly_totals(usage_events, "timeZone", "totalDurationResourceAllByZone")


MONTHLY_TIMEZONE_TOTALS_SQL = with_current(f"""
SELECT substr(eventTime, 1, 7) AS month, {OFFSET_SQL} AS timeZone,
       CAST(sum(duration) AS BIGINT) AS totalDurationResourceAllByZone, count(*) AS events
FROM cur WHERE eventTime IS NOT NULL GROUP BY 1, 2
""")


def usage_shares(events: DataFrame, dimension: str) -> DataFrame:
    """Country or zone usage-share report over events carrying month and the dimension."""
    relative = "usagePercentRelativeCountry" if dimension == "countryCode" else "usagePercentRelativeTz"
    return share_of_total(events, "month", "resourceId", dimension, "duration", relative)


def monthly_usage_by_country(usage_events: DataFrame, month: str | None = None) -> DataFrame:
    """Each resource's share of the month's usage, overall and within each country."""
    events = monthly_events(usage_events, ["resourceId", "countryCode", "duration"], month)
    return usage_shares(events, "countryCode").select(*COUNTRY_REPORT_COLUMNS)


def _share_sql(dim_expr: str, dim: str, relative: str) -> str:
    return with_current(f"""
, ev AS (SELECT substr(eventTime, 1, 7) AS month, resourceId, {dim_expr} AS {dim}, duration
         FROM cur WHERE eventTime IS NOT NULL)
, cell AS (SELECT month, resourceId, {dim}, sum(duration) AS s FROM ev GROUP BY ALL)
, item AS (SELECT month, resourceId, sum(s) AS s_item FROM cell GROUP BY ALL)
, dimt AS (SELECT month, {dim}, sum(s) AS s_dim FROM cell GROUP BY ALL)
, allt AS (SELECT month, sum(s) AS s_all FROM cell GROUP BY ALL)
SELECT c.month, c.resourceId, c.{dim},
       (i.s_item::DOUBLE / nullif(a.s_all, 0)) * 100 AS usagePercentTotal,
       (c.s::DOUBLE / nullif(d.s_dim, 0)) * 100 AS {relative},
       CAST(i.s_item AS BIGINT) AS totalDurationInSec
FROM cell c
JOIN item i ON i.month = c.month AND i.resourceId IS NOT DISTINCT FROM c.resourceId
JOIN dimt d ON d.month = c.month AND d.{dim} IS NOT DISTINCT FROM c.{dim}
JOIN allt a ON a.month = c.month
""")


MONTHLY_USAGE_BY_COUNTRY_SQL = _share_sql("countryCode", "countryCode", "usagePercentRelativeCountry")


def monthly_usage_by_timezone(usage_events: DataFrame, month: str | None = None) -> DataFrame:
    """Each resource's share of the month's usage, overall and within each UTC offset."""
    events = monthly_events(usage_events, ["resourceId", "timeZone", "duration"], month)
    return usage_shares(events, "timeZone").select(*ZONE_REPORT_COLUMNS)


MONTHLY_USAGE_BY_TIMEZONE_SQL = _share_sql(OFFSET_SQL, "timeZone", "usagePercentRelativeTz")


def usage_union(by_country: DataFrame, by_zone: DataFrame) -> DataFrame:
    """Both usage reports in one frame: dimension ('country' or 'timezone') and value."""
    c = by_country.select(F.lit("country").alias("dimension"), F.col("countryCode").alias("value"), "month",
                          "resourceId", "usagePercentTotal",
                          F.col("usagePercentRelativeCountry").alias("usagePercentRelative"), "totalDurationInSec")
    z = by_zone.select(F.lit("timezone").alias("dimension"), F.col("timeZone").alias("value"), "month",
                       "resourceId", "usagePercentTotal",
                       F.col("usagePercentRelativeTz").alias("usagePercentRelative"), "totalDurationInSec")
    return c.unionByName(z)


def usage_for_month(usage_events: DataFrame, month: str | None = None) -> DataFrame:
    """Both usage reports of one local month (None: of every month), as one frame."""
    events = monthly_events(usage_events, ["resourceId", "countryCode", "timeZone", "duration"], month)
    return usage_union(usage_shares(events, "countryCode"), usage_shares(events, "timeZone"))


def _usage_union_sql(month_filter: str | None) -> str:
    where = f"WHERE month = '{month_filter}'" if month_filter else ""
    return f"""
WITH country AS ({MONTHLY_USAGE_BY_COUNTRY_SQL}), zone AS ({MONTHLY_USAGE_BY_TIMEZONE_SQL})
SELECT * FROM (
SELECT 'country' AS dimension, countryCode AS value, month, resourceId, usagePercentTotal,
       usagePercentRelativeCountry AS usagePercentRelative, totalDurationInSec FROM country
UNION ALL
SELECT 'timezone' AS dimension, timeZone AS value, month, resourceId, usagePercentTotal,
       usagePercentRelativeTz AS usagePercentRelative, totalDurationInSec FROM zone) {where}
"""


USAGE_REPORTS_UNION_SQL = _usage_union_sql(None)


def usage_for_month_sql(month: str) -> str:
    """Reference SQL of ``usage_for_month`` for one month."""
    return _usage_union_sql(month)


def monthly_usage_by_country_and_zone(usage_events: DataFrame) -> DataFrame:
    """Usage seconds and events per (month, resourceId, countryCode, timeZone)."""
    events = monthly_events(usage_events, ["resourceId", "countryCode", "timeZone", "duration"])
    return events.groupBy("month", "resourceId", "countryCode", "timeZone").agg(
        F.count(F.lit(1)).alias("events"), F.sum("duration").cast("bigint").alias("durationInSec"))


MONTHLY_USAGE_BY_COUNTRY_AND_ZONE_SQL = with_current(f"""
SELECT substr(eventTime, 1, 7) AS month, resourceId, countryCode, {OFFSET_SQL} AS timeZone,
       count(*) AS events, CAST(sum(duration) AS BIGINT) AS durationInSec
FROM cur WHERE eventTime IS NOT NULL GROUP BY 1, 2, 3, 4
""")


def monthly_top_resources(usage_events: DataFrame, resource_catalog: DataFrame,
                          category_feed: DataFrame, n: int = TOP_N) -> DataFrame:
    """Monthly best sellers: dense rank of events within (month, categoryId), up to ``n``."""
    counts = monthly_events(usage_events, ["resourceId"]).groupBy("month", "resourceId").agg(
        F.count(F.lit(1)).alias("events"))
    with_res = attach_resources(counts, resource_catalog,
                                [F.col("name").alias("resourceName"), F.col("categoryId")])
    enriched = attach_category_names(with_res, category_feed)
    ranked = top_n_per_group(enriched, ["month", "categoryId"], "events", n)
    return ranked.select("month", "position", "categoryId", "categoryName", "resourceId", "resourceName",
                         "events")


MONTHLY_TOP_RESOURCES_SQL = with_current(f"""
, counts AS (SELECT substr(eventTime, 1, 7) AS month, resourceId, count(*) AS events
             FROM cur WHERE eventTime IS NOT NULL GROUP BY 1, 2)
, names AS ({CATEGORY_NAMES_SQL})
, joined AS (SELECT c.month, c.resourceId, c.events, r.name AS resourceName, r.categoryId, nm.categoryName
             FROM counts c LEFT JOIN resource_catalog r ON r.id = c.resourceId
             LEFT JOIN names nm ON nm.categoryId = r.categoryId)
SELECT month, CAST(position AS INTEGER) AS position, categoryId, categoryName, resourceId, resourceName, events
FROM (SELECT *, dense_rank() OVER (PARTITION BY month, categoryId ORDER BY events DESC) AS position FROM joined)
WHERE position <= 10
""")


def monthly_revenue_by_provider(usage_events: DataFrame, resource_catalog: DataFrame) -> DataFrame:
    """Events, revenue, usage seconds and distinct resources per (month, providerId)."""
    events = monthly_events(usage_events, ["resourceId", "itemPrice", "duration"])
    per_res = events.groupBy("month", "resourceId").agg(
        F.count(F.lit(1)).alias("events"), F.sum("itemPrice").alias("revenue"),
        F.sum("duration").alias("durationInSec"))
    with_prov = attach_resources(per_res, resource_catalog, [F.col("providerId")])
    return with_prov.groupBy("month", "providerId").agg(
        F.sum("events").cast("bigint").alias("events"), F.sum("revenue").alias("revenue"),
        F.sum("durationInSec").cast("bigint").alias("durationInSec"),
        F.count("resourceId").alias("resources"))


MONTHLY_REVENUE_BY_PROVIDER_SQL = with_current("""
SELECT substr(c.eventTime, 1, 7) AS month, r.providerId, count(*) AS events, sum(c.itemPrice) AS revenue,
       CAST(sum(c.duration) AS BIGINT) AS durationInSec, count(DISTINCT c.resourceId) AS resources
FROM cur c LEFT JOIN resource_catalog r ON r.id = c.resourceId
WHERE c.eventTime IS NOT NULL GROUP BY 1, 2
""")


def user_monthly_usage(usage_events: DataFrame) -> DataFrame:
    """Events, usage seconds, spend and distinct resources per (month, userId)."""
    events = monthly_events(usage_events, ["userId", "resourceId", "duration", "itemPrice"])
    per = events.groupBy("month", "userId", "resourceId").agg(
        F.count(F.lit(1)).alias("events"), F.sum("duration").alias("d"), F.sum("itemPrice").alias("p"))
    return per.groupBy("month", "userId").agg(
        F.sum("events").cast("bigint").alias("events"), F.sum("d").cast("bigint").alias("durationInSec"),
        F.sum("p").alias("spend"), F.count("resourceId").alias("resources"))


USER_MONTHLY_USAGE_SQL = with_current("""
SELECT substr(eventTime, 1, 7) AS month, userId, count(*) AS events, CAST(sum(duration) AS BIGINT) AS durationInSec,
       sum(itemPrice) AS spend, count(DISTINCT resourceId) AS resources
FROM cur WHERE eventTime IS NOT NULL GROUP BY 1, 2
""")


def resource_top_users(usage_events: DataFrame, n: int = 5) -> DataFrame:
    """Per (month, resourceId), the users with the most usage seconds (dense rank up to ``n``)."""
    events = monthly_events(usage_events, ["userId", "resourceId", "duration"])
    events = events.where(F.col("userId").isNotNull() & F.col("resourceId").isNotNull())
    seconds = events.groupBy("month", "resourceId", "userId").agg(
        F.sum(F.coalesce(F.col("duration"), F.lit(0))).cast("bigint").alias("seconds"))
    return top_n_per_group(seconds, ["month", "resourceId"], "seconds", n, rank_col="rank").select(
        "month", "resourceId", "userId", "seconds", "rank")


RESOURCE_TOP_USERS_SQL = with_current("""
, s AS (SELECT substr(eventTime, 1, 7) AS month, resourceId, userId,
               CAST(sum(coalesce(duration, 0)) AS BIGINT) AS seconds
        FROM cur WHERE eventTime IS NOT NULL AND userId IS NOT NULL AND resourceId IS NOT NULL GROUP BY 1, 2, 3)
SELECT month, resourceId, userId, seconds, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, dense_rank() OVER (PARTITION BY month, resourceId ORDER BY seconds DESC) AS rank FROM s)
WHERE rank <= 5
""")


def resource_duration_percentiles(usage_events: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of usage seconds per (month, resourceId).

    ``percentile_disc`` returns the smallest value whose cumulative share
    reaches p, i.e. the value at position ceil(p * n); it aggregates a
    value-to-count map per group, so a group's cost grows with its distinct
    durations, not its events.
    """
    events = monthly_events(usage_events, ["resourceId", "duration"]).where(F.col("duration").isNotNull())
    return events.groupBy("month", "resourceId").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration)").cast("int").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY duration)").cast("int").alias("p90"))


RESOURCE_DURATION_PERCENTILES_SQL = with_current("""
, d AS (SELECT substr(eventTime, 1, 7) AS month, resourceId, duration,
               row_number() OVER (PARTITION BY substr(eventTime, 1, 7), resourceId ORDER BY duration) AS k,
               count(*) OVER (PARTITION BY substr(eventTime, 1, 7), resourceId) AS n
        FROM cur WHERE eventTime IS NOT NULL AND duration IS NOT NULL)
SELECT month, resourceId, max(n) AS n,
       CAST(max(duration) FILTER (WHERE k = ceil(0.5 * n)) AS INTEGER) AS p50,
       CAST(max(duration) FILTER (WHERE k = ceil(0.9 * n)) AS INTEGER) AS p90
FROM d GROUP BY 1, 2
""")


def category_provider_concentration(usage_events: DataFrame, resource_catalog: DataFrame) -> DataFrame:
    """Per (month, categoryId): events, distinct providers (NULL counted once), top provider's share."""
    counts = monthly_events(usage_events, ["resourceId"]).groupBy("month", "resourceId").agg(
        F.count(F.lit(1)).alias("events"))
    with_dims = attach_resources(counts, resource_catalog, [F.col("categoryId"), F.col("providerId")])
    per_provider = with_dims.groupBy("month", "categoryId", "providerId").agg(F.sum("events").alias("e"))
    per_cat = per_provider.groupBy("month", "categoryId").agg(
        F.sum("e").cast("bigint").alias("events"), F.count(F.lit(1)).alias("providers"), F.max("e").alias("_top"))
    return per_cat.select("month", "categoryId", "events", "providers",
                          percent_of("_top", "events").alias("top_share"))


CATEGORY_PROVIDER_CONCENTRATION_SQL = with_current("""
, p AS (SELECT substr(c.eventTime, 1, 7) AS month, r.categoryId, r.providerId, count(*) AS e
        FROM cur c LEFT JOIN resource_catalog r ON r.id = c.resourceId
        WHERE c.eventTime IS NOT NULL GROUP BY 1, 2, 3)
SELECT month, categoryId, sum(e)::BIGINT AS events, count(*) AS providers,
       (max(e)::DOUBLE / sum(e)) * 100 AS top_share
FROM p GROUP BY 1, 2
""")


def resource_usage_growth(usage_events: DataFrame) -> DataFrame:
    """Month-over-month change of each resource's usage seconds."""
    usage = monthly_resource_usage(usage_events).withColumn("_m", valid_month_start("month"))
    usage = usage.where(F.col("_m").isNotNull())
    prev = usage.select(F.add_months("_m", 1).alias("_next"), F.col("resourceId").alias("_r"),
                        F.col("totalDurationResource").alias("previous"))
    joined = usage.join(prev, (F.col("_m") == F.col("_next")) & F.col("resourceId").eqNullSafe(F.col("_r")), "left")
    growth = F.when(F.col("previous") != 0,
                    percent_of(F.col("totalDurationResource") - F.col("previous"), F.col("previous")))
    return joined.select("month", "resourceId", "totalDurationResource", "previous", growth.alias("growth"))


RESOURCE_USAGE_GROWTH_SQL = with_current("""
, u AS (SELECT substr(eventTime, 1, 7) AS month, resourceId, CAST(sum(duration) AS BIGINT) AS total
        FROM cur WHERE eventTime IS NOT NULL GROUP BY 1, 2)
, v AS (SELECT *, try_strptime(month || '-01', '%Y-%m-%d')::DATE AS m FROM u
        WHERE regexp_full_match(month, '[0-9]{4}-[0-9]{2}'))
SELECT a.month, a.resourceId, a.total AS totalDurationResource, b.total AS previous,
       CASE WHEN b.total <> 0 THEN ((a.total - b.total)::DOUBLE / b.total) * 100 END AS growth
FROM v a LEFT JOIN v b ON b.m = a.m - INTERVAL 1 MONTH AND b.resourceId IS NOT DISTINCT FROM a.resourceId
WHERE a.m IS NOT NULL
""")


def local_hour_profile(usage_events: DataFrame) -> DataFrame:
    """Events and usage seconds per (UTC offset, local hour as written)."""
    cur = current_events(usage_events, ["eventTime", "duration"])
    cur = cur.select(utc_offset_of().alias("timeZone"), local_hour_of().alias("hour"), "duration")
    return cur.where(F.col("hour").isNotNull()).groupBy("timeZone", "hour").agg(
        F.count(F.lit(1)).alias("events"), F.sum("duration").cast("bigint").alias("durationInSec"))


LOCAL_HOUR_PROFILE_SQL = with_current(f"""
SELECT {OFFSET_SQL} AS timeZone, CAST(substr(eventTime, 12, 2) AS INTEGER) AS hour, count(*) AS events,
       CAST(sum(duration) AS BIGINT) AS durationInSec
FROM cur WHERE regexp_matches(eventTime, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}') GROUP BY 1, 2
""")


# The latest well-formed local month stored in the log, the default month of a rerun.
LATEST_MONTH_SQL = """
SELECT max(substr(eventTime, 1, 7)) FROM usage_events
WHERE regexp_full_match(substr(eventTime, 1, 7), '[0-9]{4}-[0-9]{2}')
"""

USAGE_FOR_LATEST_MONTH_SQL = f"SELECT * FROM ({USAGE_REPORTS_UNION_SQL}) WHERE month = ({LATEST_MONTH_SQL})"
