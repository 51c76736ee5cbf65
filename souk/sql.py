"""The reports for SQL users: session SQL functions, report views and parameterized SQL.

``register_functions`` defines SQL functions (Spark SQL functions are
expanded into the plan, so they run as generated code, not as Python):

- ``usage_percent(part, whole)``: part / whole * 100, NULL for a zero or NULL whole
- ``normalized_category_id(id)``: '0' inserted after every dot followed by a digit
- ``report_day(processTime)``, ``report_month(eventTime)``, ``utc_offset(eventTime)``

``register_views`` publishes ``current_events``, ``resources`` and
``categories`` as temporary views; the report SQL below reads them and
takes the period as a named parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators.dimensions import category_names, resource_lookup
from souk.operators.versions import current_events
from souk.plans.daily import dated_events
from souk.plans.monthly import monthly_events

FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION usage_percent(part DOUBLE, whole DOUBLE) RETURNS DOUBLE "
    "RETURN try_divide(part, whole) * 100",
    "CREATE OR REPLACE TEMPORARY FUNCTION normalized_category_id(id STRING) RETURNS STRING "
    "RETURN regexp_replace(id, '\\\\.(?=\\\\d)', '.0')",
    "CREATE OR REPLACE TEMPORARY FUNCTION report_day(process_time STRING) RETURNS STRING "
    "RETURN substring(process_time, 1, 10)",
    "CREATE OR REPLACE TEMPORARY FUNCTION report_month(event_time STRING) RETURNS STRING "
    "RETURN substring(event_time, 1, 7)",
    "CREATE OR REPLACE TEMPORARY FUNCTION utc_offset(event_time STRING) RETURNS STRING "
    "RETURN CASE WHEN endswith(event_time, 'Z') THEN '+00:00' "
    "ELSE nullif(regexp_extract(event_time, '([+-][0-9]{2}:[0-9]{2})\\\\z', 1), '') END",
]

# Best sellers of one processing day (:day), from the registered views.
TOP_RESOURCES_FOR_DAY_SPARK_SQL = """
WITH counts AS (
  SELECT report_day(processTime) AS date, resourceId, count(*) AS n
  FROM current_events WHERE report_day(processTime) = :day
  GROUP BY 1, 2),
joined AS (
  SELECT c.date, c.resourceId, c.n, r.resourceName, r.categoryId, k.categoryName
  FROM counts c LEFT JOIN resources r ON r.resourceId = c.resourceId
  LEFT JOIN categories k ON k.categoryId = r.categoryId),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY date, categoryId ORDER BY n DESC) AS position FROM joined)
SELECT position, date, categoryId, categoryName, resourceId, resourceName FROM ranked WHERE position <= 10
"""

# Both usage-share reports of one local month (:month), as one frame.
USAGE_FOR_MONTH_SPARK_SQL = """
WITH ev AS (
  SELECT report_month(eventTime) AS month, resourceId, countryCode, utc_offset(eventTime) AS timeZone, duration
  FROM current_events WHERE report_month(eventTime) = :month),
dims AS (
  SELECT month, resourceId, 'country' AS dimension, countryCode AS value, duration FROM ev
  UNION ALL
  SELECT month, resourceId, 'timezone' AS dimension, timeZone AS value, duration FROM ev),
cell AS (SELECT month, resourceId, dimension, value, sum(duration) AS s FROM dims GROUP BY ALL),
item AS (SELECT month, resourceId, sum(duration) AS s_item FROM ev GROUP BY ALL),
dim_total AS (SELECT month, dimension, value, sum(s) AS s_dim FROM cell GROUP BY ALL),
month_total AS (SELECT month, sum(duration) AS s_all FROM ev GROUP BY ALL)
SELECT c.dimension, c.value, c.month, c.resourceId,
       usage_percent(i.s_item, a.s_all) AS usagePercentTotal,
       usage_percent(c.s, d.s_dim) AS usagePercentRelative,
       CAST(i.s_item AS BIGINT) AS totalDurationInSec
FROM cell c
JOIN item i ON i.month = c.month AND i.resourceId <=> c.resourceId
JOIN dim_total d ON d.month = c.month AND d.dimension = c.dimension AND d.value <=> c.value
JOIN month_total a ON a.month = c.month
"""


def register_functions(spark: SparkSession) -> None:
    for statement in FUNCTIONS:
        spark.sql(statement)


def register_views(spark: SparkSession, usage_events: DataFrame, resource_catalog: DataFrame,
                   category_feed: DataFrame, day: str | None = None, month: str | None = None) -> None:
    """Temporary views over the current events and the two dimensions.

    For the report of one ``day`` or ``month``, ``current_events`` holds only that period's
    events and the columns of the report, so that no others are read and resolved.
    """
    if day is not None:
        current = dated_events(usage_events, ["resourceId"], day)
    elif month is not None:
        current = monthly_events(usage_events, ["resourceId", "countryCode", "duration"], month)
    else:
        current = current_events(usage_events)
    current.createOrReplaceTempView("current_events")
    resource_lookup(resource_catalog).createOrReplaceTempView("resources")
    category_names(category_feed).createOrReplaceTempView("categories")


def top_resources_for_day(spark: SparkSession, day: str) -> DataFrame:
    return spark.sql(TOP_RESOURCES_FOR_DAY_SPARK_SQL, args={"day": day})


def usage_for_month(spark: SparkSession, month: str) -> DataFrame:
    return spark.sql(USAGE_FOR_MONTH_SPARK_SQL, args={"month": month})
