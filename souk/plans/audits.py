"""Data-quality and catalog audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.ids import normalize_category_id
from souk.functions.periods import day_of, event_time_shape, instant_of, month_of, whole_seconds_between
from souk.operators.dimensions import category_lookup
from souk.operators.versions import current_events
from souk.plans.sqlparts import LATEST_FEED_SQL, NORMALIZED_ID_SQL, with_current


def event_versions(usage_events: DataFrame) -> DataFrame:
    """Events stored in at least two generations, and what the last correction moved.

    Versions are first collapsed to one row per (eventId, generation), so
    copies never multiply; the first and last versions are picked by
    aggregation.
    """
    versions = usage_events.groupBy("eventId", "generation").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(F.struct(day_of().alias("d"), month_of().alias("m"), F.col("resourceId").alias("r")))
         .alias("_v"))
    per_event = versions.groupBy("eventId").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_rows").alias("_rows"),
        F.min("generation").alias("first_generation"), F.max("generation").alias("last_generation"),
        F.min_by("_v", "generation").alias("_first"), F.max_by("_v", "generation").alias("_last"))
    multi = per_event.where(F.col("versions") >= 2)
    return multi.select(
        "eventId", "versions", (F.col("_rows") - F.col("versions")).alias("copies"),
        "first_generation", "last_generation",
        (~F.col("_first.d").eqNullSafe(F.col("_last.d"))).alias("day_moved"),
        (~F.col("_first.m").eqNullSafe(F.col("_last.m"))).alias("month_moved"),
        (~F.col("_first.r").eqNullSafe(F.col("_last.r"))).alias("resource_changed"))


EVENT_VERSIONS_SQL = """
WITH v AS (SELECT eventId, generation, count(*) AS rows, any_value(substr(processTime, 1, 10)) AS d,
                  any_value(substr(eventTime, 1, 7)) AS m, any_value(resourceId) AS r
           FROM usage_events GROUP BY 1, 2),
e AS (SELECT eventId, count(*) AS versions, sum(rows) AS rows, min(generation) AS fg, max(generation) AS lg
      FROM v GROUP BY 1 HAVING count(*) >= 2)
SELECT e.eventId, e.versions, CAST(e.rows - e.versions AS BIGINT) AS copies, e.fg AS first_generation,
       e.lg AS last_generation, f.d IS DISTINCT FROM l.d AS day_moved, f.m IS DISTINCT FROM l.m AS month_moved,
       f.r IS DISTINCT FROM l.r AS resource_changed
FROM e JOIN v f ON f.eventId = e.eventId AND f.generation = e.fg
JOIN v l ON l.eventId = e.eventId AND l.generation = e.lg
"""


def orphan_resource_events(usage_events: DataFrame, resource_catalog: DataFrame) -> DataFrame:
    """Current events whose resource is not in the catalog, per resourceId (NULL one row)."""
    cur = current_events(usage_events, ["resourceId", "processTime"]).withColumn("date", day_of())
    per_res = cur.groupBy("resourceId").agg(F.count(F.lit(1)).alias("events"),
                                            F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    ids = resource_catalog.select(F.col("id").alias("resourceId"))
    return per_res.join(ids, "resourceId", "left_anti")


ORPHAN_RESOURCE_EVENTS_SQL = with_current("""
SELECT resourceId, count(*) AS events, min(substr(processTime, 1, 10)) AS first_day,
       max(substr(processTime, 1, 10)) AS last_day
FROM cur WHERE resourceId IS NULL OR resourceId NOT IN (SELECT id FROM resource_catalog) GROUP BY 1
""")


def unknown_category_resources(resource_catalog: DataFrame, category_feed: DataFrame) -> DataFrame:
    """Catalog resources whose category is NULL or absent from the latest feed."""
    feed_ids = category_lookup(category_feed).select("categoryId").distinct()
    return resource_catalog.select("id", "name", "categoryId").join(feed_ids, "categoryId", "left_anti") \
        .select("id", "name", "categoryId")


UNKNOWN_CATEGORY_RESOURCES_SQL = f"""
WITH f AS (SELECT {NORMALIZED_ID_SQL} AS categoryId FROM ({LATEST_FEED_SQL}) WHERE id IS NOT NULL)
SELECT id, name, categoryId FROM resource_catalog
WHERE categoryId IS NULL OR categoryId NOT IN (SELECT categoryId FROM f)
"""


def event_time_format_audit(usage_events: DataFrame) -> DataFrame:
    """Current events counted by the shape of their eventTime text."""
    cur = current_events(usage_events, ["eventTime"])
    return cur.groupBy(event_time_shape().alias("shape")).agg(F.count(F.lit(1)).alias("events"))


_CLOCK_SQL = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
EVENT_TIME_FORMAT_AUDIT_SQL = with_current(f"""
SELECT CASE WHEN eventTime IS NULL THEN 'null'
            WHEN regexp_full_match(eventTime, '{_CLOCK_SQL}[+-][0-9]{{2}}:[0-9]{{2}}') THEN 'offset'
            WHEN regexp_full_match(eventTime, '{_CLOCK_SQL}Z') THEN 'zulu'
            WHEN regexp_full_match(eventTime, '{_CLOCK_SQL}\\.[0-9]+([+-][0-9]{{2}}:[0-9]{{2}}|Z)') THEN 'fraction'
            WHEN regexp_full_match(eventTime, '{_CLOCK_SQL}') THEN 'no_offset'
            ELSE 'other' END AS shape, count(*) AS events
FROM cur GROUP BY 1
""")


def late_events(usage_events: DataFrame, min_delay_seconds: int = 86_400) -> DataFrame:
    """Current events processed at least ``min_delay_seconds`` after they happened."""
    cur = current_events(usage_events, ["eventTime", "processTime"])
    delay = whole_seconds_between(instant_of("eventTime"), instant_of("processTime"))
    return cur.select("eventId", "eventTime", "processTime", delay.alias("delay_seconds")) \
        .where(F.col("delay_seconds") >= min_delay_seconds)


def late_events_sql(min_delay_seconds: int = 86_400) -> str:
    """Reference SQL of ``late_events``."""
    instant = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)"
    return with_current(f"""
, t AS (SELECT eventId, eventTime, processTime,
               CASE WHEN regexp_full_match(eventTime, '{instant}') THEN TRY_CAST(eventTime AS TIMESTAMPTZ) END AS e,
               CASE WHEN regexp_full_match(processTime, '{instant}') THEN TRY_CAST(processTime AS TIMESTAMPTZ) END AS p
        FROM cur)
SELECT eventId, eventTime, processTime, CAST(trunc((epoch_us(p) - epoch_us(e)) / 1000000) AS BIGINT) AS delay_seconds
FROM t WHERE e IS NOT NULL AND p IS NOT NULL AND (epoch_us(p) - epoch_us(e)) / 1000000 >= {min_delay_seconds}
""")


LATE_EVENTS_SQL = late_events_sql()


def user_email_case_conflicts(user_registry: DataFrame) -> DataFrame:
    """Groups of registry emails equal after trimming and lower-casing."""
    normalized = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    grouped = user_registry.groupBy(normalized.alias("normalized")).agg(
        F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("email")).alias("emails"))
    return grouped.where(F.col("users") >= 2)


USER_EMAIL_CASE_CONFLICTS_SQL = """
SELECT lower(trim(email)) AS normalized, count(*) AS users, list_sort(list(email)) AS emails
FROM user_registry GROUP BY 1 HAVING count(*) >= 2
"""


def category_feed_changes(category_feed: DataFrame) -> DataFrame:
    """Categories added, removed or renamed between consecutive feed fetches."""
    entries = category_feed.select("fetched_at", F.inline("content")).where(F.col("id").isNotNull()).select(
        "fetched_at", normalize_category_id("id").alias("categoryId"), "name")
    names = entries.groupBy("fetched_at", "categoryId").agg(
        F.array_sort(F.collect_set("name")).alias("names"))
    # One row per fetch, a handful a month: ordering them all in one window is cheap.
    fetches = category_feed.select("fetched_at").withColumn(
        "prev_at", F.lag("fetched_at").over(Window.orderBy("fetched_at")))
    pairs = fetches.where(F.col("prev_at").isNotNull())
    new = pairs.join(names, "fetched_at").select("fetched_at", "categoryId", F.col("names").alias("new_names"))
    old = pairs.join(names.withColumnRenamed("fetched_at", "prev_at"), "prev_at").select(
        "fetched_at", "categoryId", F.col("names").alias("old_names"))
    both = new.join(old, ["fetched_at", "categoryId"], "full")
    empty = F.array().cast("array<string>")
    change = (F.when(F.col("old_names").isNull(), F.lit("added"))
               .when(F.col("new_names").isNull(), F.lit("removed"))
               .when(F.col("old_names") != F.col("new_names"), F.lit("renamed")))
    return both.select("fetched_at", "categoryId", change.alias("change"),
                       F.coalesce("old_names", empty).alias("old_names"),
                       F.coalesce("new_names", empty).alias("new_names")).where(F.col("change").isNotNull())


CATEGORY_FEED_CHANGES_SQL = f"""
WITH e AS (SELECT fetched_at, {NORMALIZED_ID_SQL.replace('id', 'x.id')} AS categoryId, x.name AS name
           FROM (SELECT fetched_at, unnest(content) AS x FROM category_feed) WHERE x.id IS NOT NULL),
n AS (SELECT fetched_at, categoryId, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names
      FROM e GROUP BY 1, 2),
f AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS prev_at FROM category_feed),
cur AS (SELECT f.fetched_at, n.categoryId, n.names FROM f JOIN n ON n.fetched_at = f.fetched_at
        WHERE f.prev_at IS NOT NULL),
old AS (SELECT f.fetched_at, n.categoryId, n.names FROM f JOIN n ON n.fetched_at = f.prev_at)
SELECT coalesce(c.fetched_at, o.fetched_at) AS fetched_at, coalesce(c.categoryId, o.categoryId) AS categoryId,
       CASE WHEN o.names IS NULL THEN 'added' WHEN c.names IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       coalesce(o.names, []::VARCHAR[]) AS old_names, coalesce(c.names, []::VARCHAR[]) AS new_names
FROM cur c FULL JOIN old o ON c.fetched_at = o.fetched_at AND c.categoryId = o.categoryId
WHERE o.names IS NULL OR c.names IS NULL OR o.names <> c.names
"""


def user_age_bands(user_registry: DataFrame) -> DataFrame:
    """Registered users per ten-year age band (NULL age its own band)."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return user_registry.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("users"))


USER_AGE_BANDS_SQL = """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS band, count(*) AS users FROM user_registry GROUP BY 1
"""


def unsold_resources(resource_catalog: DataFrame, usage_events: DataFrame) -> DataFrame:
    """Catalog resources with no current event."""
    sold = current_events(usage_events, ["resourceId"]).select(F.col("resourceId").alias("id")).distinct()
    return resource_catalog.select("id", "name", "categoryId", "providerId", "promotion").join(sold, "id", "left_anti")


UNSOLD_RESOURCES_SQL = with_current("""
SELECT id, name, categoryId, providerId, promotion FROM resource_catalog
WHERE id NOT IN (SELECT resourceId FROM cur WHERE resourceId IS NOT NULL)
""")

CATEGORY_LOOKUP_SQL = f"""
SELECT {NORMALIZED_ID_SQL} AS categoryId, name AS categoryName FROM ({LATEST_FEED_SQL}) WHERE id IS NOT NULL
"""

RESOURCE_LOOKUP_SQL = """
SELECT id AS resourceId, name AS resourceName, categoryId FROM resource_catalog
"""
