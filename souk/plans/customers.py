"""Who the users are, whether they come back, and forgetting those who do not."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.jsonbody import as_string_only
from souk.functions.periods import day_of, month_of, valid_month_start
from souk.operators.groups import linked_groups
from souk.operators.validation import USER_REQUEST, classify_requests
from souk.operators.versions import current_events
from souk.plans.sqlparts import with_current


def user_retention(usage_events: DataFrame) -> DataFrame:
    """How many users of each cohort, those whose first month it is, have events in each later month.

    Users are counted once a month. Events without a user or a calendar month are left out.
    """
    events = current_events(usage_events, ["userId", "eventTime"]).select("userId", month_of().alias("month"))
    active = events.where(F.col("userId").isNotNull() & valid_month_start("month").isNotNull()).distinct()
    cohort = F.min("month").over(Window.partitionBy("userId"))  # a user has one row a month
    cells = active.withColumn("cohort", cohort).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_users"))
    first = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_users"))).over(Window.partitionBy("cohort"))
    later = F.months_between(valid_month_start("month"), valid_month_start("cohort")).cast("int")
    return cells.select("cohort", "month", later.alias("months_later"), "active_users", first.alias("cohort_users"))


USER_RETENTION_SQL = with_current("""
, active AS (SELECT DISTINCT userId, substr(eventTime, 1, 7) AS month FROM cur WHERE userId IS NOT NULL
             AND regexp_full_match(substr(eventTime, 1, 7), '[0-9]{4}-[0-9]{2}') AND TRY_CAST(substr(eventTime, 1, 7) || '-01' AS DATE) IS NOT NULL),
c AS (SELECT userId, min(month) AS cohort FROM active GROUP BY 1)
SELECT cohort, month, date_diff('month', CAST(cohort || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS months_later,
       count(*) AS active_users, (SELECT count(*) FROM c b WHERE b.cohort = c.cohort) AS cohort_users
FROM active JOIN c USING (userId) GROUP BY cohort, month
""")


def forget_inactive_users(usage_events: DataFrame, since: str) -> DataFrame:
    """The stored log, one row per event and generation, without the ids of users inactive since the day ``since``.

    A user is active with a current event processed on that day or later. All rows stay; a forgotten id becomes null
    in every version, so reports that do not count users stay the same.
    """
    recent = current_events(usage_events, ["userId", "processTime"]).where(day_of() >= since)
    active = recent.where(F.col("userId").isNotNull()).select("userId").distinct().checkpoint()  # short ids, joined twice
    log = usage_events.dropDuplicates(["eventId", "generation"])
    for column in ("userId", "useId"):
        log = (log.join(active.select(F.col("userId").alias("_active")), F.col(column) == F.col("_active"), "left")
                  .withColumn(column, F.col("_active")).drop("_active"))
    return log.select(*usage_events.columns)


FORGET_INACTIVE_USERS_SQL = with_current("""
, active AS (SELECT DISTINCT userId FROM cur WHERE substr(processTime, 1, 10) >= '2024-03-25' AND userId IS NOT NULL)
SELECT DISTINCT eventId, eventTime, processTime, resourceId, CASE WHEN userId IN (FROM active) THEN userId END AS userId,
       CASE WHEN useId IN (FROM active) THEN useId END AS useId, countryCode, duration, itemPrice, generation FROM usage_events
""")


# User requests that also give the id that the user's events carry.
REQUEST_WITH_ID = replace(USER_REQUEST, decoders=USER_REQUEST.decoders | {"id": as_string_only})


def normalized_email(email: str) -> Column:
    """Without outer white space and in lower case."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def customer_profiles(usage_events: DataFrame, user_registry: DataFrame, user_requests: DataFrame) -> DataFrame:
    """One row per customer: the user ids and emails that belong together, with their events and spending.

    An accepted user request links its email to its body's id. Ids and emails linked directly or through others are one
    customer, an unlinked one is a customer of its own. ``user_id`` and ``email`` are the smallest, null if there is none.
    """
    user, email = F.lit("user"), F.lit("email")
    classified = classify_requests(user_requests, REQUEST_WITH_ID)
    asked = classified.where(F.col("reason").isNull()).select(normalized_email("email").alias("email"), "id").checkpoint()
    events = current_events(usage_events, ["userId", "itemPrice", "processTime"]).where(F.col("userId").isNotNull())
    bought = events.groupBy(F.struct(user.alias("kind"), F.col("userId").alias("value")).alias("key")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("itemPrice").alias("spend"), F.max(day_of()).alias("last_date"))
    known = (user_registry.select(email.alias("kind"), normalized_email("email").alias("value"))
             .unionByName(asked.select(email.alias("kind"), F.col("email").alias("value")))
             .unionByName(asked.select(user.alias("kind"), F.col("id").alias("value"))).where(F.col("value").isNotNull()))
    links = asked.where(F.col("id").isNotNull()).select(F.struct(email.alias("kind"), F.col("email").alias("value")).alias("a"),
                                                        F.struct(user.alias("kind"), F.col("id").alias("value")).alias("b")).distinct()
    everyone = known.select(F.struct("kind", "value").alias("key")).distinct().join(bought, "key", "full")
    leader = F.coalesce("leader", "key")
    of_kind = {kind: F.when(F.col("key.kind") == kind, F.col("key.value")) for kind in ("user", "email")}
    return (everyone.join(linked_groups(links).withColumnRenamed("member", "key"), "key", "left").groupBy(leader.alias("leader")).agg(
        F.min(of_kind["user"]).alias("user_id"), F.min(of_kind["email"]).alias("email"), F.count(of_kind["user"]).alias("user_ids"),
        F.count(of_kind["email"]).alias("emails"), F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        F.sum("spend").alias("spend"), F.max("last_date").alias("last_date")).drop("leader"))
