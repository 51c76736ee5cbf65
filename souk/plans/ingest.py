"""Bulk ingest of raw requests: events, resource documents and user documents.

Requests are validated into accepted records and a quarantine; among
accepted requests, the one received last wins per key (ties to the larger
request_id). Resends of the same version, or replays of a whole batch, give
the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.periods import day_of, month_of
from souk.operators.membership import perhaps_wanted
from souk.operators.upsert import latest_accepted, replace_documents
from souk.operators.validation import (EVENT_REQUEST, RESOURCE_REQUEST, USER_REQUEST, RequestSpec,
                                       acknowledgements, classify_requests, rejected_requests)
from souk.operators.versions import current_events, latest_per_key
from souk.sources.tables import EVENT_FIELDS

INGESTED_EVENT_COLUMNS = EVENT_FIELDS + ["request_id", "received_at"]
RESOURCE_COLUMNS = ["id", "name", "categoryId", "providerId", "promotion", "update_time"]
USER_COLUMNS = ["email", "name", "age", "update_time"]
STORED_EVENT_COLUMNS = ["eventId", "eventTime", "processTime", "resourceId", "userId", "useId",
                        "countryCode", "duration", "itemPrice", "generation"]


def winning_events(classified: DataFrame) -> DataFrame:
    """The version of each event that the accepted request received last carries."""
    return latest_accepted(classified, "eventId", EVENT_FIELDS[1:]).select(*INGESTED_EVENT_COLUMNS)


def ingest_events(event_requests: DataFrame) -> DataFrame:
    """The winning version of every event carried by accepted requests."""
    return winning_events(classify_requests(event_requests, EVENT_REQUEST))


def event_request_rejects(event_requests: DataFrame) -> DataFrame:
    return rejected_requests(classify_requests(event_requests, EVENT_REQUEST))


def event_acknowledgements(event_requests: DataFrame) -> DataFrame:
    return acknowledgements(classify_requests(event_requests, EVENT_REQUEST), EVENT_REQUEST)


def winning_documents(classified: DataFrame, spec: RequestSpec, columns: list[str]) -> DataFrame:
    """The document of each key that the accepted request received last carries, shaped as stored ones."""
    fields = [c for c in columns if c not in (spec.key, "update_time")]
    winners = latest_accepted(classified, spec.key, fields)
    return winners.select(*[F.col("received_at").alias("update_time") if c == "update_time" else F.col(c)
                            for c in columns])


def apply_documents(current: DataFrame, classified: DataFrame, spec: RequestSpec, columns: list[str]) -> DataFrame:
    """The stored documents after every accepted create-or-replace request."""
    return replace_documents(current.select(*columns), winning_documents(classified, spec, columns), spec.key)


def upsert_resources(resource_catalog: DataFrame, resource_requests: DataFrame) -> DataFrame:
    """The catalog after applying every accepted create-or-replace request."""
    return apply_documents(resource_catalog, classify_requests(resource_requests, RESOURCE_REQUEST), RESOURCE_REQUEST,
                           RESOURCE_COLUMNS)


def resource_request_rejects(resource_requests: DataFrame) -> DataFrame:
    return rejected_requests(classify_requests(resource_requests, RESOURCE_REQUEST))


def resource_acknowledgements(resource_requests: DataFrame) -> DataFrame:
    return acknowledgements(classify_requests(resource_requests, RESOURCE_REQUEST), RESOURCE_REQUEST)


def upsert_users(user_registry: DataFrame, user_requests: DataFrame) -> DataFrame:
    """The registry after applying every accepted create-or-replace request, keyed by exact email."""
    return apply_documents(user_registry, classify_requests(user_requests, USER_REQUEST), USER_REQUEST, USER_COLUMNS)


def user_request_rejects(user_requests: DataFrame) -> DataFrame:
    return rejected_requests(classify_requests(user_requests, USER_REQUEST))


def user_acknowledgements(user_requests: DataFrame) -> DataFrame:
    return acknowledgements(classify_requests(user_requests, USER_REQUEST), USER_REQUEST)


def new_event_versions(event_requests: DataFrame) -> DataFrame:
    """Ingested winners shaped as stored versions: generation = received_at in microseconds."""
    winners = ingest_events(event_requests)
    return winners.select(*[F.lit(None).cast("string").alias("useId") if c == "useId"
                            else F.unix_micros("received_at").alias("generation") if c == "generation"
                            else F.col(c) for c in STORED_EVENT_COLUMNS])


def merge_events_into_log(usage_events: DataFrame, event_requests: DataFrame) -> DataFrame:
    """Current events after adding the ingested versions to the stored log.

    The greatest generation wins; on equal generation the new version beats
    the stored one.
    """
    stored = usage_events.select(*STORED_EVENT_COLUMNS, F.lit(0).alias("_new"))
    new = new_event_versions(event_requests).withColumn("_new", F.lit(1))
    return latest_per_key(stored.unionByName(new), "eventId", ["generation", "_new"],
                          columns=STORED_EVENT_COLUMNS[1:])


def periods_to_refresh(usage_events: DataFrame, event_requests: DataFrame) -> DataFrame:
    """Report days and months whose output changes when the requests are merged into the log."""
    return changed_periods(usage_events, new_event_versions(event_requests))


def changed_periods(usage_events: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Report days and months whose output changes when ``new_versions`` (see ``new_event_versions``) join the log.

    Only events with a new version can change, so the stored log is reduced
    to about those ids before its current versions are resolved.
    """
    new = new_versions.select(
        "eventId", *[F.col(c).alias(f"n_{c}") for c in EVENT_FIELDS[1:]], F.col("generation").alias("n_gen"))
    touched = perhaps_wanted(usage_events, "eventId", new.select("eventId"))
    before = current_events(touched).select(
        "eventId", *[F.col(c).alias(f"b_{c}") for c in EVENT_FIELDS[1:]], F.col("generation").alias("b_gen"))
    pair = new.join(before, "eventId", "left")
    wins = F.col("b_gen").isNull() | (F.col("n_gen") >= F.col("b_gen"))
    differs = F.col("b_gen").isNull()
    for c in EVENT_FIELDS[1:]:
        differs = differs | ~F.col(f"n_{c}").eqNullSafe(F.col(f"b_{c}"))
    changed = pair.where(wins & differs)
    periods = changed.select(F.explode(F.array(
        F.struct(F.lit("daily").alias("report"), day_of("b_processTime").alias("period")),
        F.struct(F.lit("daily").alias("report"), day_of("n_processTime").alias("period")),
        F.struct(F.lit("monthly").alias("report"), month_of("b_eventTime").alias("period")),
        F.struct(F.lit("monthly").alias("report"), month_of("n_eventTime").alias("period")))).alias("p")
    ).select("p.*")
    return periods.where(F.col("period").isNotNull()).distinct()


def catalog_upsert_diff(resource_catalog: DataFrame, resource_requests: DataFrame) -> DataFrame:
    """Ids a batch of resource requests creates, or replaces with different content."""
    fields = ["name", "categoryId", "providerId", "promotion"]
    winners = winning_documents(classify_requests(resource_requests, RESOURCE_REQUEST), RESOURCE_REQUEST, RESOURCE_COLUMNS)
    before = resource_catalog.select(F.col("id").alias("_bid"), *[F.col(f).alias(f"b_{f}") for f in fields],
                                     F.lit(True).alias("_exists"))
    pair = winners.join(before, F.col("id") == F.col("_bid"), "left")
    created = F.col("_exists").isNull()
    diff_list = F.array_compact(F.array(*[
        F.when(~F.col(f).eqNullSafe(F.col(f"b_{f}")), F.lit(f)) for f in fields]))
    out = pair.select(
        "id",
        F.when(created, F.lit("created")).otherwise(F.lit("replaced")).alias("change"),
        F.when(created, F.array(*[F.lit(f) for f in fields])).otherwise(diff_list).alias("changed_fields"))
    return out.where((F.col("change") == "created") | (F.size("changed_fields") > 0))


def request_resend_summary(event_requests: DataFrame) -> DataFrame:
    """Per arrival day: requests, rejected, first seen, resent unchanged and corrected.

    For accepted requests, with "earlier" meaning the same eventId and a
    smaller (received_at, request_id):

    - a request is first seen when it is the first of its eventId;
    - it is resent unchanged when an earlier one had the same body, i.e. it is
      not the first of its (eventId, body);
    - otherwise, having an earlier request, it is a correction.

    So per day: resent = accepted - firsts of (eventId, body), corrected =
    firsts of (eventId, body) - firsts of eventId. Everything comes from one
    aggregation of the requests by (eventId, body hash, arrival day) and
    smaller aggregations of its result; there is no join back to the
    requests and no window, so a much-resent event is combined map-side.
    The request table is read twice (the day totals and the first-request
    aggregates prune the shared aggregation differently); both reads are
    narrow scans of the request table, not of the event log.
    """
    order = F.struct("received_at", "request_id")
    day_of_arrival = F.date_from_unix_date(
        F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")).cast("string")
    accepted = F.col("reason").isNull()
    classified = classify_requests(event_requests, EVENT_REQUEST).select(
        accepted.alias("accepted"), F.when(accepted, F.col("eventId")).alias("eventId"),
        F.when(accepted, F.sha2("body", 256)).alias("body_hash"),
        day_of_arrival.alias("day"), order.alias("ord"))
    cells = classified.groupBy("accepted", "eventId", "body_hash", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("ord").alias("first"))
    per_day = cells.groupBy("day").agg(
        F.sum("n").alias("requests"),
        F.coalesce(F.sum(F.when(~F.col("accepted"), F.col("n"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("n"))), F.lit(0)).alias("_accepted"))
    # Rejected requests fall in the (NULL, NULL) group, whose first stays NULL.
    first_body = cells.groupBy("eventId", "body_hash").agg(
        F.min(F.when(F.col("accepted"), F.col("first"))).alias("first"))
    first_event = first_body.groupBy("eventId").agg(F.min("first").alias("first"))

    def firsts_per_day(firsts: DataFrame, alias: str) -> DataFrame:
        return firsts.where(F.col("first").isNotNull()).select(F.date_from_unix_date(
            F.floor(F.unix_micros("first.received_at") / 86_400_000_000).cast("int")).cast("string").alias("day")) \
            .groupBy("day").agg(F.count(F.lit(1)).alias(alias))

    joined = (per_day.join(firsts_per_day(first_body, "_first_body"), "day", "left")
                     .join(firsts_per_day(first_event, "first_seen"), "day", "left")
                     .fillna(0, subset=["_first_body", "first_seen"]))
    return joined.select(
        "day", F.col("requests").cast("bigint"), F.col("rejected").cast("bigint"),
        F.col("first_seen").cast("bigint"),
        (F.col("_accepted") - F.col("_first_body")).cast("bigint").alias("resent_same"),
        (F.col("_first_body") - F.col("first_seen")).cast("bigint").alias("corrected"))


# Reference SQL. A body is accepted when it is one JSON object with every required key
# (explicit nulls count) and a valid record key.
def _classify_sql(table: str, required: list[str], key_check: str) -> str:
    keys = ", ".join(f"'{k}'" for k in required)
    return f"""
SELECT request_id, received_at, body, j,
       CASE WHEN j IS NULL THEN 'malformed'
            WHEN len(missing) > 0 THEN 'missing_keys'
            WHEN NOT ({key_check}) THEN 'null_key' END AS reason,
       CASE WHEN j IS NOT NULL AND len(missing) > 0 THEN missing ELSE []::VARCHAR[] END AS missing_keys
FROM (SELECT *, CASE WHEN j IS NULL THEN []::VARCHAR[]
                     ELSE list_filter([{keys}], lambda k: NOT list_contains(json_keys(j), k)) END AS missing
      FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
            FROM {table}))
"""


def _text(k: str) -> str:
    return f"json_extract_string(j, '$.{k}') AS {k}"


def _string_only(k: str) -> str:
    return f"CASE WHEN json_type(j, '$.{k}') = 'VARCHAR' THEN json_extract_string(j, '$.{k}') END AS {k}"


def _int_only(k: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{k}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(j, '$.{k}') AS INTEGER) END AS {k}")


def _number_only(k: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(j, '$.{k}') AS DOUBLE) END AS {k}")


def _boolean_only(k: str) -> str:
    return f"CASE WHEN json_type(j, '$.{k}') = 'BOOLEAN' THEN CAST(json_extract(j, '$.{k}') AS BOOLEAN) END AS {k}"


EVENT_CLASSIFY_SQL = _classify_sql("event_requests", EVENT_FIELDS, "json_extract_string(j, '$.eventId') IS NOT NULL")
RESOURCE_CLASSIFY_SQL = _classify_sql("resource_requests", ["id", "name", "categoryId", "providerId", "promotion"],
                                      "coalesce(json_type(j, '$.id') = 'VARCHAR', false)")
USER_CLASSIFY_SQL = _classify_sql("user_requests", ["email", "name", "age"],
                                  "coalesce(json_type(j, '$.email') = 'VARCHAR', false)")

_EVENT_VALUES = ", ".join([_text(k) for k in EVENT_FIELDS[:6]] + [_int_only("duration"), _number_only("itemPrice")])

INGEST_EVENTS_SQL = f"""
SELECT {", ".join(EVENT_FIELDS)}, request_id, received_at FROM (
  SELECT {_EVENT_VALUES}, request_id, received_at FROM ({EVENT_CLASSIFY_SQL}) WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY eventId ORDER BY received_at DESC, request_id DESC) = 1
"""

EVENT_REQUEST_REJECTS_SQL = f"""
SELECT request_id, received_at, body, reason, missing_keys FROM ({EVENT_CLASSIFY_SQL}) WHERE reason IS NOT NULL
"""

EVENT_ACKNOWLEDGEMENTS_SQL = f"""
SELECT request_id, json_extract_string(j, '$.eventId') AS external_id
FROM ({EVENT_CLASSIFY_SQL}) WHERE reason IS NULL
"""

RESOURCE_VERSIONS_SQL = f"""
SELECT {_string_only('id')}, {_string_only('name')}, {_string_only('categoryId')}, {_string_only('providerId')},
       {_boolean_only('promotion')}, received_at AS update_time, request_id
FROM ({RESOURCE_CLASSIFY_SQL}) WHERE reason IS NULL
"""

_RESOURCE_WINNERS_SQL = f"""
SELECT {_string_only('id')}, {_string_only('name')}, {_string_only('categoryId')}, {_string_only('providerId')},
       {_boolean_only('promotion')}, received_at AS update_time
FROM ({RESOURCE_CLASSIFY_SQL}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY json_extract_string(j, '$.id') ORDER BY received_at DESC, request_id DESC) = 1
"""

UPSERT_RESOURCES_SQL = f"""
WITH w AS ({_RESOURCE_WINNERS_SQL})
SELECT id, name, categoryId, providerId, promotion, update_time FROM resource_catalog
WHERE id NOT IN (SELECT id FROM w)
UNION ALL SELECT * FROM w
"""

RESOURCE_REQUEST_REJECTS_SQL = f"""
SELECT request_id, received_at, body, reason, missing_keys FROM ({RESOURCE_CLASSIFY_SQL}) WHERE reason IS NOT NULL
"""

_USER_WINNERS_SQL = f"""
SELECT {_string_only('email')}, {_string_only('name')}, {_int_only('age')}, received_at AS update_time
FROM ({USER_CLASSIFY_SQL}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY json_extract_string(j, '$.email') ORDER BY received_at DESC, request_id DESC) = 1
"""

UPSERT_USERS_SQL = f"""
WITH w AS ({_USER_WINNERS_SQL})
SELECT email, name, age, update_time FROM user_registry WHERE email NOT IN (SELECT email FROM w)
UNION ALL SELECT * FROM w
"""

RESOURCE_ACKNOWLEDGEMENTS_SQL = f"""
SELECT request_id, json_extract_string(j, '$.id') AS external_id FROM ({RESOURCE_CLASSIFY_SQL}) WHERE reason IS NULL
"""

USER_ACKNOWLEDGEMENTS_SQL = f"""
SELECT request_id, json_extract_string(j, '$.email') AS external_id FROM ({USER_CLASSIFY_SQL}) WHERE reason IS NULL
"""

USER_REQUEST_REJECTS_SQL = f"""
SELECT request_id, received_at, body, reason, missing_keys FROM ({USER_CLASSIFY_SQL}) WHERE reason IS NOT NULL
"""

_NEW_VERSIONS_SQL = f"""
SELECT eventId, eventTime, processTime, resourceId, userId, NULL::VARCHAR AS useId, countryCode, duration,
       itemPrice, epoch_us(received_at) AS generation, 1 AS src
FROM ({INGEST_EVENTS_SQL})
"""

MERGE_EVENTS_INTO_LOG_SQL = f"""
SELECT eventId, eventTime, processTime, resourceId, userId, useId, countryCode, duration, itemPrice, generation
FROM (SELECT *, 0 AS src FROM usage_events UNION ALL {_NEW_VERSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY eventId ORDER BY generation DESC, src DESC) = 1
"""

PERIODS_TO_REFRESH_SQL = f"""
WITH before AS (SELECT eventId, eventTime, processTime, resourceId, coalesce(userId, useId) AS userId,
                       countryCode, duration, itemPrice FROM usage_events
                QUALIFY row_number() OVER (PARTITION BY eventId ORDER BY generation DESC) = 1),
after AS (SELECT eventId, eventTime, processTime, resourceId, coalesce(userId, useId) AS userId,
                 countryCode, duration, itemPrice FROM ({MERGE_EVENTS_INTO_LOG_SQL})),
changed AS (SELECT a.eventTime AS a_et, a.processTime AS a_pt, b.eventTime AS b_et, b.processTime AS b_pt
            FROM after a LEFT JOIN before b ON a.eventId = b.eventId
            WHERE b.eventId IS NULL OR a.eventTime IS DISTINCT FROM b.eventTime
               OR a.processTime IS DISTINCT FROM b.processTime OR a.resourceId IS DISTINCT FROM b.resourceId
               OR a.userId IS DISTINCT FROM b.userId OR a.countryCode IS DISTINCT FROM b.countryCode
               OR a.duration IS DISTINCT FROM b.duration OR a.itemPrice IS DISTINCT FROM b.itemPrice)
SELECT DISTINCT report, period FROM (
  SELECT 'daily' AS report, substr(a_pt, 1, 10) AS period FROM changed
  UNION ALL SELECT 'daily', substr(b_pt, 1, 10) FROM changed
  UNION ALL SELECT 'monthly', substr(a_et, 1, 7) FROM changed
  UNION ALL SELECT 'monthly', substr(b_et, 1, 7) FROM changed) WHERE period IS NOT NULL
"""

CATALOG_UPSERT_DIFF_SQL = f"""
WITH w AS ({_RESOURCE_WINNERS_SQL})
SELECT id, change, changed_fields FROM (
  SELECT w.id, CASE WHEN c.id IS NULL THEN 'created' ELSE 'replaced' END AS change,
         CASE WHEN c.id IS NULL THEN ['name', 'categoryId', 'providerId', 'promotion']
              ELSE list_filter([CASE WHEN w.name IS DISTINCT FROM c.name THEN 'name' END,
                                CASE WHEN w.categoryId IS DISTINCT FROM c.categoryId THEN 'categoryId' END,
                                CASE WHEN w.providerId IS DISTINCT FROM c.providerId THEN 'providerId' END,
                                CASE WHEN w.promotion IS DISTINCT FROM c.promotion THEN 'promotion' END],
                               lambda x: x IS NOT NULL) END AS changed_fields
  FROM w LEFT JOIN resource_catalog c ON c.id = w.id)
WHERE change = 'created' OR len(changed_fields) > 0
"""

REQUEST_RESEND_SUMMARY_SQL = f"""
WITH c AS (SELECT request_id, received_at, body, reason, json_extract_string(j, '$.eventId') AS eventId
           FROM ({EVENT_CLASSIFY_SQL})),
a AS (SELECT *,
        row_number() OVER (PARTITION BY eventId ORDER BY received_at, request_id) AS k_any,
        row_number() OVER (PARTITION BY eventId, body ORDER BY received_at, request_id) AS k_same
      FROM c WHERE reason IS NULL),
k AS (SELECT received_at, false AS rej, k_any = 1 AS first, k_any > 1 AND k_same > 1 AS resent,
             k_any > 1 AND k_same = 1 AS corrected FROM a
      UNION ALL SELECT received_at, true, false, false, false FROM c WHERE reason IS NOT NULL)
SELECT strftime(timezone('UTC', received_at), '%Y-%m-%d') AS day, count(*) AS requests,
       count(*) FILTER (WHERE rej) AS rejected, count(*) FILTER (WHERE first) AS first_seen,
       count(*) FILTER (WHERE resent) AS resent_same, count(*) FILTER (WHERE corrected) AS corrected
FROM k GROUP BY 1
"""
