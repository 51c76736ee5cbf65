"""The versions of catalog documents over time, and what was sold under each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.periods import instant_of
from souk.operators.validation import RESOURCE_REQUEST, classify_requests
from souk.operators.versions import current_events, latest_per_key
from souk.plans.ingest import RESOURCE_VERSIONS_SQL
from souk.plans.sqlparts import with_current

FIELDS = ["name", "categoryId", "providerId", "promotion"]
SALTS = 16


def catalog_versions(resource_catalog: DataFrame, resource_requests: DataFrame) -> DataFrame:
    """Each document's versions with ``valid_from`` and ``valid_to`` (null for the last).

    A version starts with the stored document's update time or the arrival of an accepted request. Of versions with
    the same start the request with the greatest id stays.
    """
    stored = resource_catalog.select("id", F.col("update_time").alias("valid_from"), *FIELDS, F.lit(None).cast("long").alias("request_id"))
    classified = classify_requests(resource_requests, RESOURCE_REQUEST)
    asked = classified.where(F.col("reason").isNull()).select("id", F.col("received_at").alias("valid_from"), *FIELDS, "request_id")
    versions = latest_per_key(stored.unionByName(asked).withColumn("asked", F.col("request_id").isNotNull()), ["id", "valid_from"],
                              ["asked", "request_id"], columns=FIELDS)
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return versions.select("id", "valid_from", following.alias("valid_to"), *FIELDS)


def sales_per_catalog_version(usage_events: DataFrame, resource_catalog: DataFrame, resource_requests: DataFrame) -> DataFrame:
    """Events and revenue of every catalog version, by the version in force when an event was processed.

    Versions of an id never overlap, so an event meets one at most. A resource that sells most of all is dealt over
    several tasks, each with all of its few versions.
    """
    versions = catalog_versions(resource_catalog, resource_requests).checkpoint()  # joined twice; the requests are read once
    events = current_events(usage_events, ["resourceId", "processTime", "itemPrice"]).select(
        F.col("resourceId").alias("id"), instant_of("processTime").alias("at"), "itemPrice", F.pmod(F.xxhash64("eventId"), F.lit(SALTS)).alias("salt"))
    spread = versions.select("id", "valid_from", "valid_to", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    met = events.join(spread, ["id", "salt"]).where((F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
    sales = met.groupBy("id", "valid_from").agg(F.count(F.lit(1)).alias("events"), F.sum("itemPrice").alias("revenue"))
    return versions.join(sales, ["id", "valid_from"], "left").select(
        "id", "valid_from", "valid_to", *FIELDS, F.coalesce("events", F.lit(0)).cast("bigint").alias("events"), "revenue")


SALES_PER_CATALOG_VERSION_SQL = with_current(f"""
, versions AS (SELECT id, update_time AS valid_from, name, categoryId, providerId, promotion FROM (
    SELECT id, name, categoryId, providerId, promotion, update_time, -1 AS request_id FROM resource_catalog
    UNION ALL {RESOURCE_VERSIONS_SQL})
  QUALIFY row_number() OVER (PARTITION BY id, update_time ORDER BY request_id DESC) = 1),
valid AS (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to FROM versions),
timed AS (SELECT *, CASE WHEN regexp_full_match(processTime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?([+-][0-9]{{2}}:[0-9]{{2}}|Z)')
                         THEN TRY_CAST(processTime AS TIMESTAMPTZ) END AS t FROM cur)
SELECT id, valid_from, valid_to, any_value(name) AS name, any_value(v.categoryId) AS categoryId, any_value(providerId) AS providerId,
       any_value(promotion) AS promotion, count(t) AS events, sum(itemPrice) AS revenue
FROM valid v LEFT JOIN timed e ON e.resourceId = v.id AND e.t >= v.valid_from AND (v.valid_to IS NULL OR e.t < v.valid_to)
GROUP BY id, valid_from, valid_to
""")
