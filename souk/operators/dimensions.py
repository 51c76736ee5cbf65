"""Resource and category dimensions, and attaching them to facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.ids import normalize_category_id


def latest_feed_entries(category_feed: DataFrame) -> DataFrame:
    """Entries of the most recent fetch of the category feed, as rows."""
    latest = category_feed.agg(F.max_by("content", "fetched_at").alias("content"))
    return latest.select(F.inline("content"))


def category_lookup(category_feed: DataFrame) -> DataFrame:
    """(categoryId, categoryName) for each entry of the latest fetch with an id.

    Ids are normalised to the resources' three-digit form. Repeated entries
    stay repeated.
    """
    return (latest_feed_entries(category_feed)
            .where(F.col("id").isNotNull())
            .select(normalize_category_id("id").alias("categoryId"), F.col("name").alias("categoryName")))


def category_names(category_feed: DataFrame) -> DataFrame:
    """One name per normalised category id: the first one listed when the feed repeats an id."""
    latest = category_feed.agg(F.max_by("content", "fetched_at").alias("content"))
    entries = latest.select(F.posexplode("content").alias("pos", "entry")).where(F.col("entry.id").isNotNull())
    return entries.groupBy(normalize_category_id("entry.id").alias("categoryId")).agg(
        F.min_by("entry.name", "pos").alias("categoryName"))


def resource_lookup(resource_catalog: DataFrame) -> DataFrame:
    """(resourceId, resourceName, categoryId) of every catalog resource, as stored."""
    return resource_catalog.select(F.col("id").alias("resourceId"), F.col("name").alias("resourceName"),
                                   F.col("categoryId"))


def attach_resources(facts: DataFrame, resource_catalog: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join catalog ``columns`` onto facts by ``resourceId`` (NULL when unknown).

    The planner chooses broadcast or shuffle from the catalog's measured size.
    """
    catalog = resource_catalog.select(F.col("id").alias("_rid"), *columns)
    joined = facts.join(catalog, facts["resourceId"] == catalog["_rid"], "left")
    return joined.drop("_rid")


def attach_category_names(facts: DataFrame, category_feed: DataFrame) -> DataFrame:
    """Left-join the latest feed's category name by ``categoryId`` (NULL when unknown)."""
    names = category_names(category_feed).withColumnRenamed("categoryId", "_cid")
    joined = facts.join(names, facts["categoryId"] == names["_cid"], "left")
    return joined.drop("_cid")
