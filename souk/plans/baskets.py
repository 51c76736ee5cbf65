"""Resources that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.periods import day_of
from souk.operators.dealing import tasks_for
from souk.operators.versions import current_events
from souk.plans.sqlparts import with_current

OTHERS = 10
BLOCK = 1000  # resources of a basket that one task pairs with as many others
PAIRS = 2_000_000  # pairs that one task makes, and that one task counts


def basket_pairs(items: DataFrame, block: int = BLOCK, per_task: int = PAIRS) -> DataFrame:
    """(resourceId, otherResourceId, baskets) for every pair in ``items`` (userId, date, resourceId; no repeats), the
    smaller id first.

    A basket of more than ``block`` resources is dealt into blocks, and each two of its blocks are paired by a task of their own.
    Pairs grow with the square of a basket, so the number of tasks follows the pairs, not the size of ``items``.
    """
    sizes = items.groupBy("userId", "date").agg(F.count(F.lit(1)).alias("n"))
    pairs = sizes.agg(F.sum(F.col("n").cast("double") * (F.col("n") - 1) / 2)).first()[0] or 0
    tasks = tasks_for(items.sparkSession, pairs, per_task)
    large = sizes.select("userId", "date", F.ceil(F.col("n") / block).cast("int").alias("blocks")).where(F.col("blocks") > 1)
    dealt = items.join(large, ["userId", "date"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own, every = F.pmod(F.xxhash64("resourceId"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    basket = ["userId", "date", "row", "column"]
    left = dealt.withColumn("row", own).select("userId", "date", "row", "resourceId", every.alias("column"))
    right = dealt.withColumn("column", own).select("userId", "date", every.alias("row"), "column", F.col("resourceId").alias("otherResourceId"))
    return (left.repartition(tasks, *basket).join(right.repartition(tasks, *basket), basket)
                .where(F.col("resourceId") < F.col("otherResourceId")).select("resourceId", "otherResourceId")
                .repartition(tasks, "resourceId", "otherResourceId")
                .groupBy("resourceId", "otherResourceId").agg(F.count(F.lit(1)).alias("baskets")))


def bought_together(usage_events: DataFrame, others: int = OTHERS, block: int = BLOCK) -> DataFrame:
    """For each resource, the ``others`` that most baskets hold with it; a basket is what one user bought on one day.

    Equal numbers of baskets are ordered by the other's id. Buying a resource twice counts once. Events without a
    user, day or resource are left out.
    """
    events = current_events(usage_events, ["userId", "resourceId", "processTime"])
    items = events.select("userId", day_of().alias("date"), "resourceId").dropna().distinct().checkpoint()  # read for sizes, pairs and counts
    counted = items.groupBy("resourceId").agg(F.count(F.lit(1)).alias("n"))
    pairs = basket_pairs(items, block)
    both = F.array(F.struct("resourceId", "otherResourceId"), F.struct(F.col("otherResourceId").alias("resourceId"), F.col("resourceId").alias("otherResourceId")))
    place = F.row_number().over(Window.partitionBy("resourceId").orderBy(F.desc("baskets"), "otherResourceId"))
    top = pairs.select("baskets", F.inline(both)).withColumn("position", place).where(F.col("position") <= others)
    return (top.join(counted.withColumnRenamed("n", "resource_baskets"), "resourceId")
               .join(counted.select(F.col("resourceId").alias("otherResourceId"), F.col("n").alias("other_baskets")), "otherResourceId")
               .select("resourceId", "position", "otherResourceId", "baskets", "resource_baskets", "other_baskets"))


BOUGHT_TOGETHER_SQL = with_current("""
, items AS (SELECT DISTINCT userId, substr(processTime, 1, 10) AS date, resourceId FROM cur
            WHERE userId IS NOT NULL AND processTime IS NOT NULL AND resourceId IS NOT NULL),
n AS (SELECT resourceId, count(*) AS n FROM items GROUP BY 1),
pairs AS (SELECT a.resourceId, b.resourceId AS otherResourceId, count(*) AS baskets
          FROM items a JOIN items b ON a.userId = b.userId AND a.date = b.date AND a.resourceId <> b.resourceId GROUP BY 1, 2)
SELECT p.resourceId, row_number() OVER (PARTITION BY p.resourceId ORDER BY baskets DESC, otherResourceId) AS position,
       otherResourceId, baskets, a.n AS resource_baskets, b.n AS other_baskets
FROM pairs p JOIN n a ON a.resourceId = p.resourceId JOIN n b ON b.resourceId = p.otherResourceId
QUALIFY position <= 10
""")
