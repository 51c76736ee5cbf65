"""Connected components of a link table, by alternating large and small stars.

Every step keeps the components as they are and rewires links towards each component's
smallest node, until all links point straight at it. Steps are joins and minimum
aggregations; nothing is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.stores import salted_join, stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of each node at the least node among them and itself."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if large:
        both = both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    met = salted_join(both, least, ["node"], F.col("near"), "inner")
    if large:
        out = met.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        out = (met.select(F.col("near").alias("a"), F.col("least").alias("b"))
                  .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))))
    return out.where("a > b").distinct()


def _settled(links: DataFrame) -> bool:
    """True if every node has one link at most and no link leads on to another."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("leaves")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("leaves")))).alias("x")).select("x.*")
    return (ends.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.min("leaves").alias("least"))
                .where("leaves > 1 OR (leaves = 1 AND least = 0)").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long): the component is its least node.

    Links of a node to itself and repeated links change nothing; an empty table gives an empty one.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a > b").distinct(), "links")
    while not _settled(now):
        now = stored(_star(_star(now, True), False), "links")
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
               .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
