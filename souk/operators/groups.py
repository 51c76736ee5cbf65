"""Groups of records that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import new_run_folder


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written to a new table and read from there. Unlike a checkpoint's, its size is known to the planner,
    which would otherwise multiply its estimates round by round."""
    path = new_run_folder(df.sparkSession, "linked_groups")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame) -> DataFrame:
    """(member, leader) for every member of ``links`` (a, b): the leader is the least member of its group.

    Each member takes the least leader among its neighbours, then that leader's own leader, which halves long chains,
    until nothing changes. Every round's result is stored, so a lost executor costs the running round at most.
    """
    both = _kept(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .unionByName(links.select("a", F.col("a").alias("b"))).unionByName(links.select(F.col("b").alias("a"), "b"))
                 .distinct())
    leaders = _kept(both.groupBy(F.col("a").alias("member")).agg(F.min("b").alias("leader")))
    while True:
        near = (both.join(leaders, both["b"] == leaders["member"]).groupBy("a")
                    .agg(F.min("leader").alias("least"), F.max(F.when(F.col("a") == F.col("b"), F.col("leader"))).alias("before")))
        above = leaders.select(F.col("member").alias("least"), F.col("leader").alias("next"))
        after = _kept(near.join(above, "least").select(F.col("a").alias("member"), F.least("least", "next").alias("leader"), "before"))
        leaders = after.select("member", "leader")
        if after.where("leader <> before").isEmpty():
            return leaders
