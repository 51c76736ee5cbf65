"""Tables that an operator writes half-way, and joins and numbering that stand hot keys.

An operator that needs a result more than once writes it as Parquet below the shared
checkpoint folder (``spark.checkpoint.dir``) and reads it again. That cuts the lineage,
and the loss of an executor costs only the tasks that it was running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from souk.session import new_run_folder

SALTS = 16


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared store and read from there."""
    path = f"{new_run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def first_rows(df: DataFrame, order: list[str | Column], count: int) -> list[Row]:
    """The first ``count`` rows of ``df`` in this order, on the driver.

    Each task gives its first rows to one that writes the first of all, and the driver reads just those. Collecting
    a sorted and limited table at once would send it ``count`` rows from every task.
    """
    return stored(df.orderBy(*order).limit(count), "first_rows").orderBy(*order).collect()


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def grown(df: DataFrame) -> DataFrame:
    """``df`` for a join in which it has rows in proportion to the input: both sides are shuffled.

    Spark guesses a table's size from its compressed files and does not count repeated rows, so it would
    send tables of many million rows through the driver to every executor.
    """
    return df.hint("merge")


def salted_join(many: DataFrame, few: DataFrame, keys: list[str], spread: Column, how: str = "left") -> DataFrame:
    """Join ``many`` to ``few``, which has each key once, when one key may hold a third of ``many``.

    Every key's row of ``few`` is repeated once for each salt, and ``spread`` (any
    expression that differs between rows of ``many``) deals the rows of a key over the salts.
    """
    salt = free_name(many, "salt")
    left = many.withColumn(salt, F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    right = few.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return left.join(grown(right), [*keys, salt], how).drop(salt)


def numbered(df: DataFrame, group: str, order: list[Column], name: str, buckets: int = 1024) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, without a gap.

    ``group`` must have few values, as shards have. The rows of a group are first dealt
    into hashed buckets; a running sum of the buckets' counts gives each its first number,
    so that no task ever orders a whole group. ``order`` must tell all rows apart.
    """
    bucket, first = free_name(df, "bucket"), free_name(df, "first")
    dealt = df.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    counts = dealt.groupBy(group, bucket).agg(F.count(F.lit(1)).alias(first))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn(first, F.coalesce(F.sum(first).over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order))
    return (dealt.join(starts, [group, bucket])
                 .withColumn(name, (F.col(first) + within - 1).cast("long")).drop(bucket, first))
