"""Top-n per group with ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_by: Sequence[str], measure: str, n: int,
                    rank_col: str = "position") -> DataFrame:
    """Keep rows whose dense rank of ``measure`` (highest first) within ``group_by`` is at most ``n``.

    Equal measures share a rank, so a group can keep more than ``n`` rows. NULL group keys form their own group.
    Only the different measures of a group are ranked, and their ranks joined back, so that rows with equal measures
    never have to meet in one task, however many there are. The rank filter next to the window lets Spark plan a
    per-partition group limit ahead of the shuffle.
    """
    window = Window.partitionBy(*group_by).orderBy(F.col(measure).desc())
    ranked = (df.groupBy(*group_by, measure).agg(F.lit(1).alias("_one"))
                .withColumn(rank_col, F.dense_rank().over(window)).where(F.col(rank_col) <= n))
    same = F.lit(True)
    for column in (*group_by, measure):
        same = same & F.col(column).eqNullSafe(F.col(f"_{column}"))
    names = {column: f"_{column}" for column in (*group_by, measure)}
    return df.join(ranked.withColumnsRenamed(names).drop("_one"), same).drop(*names.values())
