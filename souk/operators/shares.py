"""Share of a total, at three levels at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.measures import percent_of


def share_of_total(df: DataFrame, period: str, item: str, dimension: str, measure: str,
                   relative_col: str) -> DataFrame:
    """Each item's share of the period's total, overall and within a dimension value.

    One row per observed ``(period, item, dimension)``; NULL items and NULL
    dimension values are groups of their own. With ``S`` the sum of
    ``measure`` (nulls ignored):

    - ``usagePercentTotal`` = S(period, item) / S(period) * 100
    - ``relative_col`` = S(period, dimension, item) / S(period, dimension) * 100
    - ``totalDurationInSec`` = S(period, item), repeated on each dimension row.

    The detail is aggregated first. The per-item total is a window over
    ``(period, item)``, which holds only that item's dimension values; the
    per-dimension and per-period totals are small aggregates joined back
    (null-safe), so no task ever holds a whole period.
    """
    cell = df.groupBy(period, item, dimension).agg(F.sum(measure).alias("_cell"))
    by_item = cell.withColumn("_item", F.sum("_cell").over(Window.partitionBy(period, item)))
    by_dim = (cell.groupBy(period, dimension).agg(F.sum("_cell").alias("_dim"))
                  .withColumnRenamed(period, "_p_dim").withColumnRenamed(dimension, "_d_dim"))
    by_period = (cell.groupBy(period).agg(F.sum("_cell").alias("_all"))
                     .withColumnRenamed(period, "_p_all"))
    joined = (by_item
              .join(by_dim, (F.col(period) == F.col("_p_dim")) & F.col(dimension).eqNullSafe(F.col("_d_dim")))
              .join(by_period, F.col(period) == F.col("_p_all")))
    return joined.select(
        F.col(period), F.col(item), F.col(dimension),
        percent_of("_item", "_all").alias("usagePercentTotal"),
        percent_of("_cell", "_dim").alias(relative_col),
        F.col("_item").cast("bigint").alias("totalDurationInSec"),
    )
