"""Approximate aggregates for reports that run over the whole log often."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: 2^14 registers give a relative
# standard error near 0.8%, so 5% is about six standard errors. Small groups
# stay in the sketch's coupon-list mode, which is exact in practice.
DISTINCT_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_distinct(col: str, lg_k: int = DISTINCT_LG_K) -> Column:
    """HLL sketch estimate of the distinct non-null values, as a bigint.

    Sketches are merged map-side before the shuffle, so a group holding a
    large share of the rows costs one sketch per map task.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("bigint")


def approx_quantiles(col: str, percentages: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Greenwald-Khanna quantile sketch per group; returns one value per percentage."""
    return F.percentile_approx(col, percentages, accuracy)
