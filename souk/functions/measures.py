"""Shares and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(part, whole) -> Column:
    """``part / whole * 100`` as a double; NULL for a zero or NULL whole or a NULL part.

    ``try_divide`` keeps a zero denominator from failing the job under ANSI mode.
    """
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double"), w.cast("double")) * F.lit(100.0)
