"""Identifier clean-up used by the joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category ids in the feed have two digits ('CAT.06') and on resources three
# ('CAT.006'); the report inserts a '0' after every dot followed by a digit.
CATEGORY_DOT_DIGIT = r"\.(?=\d)"


def normalize_category_id(col="id") -> Column:
    """'CAT.06' -> 'CAT.006'. Not idempotent: 'CAT.006' -> 'CAT.0006'. Apply once, to feed ids."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, CATEGORY_DOT_DIGIT, ".0")


def user_of(user_id="userId", misspelt="useId") -> Column:
    """The event's user: ``userId``, else the ``useId`` key some writers used."""
    return F.coalesce(F.col(user_id), F.col(misspelt))
