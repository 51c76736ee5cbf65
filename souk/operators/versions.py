"""Latest version per key, and the current view of the event log.

A key can be written many times; readers need its latest version. The
operator is an aggregation (``max_by`` over the ordering), not a ranking
window: the aggregate combines rows map-side before the shuffle, so a key
with a huge number of copies costs one row per map task instead of landing
whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.ids import user_of
from souk.sources.tables import EVENT_FIELDS

_LATEST = "_latest"


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared as a tuple).

    ``columns`` are the value columns returned next to the keys (default: all
    other columns). Rows that tie on the ordering must be copies of each other
    for the result to be deterministic.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    ordering = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    return (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*cols), ordering).alias(_LATEST))
              .select(*keys, f"{_LATEST}.*"))


class CompactedEvents:
    """Current events already compacted into a snapshot: one row per eventId, stored
    partitioned by local ``month`` and processing ``date`` (see ``compact_event_log``).

    Reports accept it wherever they accept the raw versioned log. They then
    skip the per-eventId shuffle, and a report for one day or month reads only
    that period's partitions.
    """

    PERIOD_COLUMNS = ("month", "date")

    def __init__(self, snapshot: DataFrame):
        self.df = snapshot

    def for_day(self, day: str) -> "CompactedEvents":
        return CompactedEvents(self.df.where(F.col("date") == F.lit(day)))

    def for_month(self, month: str) -> "CompactedEvents":
        return CompactedEvents(self.df.where(F.col("month") == F.lit(month)))


def current_events(usage_events, fields: Sequence[str] | None = None) -> DataFrame:
    """The current version of every stored event: per ``eventId`` the greatest ``generation``.

    ``userId`` is the stored ``userId``, else the misspelt ``useId``. Pass
    ``fields`` to keep only the columns a report needs; the scan then reads
    only those columns. ``usage_events`` is the raw versioned log, or a
    ``CompactedEvents`` snapshot, whose rows are already current.
    """
    wanted = list(fields) if fields is not None else EVENT_FIELDS[1:] + ["generation"]
    wanted = [c for c in wanted if c != "eventId"]
    if isinstance(usage_events, CompactedEvents):
        return usage_events.df.select("eventId", *wanted)
    projected = [user_of().alias("userId") if c == "userId" else F.col(c) for c in wanted]
    if "generation" not in wanted:
        projected.append(F.col("generation"))
    events = usage_events.select("eventId", *projected)
    result = latest_per_key(events, "eventId", "generation", columns=wanted)
    return result


def count_stored(usage_events) -> int:
    """Rows of the versioned log or snapshot, at least as many as there are current events. Parquet files keep their numbers of rows."""
    return (usage_events.df if isinstance(usage_events, CompactedEvents) else usage_events).count()


def with_versions_in_period(usage_events: DataFrame, time_column: str, period: str) -> DataFrame:
    """All versions of the events that have at least one version whose ``time_column``
    text starts with ``period``.

    An event can only be current in a period if one of its versions lies in
    it, so a one-period report needs only these events. The candidate ids come
    from a prefix filter that reaches the Parquet scan; the semi-join on
    eventId lets Spark filter the log with a runtime bloom filter of those ids
    before it is shuffled.
    """
    candidates = usage_events.where(F.col(time_column).startswith(period)).select("eventId")
    return usage_events.join(candidates, "eventId", "left_semi")
