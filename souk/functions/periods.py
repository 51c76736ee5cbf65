"""Report periods and time parts, taken from the time texts as written.

The daily reports use the processing day and the monthly reports the
client's local month. Both are cut from the text without parsing: parsing
would move ``2024-01-31T23:30:00-07:00`` into February.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Final UTC offset of an ISO-8601 time: '+HH:MM' or '-HH:MM' at the very end.
OFFSET_PATTERN = r"([+-][0-9]{2}:[0-9]{2})\z"
# Shapes of an event time text, tested in this order.
_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
SHAPE_PATTERNS = [
    ("offset", _CLOCK + r"[+-][0-9]{2}:[0-9]{2}\z"),
    ("zulu", _CLOCK + r"Z\z"),
    ("fraction", _CLOCK + r"\.[0-9]+([+-][0-9]{2}:[0-9]{2}|Z)\z"),
    ("no_offset", _CLOCK + r"\z"),
]
# Times that can be read as instants: a clock time with optional fraction and an offset or Z.
INSTANT_PATTERN = _CLOCK + r"(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)\z"
LOCAL_HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of(process_time="processTime") -> Column:
    """Processing day: the first 10 characters of ``processTime``."""
    return F.substring(_c(process_time), 1, 10)


def month_of(event_time="eventTime") -> Column:
    """Local month: the first 7 characters of ``eventTime``."""
    return F.substring(_c(event_time), 1, 7)


def utc_offset_of(event_time="eventTime") -> Column:
    """The offset that ends the time text; a final 'Z' is '+00:00'; else NULL."""
    c = _c(event_time)
    offset = F.regexp_extract(c, OFFSET_PATTERN, 1)
    return F.when(c.endswith("Z"), F.lit("+00:00")).when(offset != "", offset)


def local_hour_of(event_time="eventTime") -> Column:
    """Local hour as written (characters 12-13) when the text starts with a date and hour."""
    c = _c(event_time)
    return F.when(c.rlike(LOCAL_HOUR_PATTERN), F.substring(c, 12, 2).cast("int"))


def event_time_shape(event_time="eventTime") -> Column:
    """Classify a time text as null, offset, zulu, fraction, no_offset or other."""
    c = _c(event_time)
    expr = F.when(c.isNull(), F.lit("null"))
    for name, pattern in SHAPE_PATTERNS:
        expr = expr.when(c.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))


def instant_of(time_text) -> Column:
    """The instant of an ISO-8601 time with an offset or Z; NULL for any other text."""
    c = _c(time_text)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(-F.floor(-micros / 1_000_000)).cast("bigint")


def valid_date(day_text) -> Column:
    """The date of a 'yyyy-MM-dd' text, NULL when it is no calendar date."""
    c = _c(day_text)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


def valid_month_start(month_text) -> Column:
    """First day of a 'yyyy-MM' month text, NULL when it is no calendar month."""
    c = _c(month_text)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"))


def week_of(instant) -> Column:
    """The Monday (UTC) of an instant's week, 'yyyy-MM-dd'."""
    day = F.floor(F.unix_micros(_c(instant)) / F.lit(86_400_000_000))
    return F.date_from_unix_date((F.floor((day + 3) / 7) * 7 - 3).cast("int")).cast("string")  # day 0 was a Thursday
