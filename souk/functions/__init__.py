"""Column expressions shared by the reports (all built-in Spark functions)."""

from souk.functions.periods import (day_of, month_of, utc_offset_of, local_hour_of,
                                    event_time_shape, instant_of)
from souk.functions.ids import normalize_category_id, user_of
from souk.functions.measures import percent_of

__all__ = ["day_of", "month_of", "utc_offset_of", "local_hour_of", "event_time_shape",
           "instant_of", "normalize_category_id", "user_of", "percent_of"]
