"""The JSON export parses back to exactly the current events, with every key present."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from souk import jobs
from souk.plans.events import compact_event_log
from souk.sources import tables as T
from tests.helpers import normalized_rows

FIELDS = ["eventId", "eventTime", "processTime", "resourceId", "userId", "countryCode", "duration", "itemPrice"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_round_trips(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    exported = jobs.event_log_json_export(spark, d).toPandas()
    parsed = [json.loads(text) for text in exported["json"]]
    assert all(list(obj) == FIELDS or sorted(obj) == sorted(FIELDS) for obj in parsed)
    assert all(obj["eventId"] == eid for obj, eid in zip(parsed, exported["eventId"]))
    assert all(obj["duration"] is None or isinstance(obj["duration"], int) for obj in parsed)
    back = pd.DataFrame([[obj[k] for k in FIELDS] for obj in parsed], columns=FIELDS)
    want = compact_event_log(T.usage_events(spark, d)).select(*FIELDS).toPandas()
    assert normalized_rows(back, FIELDS) == normalized_rows(want, FIELDS)
    assert exported["eventId"].is_unique and len(exported) == T.usage_events(spark, d).select(
        F.countDistinct("eventId")).first()[0]
