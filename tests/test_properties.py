"""Laws of the reports, on small generated inputs with odd values."""

import datetime
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from souk.operators.versions import current_events
from souk.plans.daily import daily_top_resources
from souk.plans.ingest import ingest_events, upsert_resources
from souk.plans.monthly import monthly_usage_by_country
from souk.sources.tables import CATEGORY_FEED, REQUESTS, RESOURCE_CATALOG, USAGE_EVENTS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = datetime.datetime(2024, 1, 1)

times = st.sampled_from(["2024-01-10T10:00:00+01:00", "2024-01-31T23:30:00-07:00", "2024-02-01T00:10:00Z",
                         "2024-02-03T08:00:00.123+05:30", "2024-02-03T08:00:00", "19/01/2024 02:54", None])
days = st.sampled_from(["2024-01-10T09:00:00+00:00", "2024-01-11T09:00:00+00:00", "2024-02-01T06:00:00+00:00",
                        None])
resources = st.sampled_from(["RES.1", "RES.2", "RES.3", "res.1", "GHOST", None])
countries = st.sampled_from(["GB", "gb", "GB ", "", None, "IT"])
durations = st.one_of(st.none(), st.integers(min_value=0, max_value=10_000))

event_rows = st.lists(st.tuples(st.integers(0, 15), st.integers(1, 4), times, days, resources, countries,
                                durations), min_size=1, max_size=40)


def to_events(spark, rows):
    first, data = {}, []
    for eid, gen, et, pt, res, country, dur in rows:
        key = (f"e{eid}", gen)
        # Rows equal in (eventId, generation) are copies: repeat the first one.
        first.setdefault(key, (key[0], et, pt, res, None, "USR.1", country, dur, 1.0, gen))
        data.append(first[key])
    return spark.createDataFrame(data, USAGE_EVENTS)


CATALOG = [("RES.1", "one", "CAT.001", "P1", True, T0), ("RES.2", "two", "CAT.001", "P2", None, T0),
           ("RES.3", "three", None, None, False, T0)]
FEED = [(T0, [("t", "CAT.01", "One", 0.1), ("t", "CAT.01", "Uno", 0.1)])]


@SETTINGS
@given(rows=event_rows)
def test_relative_shares_sum_to_100(spark, rows):
    out = monthly_usage_by_country(to_events(spark, rows)).collect()
    groups = {}
    for r in out:
        groups.setdefault((r.month, r.countryCode), []).append(r.usagePercentRelativeCountry)
    for shares in groups.values():
        if any(s is not None for s in shares):
            assert abs(sum(s for s in shares if s is not None) - 100) < 1e-6


@SETTINGS
@given(rows=event_rows)
def test_positions_start_at_one_without_gaps(spark, rows):
    out = daily_top_resources(to_events(spark, rows), spark.createDataFrame(CATALOG, RESOURCE_CATALOG),
                              spark.createDataFrame(FEED, CATEGORY_FEED)).collect()
    groups = {}
    for r in out:
        groups.setdefault((r.date, r.categoryId), set()).add(r.position)
    for positions in groups.values():
        assert positions == set(range(1, max(positions) + 1)) and max(positions) <= 10


@SETTINGS
@given(rows=event_rows)
def test_compaction_is_idempotent(spark, rows):
    once = current_events(to_events(spark, rows))
    twice = current_events(once.withColumn("useId", once.userId.cast("string")))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


bodies = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 50), resources, durations,
                            st.sampled_from(["ok", "null_id", "missing", "broken"])), min_size=1, max_size=25)


def to_requests(rows, offset=0):
    # Made-up event requests for the test, some deliberately broken or cut short.
    out = []
    for i, (eid, minute, res, dur, kind) in enumerate(rows):
        doc = {"eventId": f"e{eid}", "eventTime": "2024-01-10T10:00:00+01:00",
               "processTime": "2024-01-10T09:00:00+00:00", "resourceId": res, "userId": "USR.1",
               "countryCode": "GB", "duration": dur, "itemPrice": 2.5}
        if kind == "null_id":
            doc["eventId"] = None
        if kind == "missing":
            del doc["countryCode"]
        text = json.dumps(doc) if kind != "broken" else json.dumps(doc)[:30]
        out.append((offset + i, T0 + datetime.timedelta(minutes=minute), text))
    return out


@SETTINGS
@given(rows=bodies, replay=st.lists(st.integers(0, 24), max_size=8))
def test_replaying_requests_changes_nothing(spark, rows, replay):
    reqs = to_requests(rows)
    once = ingest_events(spark.createDataFrame(reqs, REQUESTS))
    again = [reqs[i] for i in replay if i < len(reqs)]
    with_replay = ingest_events(spark.createDataFrame(reqs + again, REQUESTS))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, with_replay.collect()), key=repr)


@SETTINGS
@given(names=st.lists(st.tuples(st.sampled_from(["RES.1", "RES.9", "res.1", " RES.1"]),
                                 st.one_of(st.none(), st.text(max_size=5)), st.integers(0, 30)),
                       min_size=1, max_size=10))
def test_applying_the_same_resource_requests_twice(spark, names):
    # Made-up resource requests for the test.
    reqs = [(i, T0 + datetime.timedelta(minutes=m),
             json.dumps({"id": rid, "name": name, "categoryId": "CAT.001", "providerId": "P", "promotion": True}))
            for i, (rid, name, m) in enumerate(names)]
    catalog = spark.createDataFrame(CATALOG, RESOURCE_CATALOG)
    requests = spark.createDataFrame(reqs, REQUESTS)
    once = upsert_resources(catalog, requests)
    twice = upsert_resources(once, requests)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.count() == once.select("id").distinct().count()
