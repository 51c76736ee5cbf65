"""The growing store of JSON events. All requests and events here are made up for the tests, the malformed bodies deliberately."""

import datetime
import json

import pytest

from souk import jobs, market
from souk.operators.versions import CompactedEvents
from souk.plans import daily, monthly
from souk.sources import tables as T
from souk.sources.event_store import EventStore

MONDAY = datetime.datetime(2024, 3, 4)
FIELDS = {"eventId": "e1", "eventTime": "2024-01-10T10:00:00+01:00", "processTime": "2024-01-10T09:00:05+00:00", "resourceId": "RES.1",
          "userId": "u", "countryCode": "DE", "duration": 5, "itemPrice": 1.5}


def save(folder, name, df):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def shop(spark, tmp_path):
    log = [("old", None, FIELDS["processTime"], " Ünïcode\n\"x\" ", None, "u2", "gb ", None, 0.1, 1),
           ("old", None, "2023-01-01", None, None, None, None, 1, 1.0, 0),
           ("e1", FIELDS["eventTime"], FIELDS["processTime"], "RES.1", "u", None, "DE", 5, 1.5, 5)]
    save(tmp_path, "usage_events", spark.createDataFrame(log, T.USAGE_EVENTS))
    hours = [(0, {}), (1, {"eventId": "new"}), (2, None), (24 * 7, {"eventId": "new", "duration": 6}), (24 * 7, {"eventId": "new", "duration": 7}),
             (24 * 7 - 1, {"eventId": "e1", "resourceId": None}), (24 * 21, None)]
    bodies = [(i, MONDAY + datetime.timedelta(hours=h), "{" if c is None else json.dumps(FIELDS | c)) for i, (h, c) in enumerate(hours)]
    save(tmp_path, "event_requests", spark.createDataFrame(bodies, T.REQUESTS))
    return str(tmp_path)


def objects(store):
    return {r.eventId: r for r in store.events().collect()}


def test_weeks_add_and_rewrite_only_what_changes(spark, shop):
    out = f"{shop}/store"
    assert sorted(map(tuple, market.update_event_store(spark, shop, out).collect())) == [
        ("2024-03-04", 1, 1, 0, 3), ("2024-03-11", 0, 1, 0, 3), ("2024-03-25", 0, 0, 0, 3)]
    store = EventStore(spark, out)
    found = objects(store)
    assert (found["new"].duration, found["e1"].resourceId, found["old"].resourceId, found["old"].userId) == (7, None, " Ünïcode\n\"x\" ", "u2")
    lines = [json.loads(r.value) for r in spark.read.text(f"{out}/events/batch=3").collect()]
    assert lines == [FIELDS | {"eventId": "new", "duration": 7}]  # a batch writes its own changes only
    assert spark.read.parquet(f"{out}/quarantine/batch=2").first().reason == "malformed"
    again = market.update_event_store(spark, shop, out).collect()  # what was received earlier changes nothing
    assert {(r.added, r.rewritten, r.stored) for r in again} == {(0, 0, 3)}
    store.compact()
    assert objects(store) == found and len(store.batches()) == 1


def test_a_stopped_batch_changes_nothing(spark, shop, monkeypatch):
    store = market.open_event_store(spark, shop, f"{shop}/store")
    before = objects(store)
    monkeypatch.setattr(EventStore, "_finish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        store.add(T.event_requests(spark, shop))
    monkeypatch.undo()
    assert objects(store) == before
    assert tuple(store.add(T.event_requests(spark, shop)).first()) == (1, 1, 0)


def test_reports_from_the_store_equal_those_from_the_tables(spark, data_root, tmp_path):
    base, out = f"{data_root}/sf0.001", str(tmp_path / "run")
    got = market.reports_from_json_store(spark, base, out, batches=3)
    first = sorted(map(str, got.collect()))
    merged = jobs.merge_events_into_log(spark, base)
    log = merged.select(T.USAGE_EVENTS.names)
    daily_rows = daily.daily_top_resources(log, jobs.upsert_resources(spark, base), T.category_feed(spark, base))
    want = {(r.date, r.resourceId, r.categoryId, r.position, r.resourceName) for r in daily_rows.collect()}
    assert {(r.period, r.resourceId, r.value, r.position, r.resourceName) for r in got.where("report = 'daily'").collect()} == want
    for name, report, value in (("country", monthly.monthly_usage_by_country(log), "countryCode"),
                                ("timezone", monthly.monthly_usage_by_timezone(log), "timeZone")):
        want = {(r.month, r.resourceId, r[value], r.usagePercentTotal, r.totalDurationInSec) for r in report.collect()}
        assert {(r.period, r.resourceId, r.value, r.usagePercentTotal, r.totalDurationInSec)
                for r in got.where(f"report = '{name}'").collect()} == want
    assert sorted(map(str, market.reports_from_json_store(spark, base, out).collect())) == first
    assert isinstance(EventStore(spark, f"{out}/store").for_reports(), CompactedEvents)


def test_size_counts_events_once(spark, shop):
    store = market.open_event_store(spark, shop, f"{shop}/store")
    store.add(T.event_requests(spark, shop))
    assert store.size() == len(objects(store)) == 3
    store.compact()
    assert store.size() == 3


def test_only_events_that_may_be_replaced_are_joined(spark, shop):
    store = market.open_event_store(spark, shop, f"{shop}/store")
    assert "LeftAnti" not in store.events()._jdf.queryExecution().optimizedPlan().toString()
    store.add(T.event_requests(spark, shop))
    plan = store.events()._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "LeftAnti" in plan  # the others are read beside the join
    assert {k: v.resourceId for k, v in objects(store).items()} == {"old": " Ünïcode\n\"x\" ", "e1": None, "new": "RES.1"}
