"""Report behaviour on the awkward inputs the event log carries."""

import datetime

from souk.operators.dimensions import category_lookup
from souk.plans.daily import daily_purchase_counts, daily_top_resources
from souk.plans.events import event_time_parts
from souk.plans.monthly import monthly_usage_by_country, monthly_usage_by_timezone
from souk.sources.tables import CATEGORY_FEED, RESOURCE_CATALOG, USAGE_EVENTS

FETCHED = datetime.datetime(2024, 1, 2)


def ev(eid, res, et="2024-01-10T10:00:00+01:00", pt="2024-01-10T09:00:00+00:00", country="GB", dur=10, gen=1):
    return (eid, et, pt, res, None, None, country, dur, 1.0, gen)


def test_ranking_cut_keeps_ties(spark):
    rows = []
    for i in range(12):
        rows += [ev(f"a{i}-{k}", f"RES.{i:02d}") for k in range(i + 1)]
    for i in range(12):
        rows += [ev(f"b{i}", f"TIE.{i:02d}", pt="2024-01-11T09:00:00+00:00")]
    events = spark.createDataFrame(rows, USAGE_EVENTS)
    catalog = spark.createDataFrame([(f"RES.{i:02d}", "r", "CAT.001", "P", False, None) for i in range(12)] +
                                    [(f"TIE.{i:02d}", "t", "CAT.001", "P", False, None) for i in range(12)],
                                    RESOURCE_CATALOG)
    feed = spark.createDataFrame([(FETCHED, [("t", "CAT.01", "One", 0.1)])], CATEGORY_FEED)
    out = daily_top_resources(events, catalog, feed).collect()
    day1 = [r for r in out if r.date == "2024-01-10"]
    assert len(day1) == 10 and sorted(r.position for r in day1) == list(range(1, 11))
    day2 = [r for r in out if r.date == "2024-01-11"]
    assert len(day2) == 12 and {r.position for r in day2} == {1}


def test_local_month_and_processing_day_differ(spark):
    events = spark.createDataFrame([ev("e", "R", et="2024-01-31T23:30:00-07:00", pt="2024-02-01T06:31:00+00:00")],
                                   USAGE_EVENTS)
    r = event_time_parts(events).first()
    assert (r.month, r.date, r.timeZone) == ("2024-01", "2024-02-01", "-07:00")


def test_unknown_resource_and_category_rows_are_kept(spark):
    events = spark.createDataFrame([ev("e1", "GHOST"), ev("e2", "RES.1"), ev("e3", None)], USAGE_EVENTS)
    catalog = spark.createDataFrame([("RES.1", "one", "CAT.999", "P", None, None)], RESOURCE_CATALOG)
    feed = spark.createDataFrame([(FETCHED, [("t", "CAT.06", "Six", None), ("t", "CAT.06", "Six again", None),
                                          (None, None, "orphan row", None), ("t", "CAT.x", "junk", None)])],
                                 CATEGORY_FEED)
    out = {r.resourceId: r for r in daily_top_resources(events, catalog, feed).collect()}
    assert out["GHOST"].categoryId is None and out["GHOST"].resourceName is None and out["GHOST"].position == 1
    assert out[None].position == 1
    assert out["RES.1"].categoryId == "CAT.999" and out["RES.1"].categoryName is None
    lookup = sorted((r.categoryId, r.categoryName) for r in category_lookup(feed).collect())
    assert lookup == [("CAT.006", "Six"), ("CAT.006", "Six again"), ("CAT.x", "junk")]


def test_null_country_group_and_all_zero_month(spark):
    rows = [ev("e1", "R", country=None, dur=10), ev("e2", "R", country="GB", dur=30),
            ev("z1", "R", et="2024-02-10T10:00:00Z", dur=0), ev("n1", "R", et=None)]
    events = spark.createDataFrame(rows, USAGE_EVENTS)
    out = {(r.month, r.countryCode): r for r in monthly_usage_by_country(events).collect()}
    assert out[("2024-01", None)].usagePercentRelativeCountry == 100.0
    assert out[("2024-01", None)].usagePercentTotal == 100.0
    assert out[("2024-02", "GB")].usagePercentTotal is None
    assert len(out) == 3
    zones = {(r.month, r.timeZone) for r in monthly_usage_by_timezone(events).collect()}
    assert zones == {("2024-01", "+01:00"), ("2024-02", "+00:00")}


def test_null_resource_counts_as_one_group_and_null_day_dropped(spark):
    rows = [ev("e1", None), ev("e2", None), ev("e3", "R"), ev("e4", "R", pt=None)]
    out = sorted((r.date, r.resourceId or "", r["count"]) for r in
                 daily_purchase_counts(spark.createDataFrame(rows, USAGE_EVENTS)).collect())
    assert out == [("2024-01-10", "", 2), ("2024-01-10", "R", 1)]


def test_corrected_event_moves_day(spark):
    rows = [ev("e1", "R", gen=1), ev("e1", "S", pt="2024-01-12T00:00:00+00:00", gen=2)]
    out = sorted((r.date, r.resourceId) for r in daily_purchase_counts(spark.createDataFrame(rows, USAGE_EVENTS))
                 .collect())
    assert out == [("2024-01-12", "S")]


def test_single_period_reruns_follow_corrections(spark):
    from souk.plans.daily import top_resources_for_day
    from souk.plans.monthly import usage_for_month

    rows = [ev("e1", "R", gen=1), ev("e1", "S", pt="2024-01-12T00:00:00+00:00", et="2024-02-01T01:00:00Z", gen=2),
            ev("e2", "R", gen=1)]
    events = spark.createDataFrame(rows, USAGE_EVENTS)
    catalog = spark.createDataFrame([("R", "r", "CAT.001", "P", False, None)], RESOURCE_CATALOG)
    feed = spark.createDataFrame([(FETCHED, [("t", "CAT.01", "One", 0.1)])], CATEGORY_FEED)
    old_day = {r.resourceId for r in top_resources_for_day(events, catalog, feed, "2024-01-10").collect()}
    new_day = {r.resourceId for r in top_resources_for_day(events, catalog, feed, "2024-01-12").collect()}
    assert old_day == {"R"} and new_day == {"S"}
    january = {(r.dimension, r.resourceId, r.totalDurationInSec) for r in usage_for_month(events, "2024-01").collect()}
    assert january == {("country", "R", 10), ("timezone", "R", 10)}
    february = {r.resourceId for r in usage_for_month(events, "2024-02").collect()}
    assert february == {"S"}


def test_stored_json_with_misspelt_user_key_reads_as_user(spark, tmp_path):
    from souk.sources.tables import read_event_store_json

    # Made-up stored event objects for the test: one written with the misspelt key.
    path = tmp_path / "events.json"
    path.write_text('{"eventId": "e1", "useId": "USR.7", "duration": 5}\n'
                    '{"eventId": "e2", "userId": "USR.8", "useId": null, "itemPrice": 1.25}\n')
    rows = {r.eventId: r for r in read_event_store_json(spark, str(path)).collect()}
    assert rows["e1"].userId == "USR.7" and rows["e1"].duration == 5
    assert rows["e2"].userId == "USR.8" and rows["e2"].itemPrice == 1.25


def test_resend_with_a_null_field_replaces_the_whole_event(spark):
    import json

    from souk.plans.ingest import ingest_events
    from souk.sources.tables import REQUESTS

    first = {"eventId": "e1", "eventTime": "2024-01-10T10:00:00+01:00", "processTime": "2024-01-10T09:00:00+00:00",
             "resourceId": "R", "userId": "USR.1", "countryCode": "GB", "duration": 5, "itemPrice": 1.5}
    second = dict(first, countryCode=None, duration=None)
    reqs = spark.createDataFrame([(1, FETCHED, json.dumps(first)),
                                  (2, FETCHED + datetime.timedelta(hours=1), json.dumps(second))], REQUESTS)
    row = ingest_events(reqs).first()
    assert (row.request_id, row.countryCode, row.duration, row.itemPrice) == (2, None, None, 1.5)
