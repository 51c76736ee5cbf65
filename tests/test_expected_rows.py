"""Reports and audits on small made-up tables, against rows worked out by hand."""

import datetime
import json

from souk.plans import audits, daily, ingest
from souk.sources.tables import CATEGORY_FEED, REQUESTS, RESOURCE_CATALOG, USAGE_EVENTS

MARCH = datetime.datetime(2024, 3, 1, 12)
DAY = datetime.timedelta(days=1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def event(event_id, day, resource="RES.1", generation=1):
    return event_id, f"{day}T10:00:00Z", f"{day}T10:00:05+00:00", resource, "u", None, "DE", 5, 1.0, generation


def body(event_id, day, **changes):
    fields = ["eventId", "eventTime", "processTime", "resourceId", "userId", "useId", "countryCode", "duration", "itemPrice"]
    values = dict(zip(fields, event(event_id, day), strict=False)) | changes
    del values["useId"]
    return json.dumps(values)


def test_category_feed_changes(spark):
    feeds = [(MARCH, [("t", "CAT.01", "Books", 0.0), ("t", "CAT.2", "Old", 0.0), ("t", None, "no id", 0.0)]),
             (MARCH + DAY, [("t", "CAT.01", "Tomes", 0.5), ("t", "CAT.3", "New", 0.0)]),
             (MARCH + 2 * DAY, [("t", "CAT.3", "New", 0.9), ("t", "CAT.01", "Tomes", 0.0)])]
    changes = audits.category_feed_changes(spark.createDataFrame(feeds, CATEGORY_FEED)).drop("fetched_at")
    assert rows(changes) == [("CAT.001", "renamed", ["Books"], ["Tomes"]), ("CAT.02", "removed", ["Old"], []),
                             ("CAT.03", "added", [], ["New"])]


def test_catalog_upsert_diff(spark):
    catalog = [("RES.1", "One", "CAT.001", "P", True, MARCH), ("RES.2", "Two", None, "P", None, MARCH)]
    sent = [("RES.1", "Uno", "CAT.001", "P", True), ("RES.1", "One", "CAT.001", "P", True),  # the last one changes nothing
            ("RES.2", "Two", None, "Q", False), ("RES.3", None, None, None, None)]
    bodies = [json.dumps(dict(zip(["id", "name", "categoryId", "providerId", "promotion"], s, strict=True))) for s in sent]
    requests = [(i, MARCH + datetime.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    diff = ingest.catalog_upsert_diff(spark.createDataFrame(catalog, RESOURCE_CATALOG), spark.createDataFrame(requests, REQUESTS))
    assert rows(diff) == [("RES.2", "replaced", ["providerId", "promotion"]),
                          ("RES.3", "created", ["name", "categoryId", "providerId", "promotion"])]


def test_periods_to_refresh(spark):
    log = [event("moved", "2024-01-10"), event("same", "2024-01-20"), event("newer", "2024-01-25", generation=10**18)]
    requests = [(1, MARCH, body("moved", "2024-02-11")), (2, MARCH, body("same", "2024-01-20")),
                (3, MARCH, body("newer", "2024-02-25"))]
    periods = ingest.periods_to_refresh(spark.createDataFrame(log, USAGE_EVENTS), spark.createDataFrame(requests, REQUESTS))
    assert rows(periods) == [("daily", "2024-01-10"), ("daily", "2024-02-11"), ("monthly", "2024-01"), ("monthly", "2024-02")]


def test_request_resend_summary(spark):
    first, other = body("e1", "2024-01-10"), body("e1", "2024-01-10", duration=6)
    # The last body is deliberately cut short.
    requests = [(1, MARCH, first), (2, MARCH, first), (3, MARCH, other), (4, MARCH, first[:20]), (5, MARCH + DAY, first)]
    summary = ingest.request_resend_summary(spark.createDataFrame(requests, REQUESTS))
    assert rows(summary.select("day", "requests", "rejected", "first_seen", "resent_same", "corrected")) == [
        ("2024-03-01", 4, 1, 1, 1, 1), ("2024-03-02", 1, 0, 0, 1, 0)]


def test_event_versions(spark):
    log = [event("e1", "2024-01-10"), event("e1", "2024-01-10"), event("e1", "2024-01-11", "RES.2", 2),
           event("once", "2024-01-10"), event("once", "2024-01-10")]
    versions = audits.event_versions(spark.createDataFrame(log, USAGE_EVENTS))
    assert rows(versions) == [("e1", 2, 1, 1, 2, True, False, True)]


def test_resource_rank_movers(spark):
    places = [(2, "2024-02-28", None), (1, "2024-02-29", None), (3, "2024-03-02", None), (4, "2024-03-01", "CAT.001")]
    report = spark.createDataFrame([(p, d, c, None, "RES.1", "One") for p, d, c in places],
                                   "position int, date string, categoryId string, categoryName string, resourceId string, resourceName string")
    moves = daily.resource_rank_movers(report).select("date", "position", "previous_position", "change")
    assert rows(moves) == [("2024-02-28", 2, None, None), ("2024-02-29", 1, 2, 1), ("2024-03-01", 4, None, None),
                           ("2024-03-02", 3, None, None)]


def test_rolling_week(spark):
    days = ["2024-02-01", "2024-02-01", "2024-02-07", "2024-02-08"]
    counts = daily.rolling_7day_resource_counts(
        spark.createDataFrame([event(f"e{i}", d) for i, d in enumerate(days)], USAGE_EVENTS))
    assert rows(counts) == [("2024-02-01", "RES.1", 2, 2, 1), ("2024-02-07", "RES.1", 1, 3, 2), ("2024-02-08", "RES.1", 1, 2, 2)]
