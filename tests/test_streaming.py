"""Streams over request files: batch boundaries, restarts, corrections and late arrivals."""

import datetime
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from souk.operators.validation import EVENT_REQUEST, USER_REQUEST
from souk.plans.daily import daily_purchase_counts, daily_top_resources
from souk.plans.ingest import INGESTED_EVENT_COLUMNS, ingest_events, upsert_users
from souk.sources.tables import CATEGORY_FEED, REQUESTS, RESOURCE_CATALOG, USER_REGISTRY
from souk.streaming import changelog, reports, requests


def body(eid, res, day, dur=10, **extra):
    doc = {"eventId": eid, "eventTime": f"{day}T10:00:00+01:00", "processTime": f"{day}T09:00:00+00:00",
           "resourceId": res, "userId": "USR.1", "countryCode": "GB", "duration": dur, "itemPrice": 1.5}
    doc.update(extra)
    return json.dumps(doc)


T0 = datetime.datetime(2024, 1, 10, 9, 0, 0)


def at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


# Made-up arrivals for the test, in request_id order. e1 is corrected to another day and resource, then an
# older copy of it arrives late; e2 is resent unchanged; one body is broken.
ARRIVALS = [
    [(1, at(0), body("e1", "RES.A", "2024-01-10")), (2, at(1), body("e2", "RES.A", "2024-01-10")),
     (3, at(2), body("e3", "RES.B", "2024-01-10", dur=None))],
    [(4, at(60), body("e1", "RES.B", "2024-01-11", dur=30)), (5, at(61), "{\"eventId\": \"e9\""),
     (6, at(62), body("e2", "RES.A", "2024-01-10"))],
    [(7, at(30), body("e1", "RES.C", "2024-01-12")), (8, at(90), body("e4", None, "2024-01-12"))],
    [(9, at(120), body("e5", "RES.A", "2024-01-11", useId="USR.2"))],
]


def land(spark, folder, arrivals, start=0):
    for i, rows in enumerate(arrivals, start=start):
        spark.createDataFrame(rows, REQUESTS).coalesce(1).write.parquet(f"{folder}/arrival={i:04d}")


def all_requests(spark):
    return spark.createDataFrame([r for rows in ARRIVALS for r in rows], REQUESTS)


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def streamed(spark, scratch):
    """Run the event changelog and request log over the arrivals, stopping half-way."""
    landing, store, log = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/log"
    source = f"{landing}/*/*.parquet"
    cols = INGESTED_EVENT_COLUMNS[1:-2]

    def run():
        changelog.start_event_changelog(spark, source, store, f"{scratch}/ck1", max_files_per_trigger=1) \
            .awaitTermination()
        requests.start_request_log(spark, source, EVENT_REQUEST, log, f"{scratch}/ck2", cols,
                                   max_files_per_trigger=1).awaitTermination()

    land(spark, landing, ARRIVALS[:2])
    run()
    land(spark, landing, ARRIVALS[2:], start=2)
    run()
    run()  # a restart with nothing new changes nothing
    return store, log, cols


def test_stream_ingest_equals_batch_ingest(spark, streamed):
    _, log, cols = streamed
    got = requests.current_records(spark, log, "eventId", cols).select(*INGESTED_EVENT_COLUMNS)
    assert sorted_rows(got) == sorted_rows(ingest_events(all_requests(spark)))
    quarantine = spark.read.parquet(f"{log}/quarantine")
    assert [r.request_id for r in quarantine.collect()] == [5]


def test_changelog_counts_follow_corrections(spark, streamed):
    store, _, _ = streamed
    counts = changelog.daily_counts_from_changes(changelog.read_changes(spark, store))
    expected = {("2024-01-10", "RES.A"): 1, ("2024-01-10", "RES.B"): 1, ("2024-01-11", "RES.B"): 1,
                ("2024-01-12", None): 1, ("2024-01-11", "RES.A"): 1}
    assert {(r.date, r.resourceId): r["count"] for r in counts.collect()} == expected
    usage = {(r.month, r.resourceId): (r.durationInSec, r.events) for r in
             changelog.monthly_usage_from_changes(changelog.read_changes(spark, store)).collect()}
    assert usage[("2024-01", "RES.B")] == (30, 2)


def test_top_resources_stream_equals_batch_report(spark, scratch):
    landing = f"{scratch}/landing"
    catalog = spark.createDataFrame([("RES.A", "a", "CAT.001", "P", False, T0),
                                     ("RES.B", "b", "CAT.001", "P", True, T0)], RESOURCE_CATALOG)
    feed = spark.createDataFrame([(T0, [("t", "CAT.01", "One", 0.1)])], CATEGORY_FEED)

    def run():
        reports.start_top_resources_stream(spark, f"{landing}/*/*.parquet", catalog, feed, f"{scratch}/store",
                                           f"{scratch}/reports", f"{scratch}/ck", max_files_per_trigger=1) \
            .awaitTermination()

    land(spark, landing, ARRIVALS[:3])
    run()
    land(spark, landing, ARRIVALS[3:], start=3)
    run()
    got = reports.read_top_resources(spark, f"{scratch}/reports", f"{scratch}/store")
    winners = ingest_events(all_requests(spark))
    stored_like = winners.selectExpr("eventId", "eventTime", "processTime", "resourceId", "userId",
                                     "cast(null as string) as useId", "countryCode", "duration", "itemPrice",
                                     "unix_micros(received_at) as generation")
    assert sorted_rows(got) == sorted_rows(daily_top_resources(stored_like, catalog, feed))
    assert sorted_rows(daily_purchase_counts(stored_like)) == sorted_rows(
        changelog.daily_counts_from_changes(changelog.read_changes(spark, f"{scratch}/store")))


def test_user_upsert_stream_equals_batch(spark, scratch):
    registry = spark.createDataFrame([("a@x", "Ann", 30, T0), ("B@x", "Bob", 40, T0)], USER_REGISTRY)
    # Made-up user requests for the test: a case-variant email, a string age, an older late resend.
    arrivals = [[(1, at(5), json.dumps({"email": "b@x", "name": "bob", "age": 41})),
                 (2, at(6), json.dumps({"email": "a@x", "name": "Ann B", "age": "31"}))],
                [(3, at(1), json.dumps({"email": "a@x", "name": "stale", "age": 1})),
                 (4, at(7), json.dumps({"email": None, "name": "x", "age": 2})), (5, at(8), "null")]]
    land(spark, f"{scratch}/landing", arrivals)
    cols = ["name", "age"]
    requests.start_request_log(spark, f"{scratch}/landing/*/*.parquet", USER_REQUEST, f"{scratch}/store",
                               f"{scratch}/ck", cols, max_files_per_trigger=1).awaitTermination()
    got = requests.current_documents(spark, registry, f"{scratch}/store", "email", ["email", "name", "age",
                                                                                    "update_time"])
    flat = spark.createDataFrame([r for rows in arrivals for r in rows], REQUESTS)
    assert sorted_rows(got) == sorted_rows(upsert_users(registry, flat))
    assert {r.email: r.age for r in got.collect()} == {"a@x": None, "B@x": 40, "b@x": 41}


def test_compacted_store_reads_the_same(spark, streamed):
    _, log, cols = streamed
    before = sorted_rows(requests.current_records(spark, log, "eventId", cols))
    upto = requests.compact_request_store(spark, log, "eventId", cols)
    assert upto is not None
    assert sorted_rows(requests.current_records(spark, log, "eventId", cols)) == before
    assert requests.compact_request_store(spark, log, "eventId", cols) == upto


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cuts=st.lists(st.integers(1, 8), min_size=1, max_size=3, unique=True))
def test_stream_results_do_not_depend_on_batch_boundaries(spark, tmp_path_factory, cuts):
    flat = [r for rows in ARRIVALS for r in rows]
    bounds = [0] + sorted(cuts) + [len(flat)]
    arrivals = [flat[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]
    scratch = str(tmp_path_factory.mktemp("batches"))
    land(spark, f"{scratch}/landing", arrivals)
    source = f"{scratch}/landing/*/*.parquet"
    changelog.start_event_changelog(spark, source, f"{scratch}/store", f"{scratch}/ck1", max_files_per_trigger=1) \
        .awaitTermination()
    cols = INGESTED_EVENT_COLUMNS[1:-2]
    requests.start_request_log(spark, source, EVENT_REQUEST, f"{scratch}/log", f"{scratch}/ck2", cols,
                               max_files_per_trigger=1).awaitTermination()
    winners = ingest_events(all_requests(spark))
    got = requests.current_records(spark, f"{scratch}/log", "eventId", cols).select(*INGESTED_EVENT_COLUMNS)
    assert sorted_rows(got) == sorted_rows(winners)
    stored_like = winners.selectExpr("eventId", "eventTime", "processTime", "resourceId", "userId",
                                     "cast(null as string) as useId", "countryCode", "duration", "itemPrice",
                                     "unix_micros(received_at) as generation")
    counts = changelog.daily_counts_from_changes(changelog.read_changes(spark, f"{scratch}/store"))
    assert sorted_rows(counts) == sorted_rows(daily_purchase_counts(stored_like))


def test_snapshots_taken_while_requests_arrive(spark, scratch):
    landing, log, cols = f"{scratch}/landing", f"{scratch}/log", INGESTED_EVENT_COLUMNS[1:-2]

    def run():
        requests.start_request_log(spark, f"{landing}/*/*.parquet", EVENT_REQUEST, log, f"{scratch}/ck", cols, max_files_per_trigger=1,
                                   compact_every=2).awaitTermination()

    def events(df):
        return sorted_rows(df.select(*INGESTED_EVENT_COLUMNS))

    land(spark, landing, ARRIVALS[:3])
    run()
    first = requests.read_latest_snapshot(spark, log)
    assert events(first) == events(ingest_events(spark.createDataFrame(ARRIVALS[0] + ARRIVALS[1], REQUESTS)))
    before = events(requests.current_records(spark, log, "eventId", cols))
    requests.compact_request_store(spark, log, "eventId", cols)
    assert events(requests.current_records(spark, log, "eventId", cols)) == before == events(requests.read_latest_snapshot(spark, log))
    assert len(events(first)) == 3  # a reader of the earlier snapshot is not disturbed
    land(spark, landing, ARRIVALS[3:], start=3)
    run()
    assert events(requests.read_latest_snapshot(spark, log)) == events(ingest_events(all_requests(spark)))


def test_a_batch_writes_few_files_for_a_day(spark, scratch):
    land(spark, f"{scratch}/landing", [[(i, at(i), body(f"e{i}", "RES.A", "2024-01-10")) for i in range(80)]])
    changelog.start_event_changelog(spark, f"{scratch}/landing/*/*.parquet", f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    changes = changelog.read_changes(spark, f"{scratch}/store")
    assert changes.count() == 80 and len(changes.inputFiles()) <= changelog.TASKS_PER_DAY


def test_changes_look_up_only_the_batchs_events(spark):
    def versions(rows):
        return spark.createDataFrame([(e, None, None, r, None, None, None, None, at, at) for e, r, at in rows],
                                     changelog.CHANGE_SCHEMA.replace("sign int, ", ""))

    earlier = versions([(f"e{i}", "RES.A", 1) for i in range(1000)])
    changes = changelog.version_changes(versions([("e1", "RES.B", 2), ("e2", "RES.B", 0), ("new", "RES.B", 2)]), earlier)
    assert sorted((c.eventId, c.sign, c.resourceId) for c in changes.collect()) == [
        ("e1", -1, "RES.A"), ("e1", 1, "RES.B"), ("new", 1, "RES.B")]
    assert "LeftSemi" not in changes._jdf.queryExecution().optimizedPlan().toString()


def test_versions_are_picked_without_parsing_bodies_for_a_filter(spark):
    latest = changelog.latest_versions(all_requests(spark))
    assert {(r.eventId, r.resourceId, r.request_id) for r in latest.collect()} == {
        ("e1", "RES.B", 4), ("e2", "RES.A", 6), ("e3", "RES.B", 3), ("e4", None, 8), ("e5", "RES.A", 9)}
    filters = [line for line in latest._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("from_json" in line for line in filters)
