"""Second and later runs: request bodies, growing stores, refreshed reports and emptied periods.

All requests and events here are made up for the tests, the malformed bodies deliberately.
"""

import datetime
import json

import pytest

from souk import jobs
from souk.operators.validation import EVENT_REQUEST, classify_requests
from souk.plans import daily, monthly
from souk.sources import sinks
from souk.sources import tables as T

START = datetime.datetime(2024, 3, 1)
FIELDS = {"eventId": "e1", "eventTime": "2024-01-10T10:00:00+01:00", "processTime": "2024-01-10T09:00:05+00:00", "resourceId": "RES.1",
          "userId": "u", "countryCode": "DE", "duration": 5, "itemPrice": 1.5}


def body(**changes):
    return json.dumps(FIELDS | changes)


def requests(spark, *bodies, first=1):
    rows = [(first + i, START + datetime.timedelta(minutes=first + i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")


@pytest.mark.parametrize("text, reason", [
    (body(), None), (f" {body()}\n", None), (body() + body(eventId="e2"), "malformed"), (body() + " tail", "malformed"),
    (body() + "]", "malformed"), (body() + "}", "malformed"), (body() + "," + body(), "malformed"), ("[" + body() + "]", "malformed"),
    ('{"tenant":1,"tenant":2,' + body()[1:], None), ("null", "malformed"), ("", "malformed"), ("{}", "missing_keys"), (body(eventId=None), "null_key"),
    (body().replace('"', "'"), "malformed"), (body(eventId="a~b").replace("~", "\n"), "malformed"), (body().replace("1.5", "NaN"), "malformed"),
    ('{"tenant":"a\nb",' + body()[1:], "malformed")])
def test_only_exactly_one_object_is_accepted(spark, text, reason):
    assert classify_requests(requests(spark, text), EVENT_REQUEST).first().reason == reason


def test_other_values_keep_their_text(spark):
    ids = ["1234567890123456789012345678901234567890123", "1234567890123456789012345678901234567890124", '{"z":1,"b":2}',
           "7.50", "7.5", "100000000000000000000.5", "-1.0E+5", "12", "true"]
    bodies = [body(eventId="?").replace('"?"', i) for i in ids]
    assert [r.eventId for r in classify_requests(requests(spark, *bodies), EVENT_REQUEST).orderBy("request_id").collect()] == ids


@pytest.fixture()
def market(spark, tmp_path):
    """A folder of small tables; call it with request bodies to replace the waiting requests."""
    folder = tmp_path / "tables"
    log = [("e0", FIELDS["eventTime"], FIELDS["processTime"], "RES.1", "u", None, "DE", 5, 1.0, 1),
           ("keep", "2024-02-05T10:00:00Z", "2024-02-05T10:00:00+00:00", "RES.1", "u", None, "DE", 7, 1.0, 1)]

    def save(name, df):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    save("usage_events", spark.createDataFrame(log, T.USAGE_EVENTS))
    save("resource_catalog", spark.createDataFrame([("RES.1", "One", "CAT.001", "PRO.1", False, START)], T.RESOURCE_CATALOG))
    save("category_feed", spark.createDataFrame([(START, [("t", "CAT.01", "Books", 0.0)])], T.CATEGORY_FEED))

    def waiting(*bodies, first=1):
        save("event_requests", requests(spark, *bodies, first=first))
        return str(folder)
    return waiting


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_refresh_equals_a_full_run_after_each_batch(spark, market, tmp_path):
    out, seen = str(tmp_path / "reports"), []
    batches = [[body(), body(eventId="e2")], [body(eventTime="2024-02-10T10:00:00Z", processTime="2024-02-11T00:00:00+00:00")],
               [body(eventId="e2", eventTime="2024-03-01T00:00:00Z", processTime="2024-03-01T00:00:00+00:00"),
                body(eventId="e0", eventTime="2024-02-10T10:00:00Z", processTime="2024-02-11T00:00:00+00:00")]]
    for batch in batches:
        folder = market(*batch, first=len(seen) + 1)
        jobs.refresh_changed_reports(spark, folder, out).collect()
        seen += batch
        merged = jobs.merge_events_into_log(spark, market(*seen), str(tmp_path / f"all{len(seen)}")).drop("_new")
        full = daily.daily_top_resources(merged, T.resource_catalog(spark, folder), T.category_feed(spark, folder))
        got = sinks.read_daily_report_csv(spark, f"{out}/daily")
        changed = {r.date for r in got.select("date").distinct().collect()}
        assert rows(got) == [r for r in rows(full) if any(d in r for d in changed)]
        country = sinks.read_period_parquet(spark, f"{out}/country", sinks.COUNTRY_REPORT_SCHEMA)
        months = {r.month for r in country.select("month").distinct().collect()}
        assert rows(country) == [r for r in rows(monthly.monthly_usage_by_country(merged)) if any(f"month='{m}'" in r for m in months)]
    assert "2024-01" not in months and "2024-01-10" not in changed


def test_a_refresh_that_stopped_is_made_good(spark, market, tmp_path, monkeypatch):
    out = str(tmp_path / "reports")
    folder = market(body())
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_daily_report_csv", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.refresh_changed_reports(spark, folder, out)
    jobs.refresh_changed_reports(spark, folder, out).collect()
    assert [r.date for r in sinks.read_daily_report_csv(spark, f"{out}/daily").collect()] == ["2024-01-10"]


def test_emptied_periods_lose_their_rows(spark, market, tmp_path):
    out, folder = str(tmp_path / "reports"), market(body())
    assert jobs.top_resources_for_day(spark, folder, "2024-01-10", out).count() == 1
    assert jobs.top_resources_for_day(spark, folder, "2024-02-05", out).count() == 1
    assert jobs.usage_for_month(spark, folder, "2024-01", f"{out}-usage").count() == 2
    moved = [("e0", "2024-02-10T10:00:00Z", "2024-02-11T00:00:00+00:00", "RES.1", "u", None, "DE", 5, 1.0, 2)]
    spark.createDataFrame(moved, T.USAGE_EVENTS).write.mode("append").parquet(f"{folder}/usage_events.parquet")
    assert jobs.top_resources_for_day(spark, folder, "2024-01-10", out).count() == 0
    assert jobs.usage_for_month(spark, folder, "2024-01", f"{out}-usage").count() == 0
    assert [r.date for r in sinks.read_daily_report_csv(spark, out).collect()] == ["2024-02-05"]


def test_the_event_store_grows_and_feeds_the_reports(spark, market, tmp_path):
    out = str(tmp_path / "store")
    jobs.ingest_events(spark, market(body(), "no json"), out).collect()
    folder = market(body(duration=9), body(eventId="e2", resourceId=None), first=3)
    for _ in range(2):  # the second run replays the same requests
        stored = jobs.ingest_events(spark, folder, out).collect()
        assert sorted((r.eventId, r.duration, r.request_id) for r in stored) == [("e1", 9, 3), ("e2", 5, 4)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    events = T.read_stored_events(spark, f"{out}/events")
    best = daily.daily_top_resources(events, T.resource_catalog(spark, folder), T.category_feed(spark, folder)).collect()
    assert [(r.date, r.resourceName) for r in best if r.resourceId] == [("2024-01-10", "One")]
    assert {r.totalDurationInSec for r in monthly.monthly_usage_by_country(events).collect()} == {9, 5}


def test_an_empty_period_text_stays_a_text(spark, market, tmp_path):
    folder = market(body())
    blank = [("blank", "", "", "RES.1", "u", None, "DE", 5, 1.0, 1)]
    spark.createDataFrame(blank, T.USAGE_EVENTS).write.mode("append").parquet(f"{folder}/usage_events.parquet")
    for _ in range(2):
        days = jobs.daily_top_resources(spark, folder, str(tmp_path / "days"))
        months = jobs.monthly_usage_by_country(spark, folder, str(tmp_path / "months"))
        assert sorted(r.date for r in days.collect()) == ["", "2024-01-10", "2024-02-05"]
        assert sorted(r.month for r in months.collect()) == ["", "2024-01", "2024-02"]


def test_a_snapshot_is_taken_once(spark, market, tmp_path):
    folder, snapshot = market(body()), str(tmp_path / "snapshot")
    first = jobs.top_resources_for_day_from_snapshot(spark, folder, "2024-02-05", snapshot).collect()
    more = [(f"e{i}", "2024-02-05T10:00:00Z", "2024-02-05T10:00:00+00:00", "RES.2", "u", None, "DE", 5, 1.0, 1) for i in (7, 8)]
    spark.createDataFrame(more, T.USAGE_EVENTS).write.mode("append").parquet(f"{folder}/usage_events.parquet")
    assert jobs.top_resources_for_day_from_snapshot(spark, folder, "2024-02-05", snapshot).collect() == first != []


def test_sql_reruns_read_one_period_and_few_columns(spark, market, capsys):
    folder = market(body())
    for job, period, filtered in ((jobs.top_resources_for_day_sql, "2024-02-05", "processTime"), (jobs.usage_for_month_sql, "2024-02", "eventTime")):
        report = job(spark, folder, period)
        assert report.count()
        report.explain("formatted")
        text = capsys.readouterr().out
        assert f"StringStartsWith({filtered},{period})" in text and "itemPrice" not in text
