"""The incremental refresh rewrites exactly the changed periods, with the full reports' rows."""

from pyspark.sql import functions as F

from souk import jobs
from souk.plans import daily, ingest, monthly
from souk.sources import sinks
from souk.sources import tables as T
from tests.helpers import normalized_rows


def test_refresh_rewrites_changed_periods(spark, data_root, scratch):
    d = f"{data_root}/odd"
    summary = jobs.refresh_changed_reports(spark, d, out_dir=scratch).collect()
    ue, reqs = T.usage_events(spark, d), T.event_requests(spark, d)
    changed = ingest.periods_to_refresh(ue, reqs).collect()
    days = {r.period for r in changed if r.report == "daily"}
    months = {r.period for r in changed if r.report == "monthly"}
    merged = ingest.merge_events_into_log(ue, reqs)
    full_daily = daily.daily_top_resources(merged, T.resource_catalog(spark, d), T.category_feed(spark, d))
    want_daily = full_daily.where(F.col("date").isin(list(days))).toPandas()
    got_daily = sinks.read_daily_report_csv(spark, f"{scratch}/daily").toPandas()
    cols = list(want_daily.columns)
    assert len(want_daily) > 0 and normalized_rows(got_daily, cols) == normalized_rows(want_daily, cols)
    want_country = monthly.monthly_usage_by_country(merged).where(F.col("month").isin(list(months))).toPandas()
    got_country = sinks.read_period_parquet(spark, f"{scratch}/country", sinks.COUNTRY_REPORT_SCHEMA).toPandas()
    cols = list(want_country.columns)
    assert normalized_rows(got_country, cols) == normalized_rows(want_country, cols)
    reported = {(r.report, r.period) for r in summary}
    assert {p for kind, p in reported if kind == "daily"} <= days
    assert {p for kind, p in reported if kind == "monthly_country"} == {m for m in months
                                                                         if m in set(want_country.month)}


def test_changed_periods_of_versions_read_once(spark, data_root):
    d = f"{data_root}/odd"
    ue, reqs = T.usage_events(spark, d), T.event_requests(spark, d)
    changed = ingest.changed_periods(ue, ingest.new_event_versions(reqs).localCheckpoint())
    assert sorted(map(tuple, changed.collect())) == sorted(map(tuple, ingest.periods_to_refresh(ue, reqs).collect()))
