"""Reports over a compacted snapshot equal reports over the raw log, and read only their period."""

import pytest

from souk import jobs
from souk.plans import approximate, audits, daily, events, monthly
from souk.sources import tables as T
from tests.helpers import normalized_rows


@pytest.fixture(scope="module")
def logs(spark, data_root):
    d = f"{data_root}/odd"
    raw = T.usage_events(spark, d)
    snapshot = T.read_current_snapshot(spark, jobs.compact_events(spark, d))
    return d, raw, snapshot


REPORTS = {
    "daily_purchase_counts": lambda ev, c, f: daily.daily_purchase_counts(ev),
    "daily_top_resources": daily.daily_top_resources,
    "top_resources_for_day": lambda ev, c, f: daily.top_resources_for_day(ev, c, f, "2024-02-15"),
    "monthly_usage_by_country": lambda ev, c, f: monthly.monthly_usage_by_country(ev),
    "usage_for_month": lambda ev, c, f: monthly.usage_for_month(ev, "2024-02"),
    "monthly_top_resources": monthly.monthly_top_resources,
    "event_time_parts": lambda ev, c, f: events.event_time_parts(ev),
    "late_events": lambda ev, c, f: audits.late_events(ev),
    "daily_active_users_approx": lambda ev, c, f: approximate.daily_active_users_approx(ev),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_snapshot_report_equals_raw_report(spark, logs, name):
    d, raw, snapshot = logs
    cat, feed = T.resource_catalog(spark, d), T.category_feed(spark, d)
    want = REPORTS[name](raw, cat, feed).toPandas()
    got = REPORTS[name](snapshot, cat, feed).toPandas()
    assert len(want) > 0
    assert normalized_rows(got, list(want.columns)) == normalized_rows(want, list(want.columns))


def test_day_rerun_prunes_partitions_and_skips_dedup(spark, logs, capsys):
    d, _, snapshot = logs
    report = daily.top_resources_for_day(snapshot, T.resource_catalog(spark, d), T.category_feed(spark, d),
                                         "2024-02-15")
    report.explain(mode="formatted")
    text = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(date" in text and "2024-02-15" in text
    assert "Keys [1]: [eventId" not in text
