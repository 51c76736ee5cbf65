"""Hand-derived results of the three reports on a small event set.

Ten events, duration 25 each, all processed on 2024-01-19 in local month
2024-01: RES.000 four times from GB (-07:00) and twice from IT (-01:00),
RES.001 twice from each.
"""

import datetime

import pytest

from souk.plans.daily import daily_top_resources
from souk.plans.monthly import monthly_usage_by_country, monthly_usage_by_timezone
from souk.sources.tables import CATEGORY_FEED, RESOURCE_CATALOG, USAGE_EVENTS


@pytest.fixture()
def golden(spark):
    rows = []
    spec = [("RES.000", "GB", "-07:00", 4), ("RES.000", "IT", "-01:00", 2), ("RES.001", "GB", "-07:00", 2),
            ("RES.001", "IT", "-01:00", 2)]
    n = 0
    for res, country, off, count in spec:
        for _ in range(count):
            rows.append((f"e{n}", f"2024-01-19T02:54:18{off}", "2024-01-19T09:54:18+00:00", res, f"USR.{n}",
                         None, country, 25, 1.0, 1))
            n += 1
    events = spark.createDataFrame(rows, USAGE_EVENTS)
    catalog = spark.createDataFrame([("RES.000", "Res zero", "CAT.006", "PRO.1", False, None),
                                     ("RES.001", "Res one", "CAT.011", "PRO.2", True, None)], RESOURCE_CATALOG)
    feed = spark.createDataFrame([(FETCHED, [("t", "CAT.06", "Six", 0.1), ("t", "CAT.11", "Eleven", 0.2)])],
                                 CATEGORY_FEED)
    return events, catalog, feed

FETCHED = datetime.datetime(2024, 1, 2)


def test_daily_top_resources(golden):
    events, catalog, feed = golden
    got = sorted(tuple(r) for r in daily_top_resources(events, catalog, feed).collect())
    assert got == [(1, "2024-01-19", "CAT.006", "Six", "RES.000", "Res zero"),
                   (1, "2024-01-19", "CAT.011", "Eleven", "RES.001", "Res one")]


@pytest.mark.parametrize("report", [monthly_usage_by_country, monthly_usage_by_timezone])
def test_usage_shares(golden, report):
    events, _, _ = golden
    got = {(r[1], r[2]): (r[3], r[4], r[5]) for r in report(events).collect()}
    gb = "GB" if report is monthly_usage_by_country else "-07:00"
    it = "IT" if report is monthly_usage_by_country else "-01:00"
    assert got[("RES.000", gb)] == (60.0, (100 / 150) * 100, 150)
    assert got[("RES.000", it)] == (60.0, 50.0, 150)
    assert got[("RES.001", gb)][0] == 40.0 and abs(got[("RES.001", gb)][1] - 100 / 3) < 1e-9
    assert got[("RES.001", it)] == (40.0, 50.0, 100)
