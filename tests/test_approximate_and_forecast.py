"""Approximate reports within their stated error, and the forecast against plain sums and a held-out month."""

import math

import pytest
from pyspark.sql import functions as F

from souk.plans import approximate, daily, monthly
from souk.plans.monthly import monthly_events
from souk.sources import tables as T


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def events(request, spark, data_root):
    return T.usage_events(spark, f"{data_root}/{request.param}")


def test_daily_active_users_within_five_percent(events):
    exact = {r.date: (r.users, r.events) for r in daily.daily_active_users(events).collect()}
    approx = approximate.daily_active_users_approx(events).collect()
    assert len(approx) == len(exact)
    for r in approx:
        users, n = exact[r.date]
        assert r.events == n and abs(r.users_estimate - users) <= 0.05 * users


def test_distinct_users_per_resource_within_five_percent(events):
    exact = monthly_events(events, ["userId", "resourceId"]).groupBy("month", "resourceId").agg(
        F.countDistinct("userId").alias("u"), F.count(F.lit(1)).alias("n"))
    want = {(r.month, r.resourceId): (r.u, r.n) for r in exact.collect()}
    got = approximate.distinct_users_per_resource_approx(events).collect()
    assert len(got) == len(want)
    for r in got:
        u, n = want[(r.month, r.resourceId)]
        assert r.events == n and abs(r.users_estimate - u) <= 0.05 * u


def test_quantiles_within_rank_tolerance(events):
    durations = monthly_events(events, ["resourceId", "duration"]).where(F.col("duration").isNotNull()) \
        .groupBy("month", "resourceId").agg(F.sort_array(F.collect_list("duration")).alias("d"))
    sorted_values = {(r.month, r.resourceId): r.d for r in durations.collect()}
    for r in approximate.duration_quantiles_approx(events).collect():
        values = sorted_values[(r.month, r.resourceId)]
        n = len(values)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [k + 1 for k, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= tol for k in ranks), (r, p)


def test_exact_percentiles_are_nearest_rank(events):
    durations = monthly_events(events, ["resourceId", "duration"]).where(F.col("duration").isNotNull()) \
        .groupBy("month", "resourceId").agg(F.sort_array(F.collect_list("duration")).alias("d"))
    sorted_values = {(r.month, r.resourceId): r.d for r in durations.collect()}
    for r in monthly.resource_duration_percentiles(events).collect():
        values = sorted_values[(r.month, r.resourceId)]
        assert r.p50 == values[math.ceil(0.5 * len(values)) - 1]
        assert r.p90 == values[math.ceil(0.9 * len(values)) - 1]


def test_heavy_hitters_bounds(events):
    counts = monthly_events(events, ["resourceId"]).groupBy("month", "resourceId").count().collect()
    per_month = {}
    for r in counts:
        per_month.setdefault(r.month, {})[r.resourceId] = r["count"]
    got = {(r.month, r.resourceId): r for r in approximate.heavy_hitter_resources(events).collect()}
    for month, by_res in per_month.items():
        total = sum(by_res.values())
        for res, f in by_res.items():
            if f >= 0.01 * total:
                assert (month, res) in got
            if f < 0.005 * total:
                assert (month, res) not in got
    for (month, res), r in got.items():
        total = sum(per_month[month].values())
        assert r.month_events == total and abs(r.events_estimate - per_month[month][res]) <= 0.005 * total
