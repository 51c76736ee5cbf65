"""Reports on use at the same time, baskets, catalog versions, settled months and users, on rows worked out by hand.

All events and requests are made up for the tests.
"""

import datetime
import json
import random
from collections import Counter

import pytest

from souk.operators.intervals import by_hour
from souk.plans.baskets import basket_pairs, bought_together
from souk.plans.catalog_history import sales_per_catalog_version
from souk.plans.concurrency import peak_concurrent_usage, shared_accounts
from souk.plans.customers import customer_profiles, forget_inactive_users, user_retention
from souk.operators.groups import linked_groups
from souk.sources.tables import REQUESTS, RESOURCE_CATALOG, USAGE_EVENTS, USER_REGISTRY

UTC = datetime.timezone.utc


def log(spark, *events):
    """Events given as the fields that matter, each with an id of its own unless given."""
    rows = []
    for i, e in enumerate(events):
        rows.append(tuple({"eventId": f"e{i}", "generation": 1, "resourceId": "R", "userId": "u", "countryCode": "DE", "duration": 60,
                           "eventTime": "2024-01-10T10:00:00Z", "processTime": "2024-01-10T10:00:00+00:00"}.__or__(e).get(c)
                          for c in USAGE_EVENTS.names))
    return spark.createDataFrame(rows, USAGE_EVENTS)


def at(text):
    return datetime.datetime.fromisoformat(text).astimezone().replace(tzinfo=None)


def use(time, seconds, **more):
    return {"eventTime": time, "duration": seconds} | more


def test_peaks_per_day(spark):
    events = log(spark, use("2024-01-10T23:00:00Z", 7200), use("2024-01-11T00:30:00+01:00", 1800), use("2024-01-11T00:00:00Z", 60),
                 use("2024-01-10T23:30:00.5Z", 1), use("2024-01-10T23:30", 9), use(None, 9), use("2024-01-10T23:30:00Z", 0),
                 use("2024-01-31T10:00:00Z", 10, resourceId=None), use("2024-01-31T10:00:10Z", 10, resourceId=None),
                 use("2024-02-28T12:00:00Z", 2 * 86400, resourceId="long"))
    got = {(r.date, r.resourceId): (r.peak, r.peak_at) for r in peak_concurrent_usage(events).collect()}
    assert got == {
        ("2024-01-10", "R"): (3, at("2024-01-10T23:30:00.500000+00:00")), ("2024-01-11", "R"): (2, at("2024-01-11T00:00:00+00:00")),
        ("2024-01-31", None): (1, at("2024-01-31T10:00:00+00:00")), ("2024-02-28", "long"): (1, at("2024-02-28T12:00:00+00:00")),
        ("2024-02-29", "long"): (1, at("2024-02-29T00:00:00+00:00")), ("2024-03-01", "long"): (1, at("2024-03-01T00:00:00+00:00"))}


def test_a_hot_resource_peaks_as_counted_second_by_second(spark):
    rng, level = random.Random(1), Counter()
    events = []
    for _ in range(3000):
        start, length = rng.randint(0, 86_000), rng.randint(1, 400)
        events.append(use((datetime.datetime(2024, 1, 10) + datetime.timedelta(seconds=start)).isoformat() + "Z", length))
        level.update(range(start, min(start + length, 86_400)))
    most = max(level.values())
    first = min(s for s, n in level.items() if n == most)
    row = peak_concurrent_usage(log(spark, *events)).where("date = '2024-01-10'").first()
    assert (row.peak, row.peak_at) == (most, at("2024-01-10T00:00:00+00:00") + datetime.timedelta(seconds=first))


def test_shared_accounts(spark):
    events = log(spark, use("2024-01-10T10:00:00Z", 100), use("2024-01-10T10:00:50Z", 100, countryCode=" de"), use("2024-01-10T10:01:00Z", 30, countryCode="FR"),
                 use("2024-01-10T11:01:10+01:00", 10, countryCode="GB"), use("2024-01-10T23:59:50Z", 20), use("2024-01-11T00:00:00Z", 20, countryCode="FR"),
                 use("2024-01-10T10:00:00Z", 60, userId="calm"), use("2024-01-10T10:01:00Z", 60, userId="calm", countryCode="FR"),
                 use("2024-01-10T10:00:00Z", 60, userId="calm", countryCode=" "), use("2024-01-10T10:00:00Z", 60, userId=None, countryCode="FR"))
    assert [tuple(r) for r in shared_accounts(events).collect()] == [("u", 40.0, at("2024-01-10T10:01:00+00:00"), 3)]


def test_intervals_are_swept_by_the_hour_in_tasks_that_follow_their_number(spark):
    hour = 3_600_000_000
    used = spark.createDataFrame([("u", hour - 5, 3 * hour), (None, 7, 8)], "userId string, start long, end long")
    cut = by_hour(used, ["userId"], events=20_000_000)
    assert {tuple(r) for r in cut.select("userId", "hour", "start", "end").collect()} == {
        ("u", 0, hour - 5, hour), ("u", 1, hour, 2 * hour), ("u", 2, 2 * hour, 3 * hour), (None, 0, 7, 8)}
    assert cut.rdd.getNumPartitions() == 100


def test_use_that_is_shared_for_hours(spark):
    events = log(spark, use("2024-01-10T09:30:00Z", 9000), use("2024-01-10T10:15:00Z", 9000, countryCode="FR"), use("2024-01-10T11:00:00Z", 3600, countryCode="GB"))
    assert [tuple(r) for r in shared_accounts(events).collect()] == [("u", 6300.0, at("2024-01-10T10:15:00+00:00"), 3)]


def test_pairs_of_a_basket_are_counted_in_tasks_that_follow_their_number(spark):
    items = spark.createDataFrame([("u", "2024-01-10", f"r{i:03d}") for i in range(200)], "userId string, date string, resourceId string")
    pairs = basket_pairs(items, per_task=100)
    assert pairs.rdd.getNumPartitions() == 199  # for 19,900 pairs
    assert pairs.where("baskets = 1 AND resourceId < otherResourceId").count() == pairs.count() == 19_900


@pytest.mark.parametrize("block", [1000, 3])
def test_bought_together(spark, block):
    rng = random.Random(block)
    events = [{"userId": "all", "resourceId": f"r{i:02d}"} for i in range(30)] + [{"userId": "all", "resourceId": "r01"}] * 5
    events += [{"userId": f"u{rng.randint(0, 9)}", "resourceId": f"r{rng.randint(0, 12):02d}", "processTime": f"2024-01-1{rng.randint(0, 3)}"} for _ in range(150)]
    events += [{"userId": "alone", "resourceId": "single"}, {"userId": None}, {"resourceId": None}, {"processTime": None}]
    sets = {}
    for e in events:
        e = {"userId": "u", "resourceId": "R", "processTime": "2024-01-10T"} | e
        if None not in e.values():
            sets.setdefault((e["userId"], e["processTime"][:10]), set()).add(e["resourceId"])
    single = Counter(r for s in sets.values() for r in s)
    pairs = Counter((a, b) for s in sets.values() for a in s for b in s if a != b)
    want = {(a, i, b, n, single[a], single[b]) for a in single
            for i, (n, b) in enumerate(sorted(((n, b) for (x, b), n in pairs.items() if x == a), key=lambda x: (-x[0], x[1]))[:10], 1)}
    assert {tuple(r) for r in bought_together(log(spark, *events), block=block).collect()} == want


def test_sales_belong_to_the_version_in_force(spark):
    def when(hour):
        return datetime.datetime(2024, 1, 10, hour)

    def request(i, hour, **document):
        return (i, when(hour), json.dumps({"id": "R", "name": "n", "categoryId": "C", "providerId": "P", "promotion": False} | document))
    catalog = spark.createDataFrame([("R", "stored", "C", "P", None, when(8)), ("quiet", "q", None, None, None, when(8))], RESOURCE_CATALOG)
    requests = spark.createDataFrame([request(2, 12, name="b"), request(1, 10, name="a"), request(3, 12, name="c"), request(0, 8, name="instead"),
                                      (9, when(9), "{")], REQUESTS)
    sold = [("09:59:59Z", 1.0), ("10:00:00Z", 2.0), ("12:30:00+01:00", None), ("12:00:00Z", 4.0), ("07:00:00Z", 8.0), ("12:00:00", 16.0)]
    events = log(spark, *[{"processTime": f"2024-01-10T{t}", "itemPrice": p} for t, p in sold], *[{"processTime": "2024-01-10T13:00:00Z", "itemPrice": 1.0}] * 500)
    got = {(r.id, r.name, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.events, r.revenue)
           for r in sales_per_catalog_version(events, catalog, requests).collect()}
    assert got == {("R", "instead", 8, 10, 1, 1.0), ("R", "a", 10, 12, 2, 2.0), ("R", "c", 12, None, 501, 504.0), ("quiet", "q", 8, None, 0, None)}


def test_retention(spark):
    months = [("a", "2023-12"), ("a", "2024-02"), ("a", "2024-02"), ("b", "2023-12"), ("c", "2024-02"), ("d", "2024-00"), (None, "2024-01")]
    events = log(spark, *[{"userId": u, "eventTime": f"{m}-05T00:00:00Z"} for u, m in months], {"userId": None, "useId": "b", "eventTime": "2024-02-01"})
    assert {tuple(r) for r in user_retention(events).collect()} == {
        ("2023-12", "2023-12", 0, 2, 2), ("2023-12", "2024-02", 2, 2, 2), ("2024-02", "2024-02", 0, 1, 1)}


def test_inactive_users_are_forgotten_in_all_versions(spark):
    events = log(spark, {"eventId": "a", "userId": "quiet"}, {"eventId": "a", "userId": "quiet"}, {"eventId": "b", "userId": None, "useId": "busy"},
                 {"eventId": "c", "userId": "busy", "processTime": "2024-03-25T00:00:00Z"}, {"eventId": "d", "userId": "moved", "processTime": "2024-04"},
                 {"eventId": "d", "userId": "busy", "generation": 2}, {"eventId": "e", "userId": "undated", "processTime": None})
    once = forget_inactive_users(events, "2024-03-25")
    assert {(r.eventId, r.generation, r.userId, r.useId) for r in once.collect()} == {
        ("a", 1, None, None), ("b", 1, None, "busy"), ("c", 1, "busy", None), ("d", 1, None, None), ("d", 2, "busy", None), ("e", 1, None, None)}
    assert once.count() == 6
    assert sorted(map(str, forget_inactive_users(once, "2024-03-25").collect())) == sorted(map(str, once.collect()))


def test_profiles_join_linked_ids_and_emails(spark):
    registry = spark.createDataFrame([(" Ann@X ", "Ann", 1, None), ("ann@x", "Ann", 1, None), ("lone@x", None, None, None)], USER_REGISTRY)
    links = [("ANN@x\u2003", "u9"), ("ann2@x", "u9"), ("ann2@x", "u1"), ("new@x", 7), ("É@x", "silent")]
    bodies = [json.dumps({"email": e, "name": "n", "age": 3, "id": i}) for e, i in links] + ['{"email":"no@x","id":"lost"}']
    requests = spark.createDataFrame([(i, datetime.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)], REQUESTS)
    events = log(spark, {"userId": "u1", "itemPrice": 2.0}, {"userId": "u9", "itemPrice": None, "processTime": "2024-02-01T"},
                 {"userId": None, "useId": "u1", "itemPrice": 3.0}, {"userId": "other"}, {"userId": None})
    assert {tuple(r) for r in customer_profiles(events, registry, requests).collect()} == {
        ("u1", "ann2@x", 2, 2, 3, 5.0, "2024-02-01"), (None, "lone@x", 0, 1, 0, None, None), (None, "new@x", 0, 1, 0, None, None),
        ("silent", "é@x", 1, 1, 0, None, None), ("other", None, 1, 0, 1, None, "2024-01-10")}


def test_long_chains_are_one_group(spark):
    rng = random.Random(2)
    order = list(range(80))
    rng.shuffle(order)
    chain = [(order[i], order[i + 1]) for i in range(59)] + [(order[i], order[i + 1]) for i in range(60, 79)]
    got = {r.member: r.leader for r in linked_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {m: min(part) for part in (order[:60], order[60:]) for m in part}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0
