"""General operators on hand-made rows: copies, hot keys, ties, NULL groups, zero totals."""

from pyspark.sql import functions as F

from souk.operators.ranking import top_n_per_group
from souk.operators.shares import share_of_total
from souk.operators.upsert import replace_documents
from souk.operators.validation import EVENT_REQUEST, RESOURCE_REQUEST, classify_requests
from souk.operators.versions import current_events, latest_per_key
from souk.sources.tables import USAGE_EVENTS


def event(eid, gen, res="RES.1", user=None, use=None, et="2024-01-19T02:54:18-07:00",
          pt="2024-01-19T09:54:18+00:00", country="GB", dur=25, price=1.0):
    return (eid, et, pt, res, user, use, country, dur, price, gen)


def test_current_events_latest_generation_copies_once_and_user_fallback(spark):
    rows = [event("e1", 1, res="A", user="USR.1"), event("e1", 3, res="B", use="USR.9"),
            event("e1", 3, res="B", use="USR.9"), event("e1", 2, res="C"),
            event("e2", 5, user="USR.2", use="USR.3")]
    cur = current_events(spark.createDataFrame(rows, USAGE_EVENTS)).orderBy("eventId").collect()
    assert [(r.eventId, r.resourceId, r.userId, r.generation) for r in cur] == [
        ("e1", "B", "USR.9", 3), ("e2", "RES.1", "USR.2", 5)]
    again = current_events(spark.createDataFrame(rows, USAGE_EVENTS))
    assert again.count() == 2


def test_latest_per_key_with_a_hot_key(spark):
    # One key holds most rows; the aggregate still returns its single latest row.
    hot = spark.range(0, 50_000).select(F.lit("hot").alias("k"), F.col("id").alias("seq"),
                                        (F.col("id") * 2).alias("v"))
    cold = spark.range(0, 100).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"),
                                      F.col("id").alias("seq"), F.col("id").alias("v"))
    out = {r.k: r.v for r in latest_per_key(hot.unionByName(cold), "k", "seq").collect()}
    assert out["hot"] == 99_998 and out["k7"] == 7 and len(out) == 101


def test_top_n_keeps_ties_and_null_groups(spark):
    rows = [("d", "c1", f"r{i}", 100 - i) for i in range(12)]
    rows += [("d", "c2", f"s{i}", 5) for i in range(12)]
    rows += [("d", None, "u1", 3), ("d", None, "u2", 1)]
    df = spark.createDataFrame(rows, "date string, cat string, res string, n long")
    out = top_n_per_group(df, ["date", "cat"], "n", 10).collect()
    c1 = sorted(r.position for r in out if r.cat == "c1")
    assert c1 == list(range(1, 11))
    assert sorted(r.position for r in out if r.cat == "c2") == [1] * 12
    assert {(r.res, r.position) for r in out if r.cat is None} == {("u1", 1), ("u2", 2)}


def test_share_of_total_null_groups_and_zero_totals(spark):
    rows = [("m", "A", "GB", 150), ("m", "A", "IT", 50), ("m", "B", "GB", 100), ("m", None, None, 100),
            ("z", "A", "GB", 0), ("z", "B", "GB", 0), ("n", "A", "GB", None)]
    df = spark.createDataFrame(rows, "month string, res string, country string, d int")
    out = {(r.month, r.res, r.country): r for r in
           share_of_total(df, "month", "res", "country", "d", "rel").collect()}
    a_gb = out[("m", "A", "GB")]
    assert a_gb.usagePercentTotal == (200 / 400) * 100 and a_gb.rel == (150 / 250) * 100
    assert a_gb.totalDurationInSec == 200 and out[("m", "A", "IT")].totalDurationInSec == 200
    assert out[("m", None, None)].rel == 100.0
    assert out[("z", "A", "GB")].usagePercentTotal is None and out[("z", "A", "GB")].rel is None
    assert out[("n", "A", "GB")].totalDurationInSec is None and out[("n", "A", "GB")].usagePercentTotal is None
    gb = [r.rel for k, r in out.items() if k[0] == "m" and k[2] == "GB"]
    assert abs(sum(gb) - 100) < 1e-9


def test_replace_documents_replaces_whole_record(spark):
    current = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "id string, name string, v int")
    repl = spark.createDataFrame([("b", None, 9), ("c", "z", 3)], "id string, name string, v int")
    out = sorted(tuple(r) for r in replace_documents(current, repl, "id").collect())
    assert out == [("a", "x", 1), ("b", None, 9), ("c", "z", 3)]


def test_event_request_reasons_and_partition(spark):
    # Made-up request bodies for the test, some deliberately broken.
    full = ('{"eventId": "e1", "eventTime": "t", "processTime": "p", "resourceId": "r", "userId": "u", '
            '"countryCode": "c", "duration": 1, "itemPrice": 2.5}')
    bodies = [full, full.replace('"userId"', '"useId"'), full.replace('"e1"', "null"), "[]", "",
              full.replace('"duration": 1', '"duration": "1"').replace("}", ', "extra": {"a": 1}}'),
              full[:40]]
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                               "request_id long, received_at timestamp, body string")
    out = {r.request_id: r for r in classify_requests(df, EVENT_REQUEST).collect()}
    assert out[0].reason is None and out[0].duration == 1 and out[0].itemPrice == 2.5
    assert out[1].reason == "missing_keys" and out[1].missing_keys == ["userId"]
    assert out[2].reason == "null_key" and out[2].missing_keys == []
    assert out[3].reason == "malformed" and out[4].reason == "malformed" and out[6].reason == "malformed"
    assert out[5].reason is None and out[5].duration is None


def test_resource_key_must_be_a_string(spark):
    # Made-up resource requests for the test.
    base = '"name": "n", "categoryId": "CAT.001", "providerId": "PRO.1", "promotion": 1'
    bodies = ['{"id": "RES.1", %s}' % base, '{"id": 7, %s}' % base, '{"id": null, %s}' % base]
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                               "request_id long, received_at timestamp, body string")
    out = {r.request_id: r for r in classify_requests(df, RESOURCE_REQUEST).collect()}
    assert out[0].reason is None and out[0].promotion is None
    assert out[1].reason == "null_key" and out[2].reason == "null_key"


def test_equal_measures_share_a_rank_in_groups_of_any_size(spark):
    df = spark.range(20_000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 'even' END AS g", "CASE WHEN id < 19000 THEN 1 WHEN id < 19500 THEN NULL ELSE id END AS n")
    out = top_n_per_group(df, ["g"], "n", 3).groupBy("g", "position").count().collect()
    assert {tuple(r) for r in out} == {(g, p, 1) for g in ("even", None) for p in (1, 2, 3)}
    everything = top_n_per_group(df.where("id < 19500"), ["g"], "n", 2).groupBy("g", "position").count().collect()
    assert {tuple(r) for r in everything} == {(g, p, c) for g in ("even", None) for p, c in ((1, 9500), (2, 250))}
