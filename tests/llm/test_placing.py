"""Shards and dated URL lists, checked against plain Python on small made-up rows."""

import datetime
import zlib

from souk.llm.sharding import balanced_shards, granted, propagated
from souk.llm.url_lists import listed_captures

DAY = datetime.datetime(2024, 1, 1)


def test_shards_are_even_and_keep_copies_together(spark):
    texts = ["hot"] * 40 + ["pair a", "pair a", "pair b", "pair b", None, ""] + [f"alone {i}" for i in range(60)]
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    got = balanced_shards(docs, 4).collect()
    assert len(got) == len(texts)
    shards = [[r for r in got if r.shard == s] for s in range(4)]
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    for own in shards:
        assert sorted(r.slot for r in own) == list(range(len(own)))
    where = lambda text: {r.shard for r in got if r.text_crc32 == zlib.crc32(text.encode())}
    assert len(where("hot")) == 2 and len(where("pair a")) == len(where("pair b")) == len(where("")) == 1
    assert balanced_shards(docs.limit(0)).count() == 0
    assert balanced_shards(docs.limit(3)).count() == 3


def test_shards_of_a_table_without_single_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i % 400}") for i in range(800)], "doc_id long, text string")
    got = balanced_shards(docs, 8).collect()
    assert sorted(r.doc_id for r in got) == list(range(800))
    assert [sum(r.shard == s for r in got) for s in range(8)] == [100] * 8
    assert len({(r.text_crc32, r.shard) for r in got}) == 400


def test_full_shards_swap_rows_until_texts_are_together(spark):
    texts = spark.createDataFrame([(f"text {i}", 2 + i % 3) for i in range(600)], "key string, n long")
    room = [450] * 4
    places = propagated(texts, room).collect()
    assert [sum(p.rows for p in places if p.shard == s) for s in range(4)] == room
    rows = {}
    for p in places:
        rows[p.key] = rows.get(p.key, 0) + p.rows
    assert rows == {f"text {i}": 2 + i % 3 for i in range(600)}
    assert len(places) < 660  # few texts are left in pieces; dealt at random, they begin in about 1,350


def test_moves_are_granted_up_to_room_and_leaving_rows():
    assert granted({(0, 1): [5, 5], (1, 0): [5, 1]}, [0, 0]) == {(0, 1): 1, (1, 0): 1}
    assert granted({(0, 1): [5, 5]}, [0, 7]) == {(0, 1): 1}
    assert granted({(0, 1): [1], (1, 2): [1], (2, 0): [1]}, [0, 0, 0]) == {(0, 1): 1, (1, 2): 1, (2, 0): 1}
    assert granted({}, [0, 3]) == {}


def test_captures_meet_the_entry_of_their_time(spark):
    day = lambda n: DAY + datetime.timedelta(days=n)
    entries = [("bad.org", "spam", day(5)), ("bad.org", "adult", day(10)), ("bad.org", None, day(20)), ("x.bad.org", None, day(1)),
               ("deep.x.bad.org", "phish", day(2)), (None, "spam", day(1)), ("Org", "tld", day(25)), ("bad.org", "spam", day(5))]
    captures = [("http://bad.org/a", 4), ("https://user@WWW.bad.org:80/a?b#c", 5), ("http://x.bad.org", 12), ("http://bad.org", 20),
                ("http://deep.x.bad.org./", 30), ("http://notbad.org", 12), ("no url", 12), (None, 12), ("http://bad.org", None), ("http://bad.org", 26)]
    rows = [(u, None if n is None else day(n), "old") for u, n in captures]
    table = spark.createDataFrame(rows, "url string, fetched_at timestamp, category string")
    got = listed_captures(table, spark.createDataFrame(entries, "domain string, category string, listed_at timestamp")).collect()
    want = {captures[0]: None, captures[1]: "spam", captures[2]: "adult", captures[3]: None, captures[4]: "phish", captures[5]: None,
            captures[6]: None, captures[7]: None, captures[8]: None, captures[9]: "tld"}
    assert {(r.url, r.fetched_at and (r.fetched_at - DAY).days): r.category for r in got} == want
    assert all(r.blocked == (r.category is not None) for r in got)
    assert listed_captures(table.limit(0), spark.createDataFrame(entries, "domain string, category string, listed_at timestamp")).count() == 0
