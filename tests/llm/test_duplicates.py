"""Near and exact duplicates against brute force, on small made-up texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from souk.llm.components import components
from souk.llm.exact_duplicates import exact_duplicates
from souk.llm.near_duplicates import near_duplicates
from souk.llm.stores import salted_join

SCHEMA = "doc_id long, text string, row string"


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_classes(rows):
    """Class ids by comparing all pairs."""
    label = {d: d for d, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in rows:
            for b, y in rows:
                s, t = shingles(x), shingles(y)
                if s and t and label[a] != label[b] and len(s & t) >= 0.8 * len(s | t):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def made_up_corpus():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows = []
    for base in range(12):
        words = [word() for _ in range(rng.choice([3, 40, 150]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            if len(copy) > 20 and rng.random() < 0.8:
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_near_duplicates_match_brute_force(spark):
    rows = made_up_corpus()
    got = near_duplicates(spark.createDataFrame([(d, t, "x") for d, t in rows], SCHEMA)).collect()
    want = brute_classes(rows)
    assert {r.doc_id: r.class_id for r in got} == want
    assert sorted(r.doc_id for r in got if r.stays) == sorted(set(want.values()))
    assert all(r.row == "x" for r in got)


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(str(i) for i in range(60000))
    rows = [(1, None, None), (2, "", "b"), (None, "one two", "c"), (3, "one  two", "d"), (3, "one  two", "d"), (4, long, "e"),
            (5, long + " end", "f")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 7
    assert sorted((r.class_id, r.class_size) for r in got) == [(1, 1), (2, 1), (3, 3), (3, 3), (3, 3), (4, 2), (4, 2)]
    assert sorted(r.doc_id for r in got if r.stays) == [1, 2, 3, 4]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("copies", [3, 2500])
def test_exact_duplicates(spark, copies):
    rows = [(i + 10, "a \t b", "x") for i in range(copies)] + [(5, "a b", None), (6, "a b ", "y"), (7, None, "z"), (8, "", "z"),
                                                               (None, "alone", "w"), (9, "twice", "v"), (9, "twice", "v")]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    groups = {}
    for r in got:
        text = re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        groups.setdefault(text, []).append(r)
    for text, members in groups.items():
        assert sum(r.kept for r in members) == 1, text
        ids = [r.doc_id for r in members if r.doc_id is not None]
        assert {(r.keep_id, r.group_size) for r in members} == {(min(ids, default=None), len(members))}
        assert next(r for r in members if r.kept).doc_id == min(ids, default=None)


def test_exact_duplicates_of_nothing(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_near_copies_among_unrelated_very_long_texts(spark):
    words = "array_join(cast(sequence(id % 13 * 600000, id % 13 * 600000 + 599999) AS array<string>), ' ')"
    docs = spark.range(0, 14, 1, 14).selectExpr("id AS doc_id", f"concat({words}, if(id = 13, ' end', '')) AS text")
    got = near_duplicates(docs).select("doc_id", "class_id").collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i for i in range(13)} | {13: 0}


def test_few_near_copies_among_many_pages_with_a_common_part(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(7))
    common = [word() for _ in range(304)]
    own = [[word() for _ in range(50)] for _ in range(1000)]
    copied = {1000 + i: 100 * i + 3 for i in range(8)}
    own += [own[i][:18] + [word() for _ in range(32)] for i in copied.values()]
    texts = [" ".join(common + o) for o in own]
    similarity = lambda a, b: len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert similarity(texts[0], texts[1]) < 0.8 <= min(similarity(texts[a], texts[b]) for a, b in copied.items())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert got == {i: copied.get(i, i) for i in range(1008)}


def test_links_count_all_similar_texts(spark):
    rng = random.Random(5)
    base, texts = [f"w{i}" for i in range(150)], []
    for _ in range(240):
        copy = list(base)
        for _ in range(rng.choice([1, 1, 2, 3])):
            copy[rng.randrange(len(copy))] = f"n{rng.random()}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[0]])], SCHEMA)
    sets = [shingles(t) for t in texts]
    want = [sum(s is not t and len(s & t) >= 0.8 * len(s | t) for t in sets) for s in sets]
    got = {r.doc_id: r.links for r in near_duplicates(docs).collect()}
    assert got == dict(enumerate([*want, want[0]]))


def test_no_table_as_long_as_the_documents_is_broadcast(spark, capsys):
    texts = [" ".join(f"w{i // 2}-{j}" for j in range(12)) for i in range(40)]
    classes = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA))
    assert {r.doc_id: r.class_id for r in classes.collect()} == {i: i - i % 2 for i in range(40)}
    classes.explain()
    links = spark.createDataFrame([(i, i % 7) for i in range(20)], "a long, b long")
    salted_join(links, links.groupBy("b").count(), ["b"], F.col("a")).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "BroadcastHashJoin" not in plans
