"""Quality, likelihood, licence and neighbour operators: held-out accuracy, brute force and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from souk.llm.licences import licence_notices, other_lines
from souk.llm.neighbours import nearest_neighbours
from souk.llm.quality import isotonic, quality_scores
from souk.llm.recurrent import CLASS_OF, FREQUENT, WORD_CLASSES
from souk.llm.text_scores import text_scores
from tests.llm.corpora import SCHEMA, plain, shouted


def test_quality_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, plain(rng) if i % 3 else shouted(rng), "x") for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, None, "y"), (900, "", None), (901, "word " * 40000, "z")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(5, None), (7000, 1)], "doc_id long, quality int")
    got = quality_scores(docs, labels, F.col("doc_id") % 2 == 0).collect()
    assert len(got) == 303 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 2]
    assert sum((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held)
    assert quality_scores(docs.limit(0), labels, F.lit(True)).count() == 0
    assert quality_scores(docs, labels.limit(0), F.lit(True)).count() == 303


def test_isotonic_means_rise():
    got = isotonic(np.array([1, 0, 3, 2, 4]), np.array([2, 2, 4, 4, 4]))
    assert got.tolist() == [0.25, 0.25, 0.625, 0.625, 1.0]


def test_likelihoods(spark):
    rng = random.Random(1)
    rows = [(i, plain(rng), "x") for i in range(200)] + [(500, None, "y"), (None, "", "y"), (501, "Zzz zzz", None)]
    got = {r.doc_id: r for r in text_scores(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 150).collect()}
    counts = {}
    for _, text, _ in rows[:150]:
        for word in [*text.encode().lower().split(), b""]:
            counts[word] = counts.get(word, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    for doc, text, _ in rows:
        tokens = [*(text or "").encode().lower().split(), b""]
        r = got[doc]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        base = sum(np.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert abs(r.base_score - base) < 1e-6 * max(1, -base)
        assert r.score < 0
    held = [got[i] for i in range(150, 200)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 1.05
    empty = spark.createDataFrame([], SCHEMA)
    assert text_scores(empty, F.lit(True)).count() == 0
    assert text_scores(spark.createDataFrame(rows[:3], SCHEMA), F.lit(False)).where("n_known > 0").count() == 0


def test_a_thousand_words_have_an_output_of_their_own():
    assert FREQUENT >= 1000 and (CLASS_OF[:1000] < WORD_CLASSES).all()


def test_licence_notices(spark):
    rng = random.Random(1)
    notices = {1: "Released under the MIT License.", 2: "It is licensed under the Apache License, version 2.0, as stated.",
               3: "This work is licensed under the GNU General Public License, version 3."}
    rows = [(i, plain(rng) + "\n" + notices.get(i, "The licence of this house is public.") + "\n" + plain(rng), "x") for i in range(30)]
    got = {r.doc_id: r.notices for r in licence_notices(spark.createDataFrame([*rows, (50, None, ""), (51, "", "")], SCHEMA)).collect()}
    assert {i: [(n.line, n.family) for n in found] for i, found in got.items() if found} == {
        1: [(1, "MIT")], 2: [(1, "Apache-2.0")], 3: [(1, "GPL")]}
    assert len(got) == 32 and licence_notices(spark.createDataFrame([], SCHEMA)).count() == 0


def test_licence_notices_over_line_ends_and_side_by_side(spark):
    rng = random.Random(2)
    notices = [("This software is licensed under the\nApache License, Version 2.0.", [(2, "Apache-2.0")]),
               ("This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.", [(2, "CC-BY-NC")]),
               ("This work is licensed under the GNU\nGeneral Public License, version 3.", [(2, "GPL")]),
               ("Released under the MIT License. " + plain(rng) + " Licensed under the Apache License, Version 2.0.", [(2, "MIT"), (2, "Apache-2.0")])]
    rows = [(i, plain(rng) + "\n\n" + text + "\n\n" + plain(rng), "x") for i, (text, _) in enumerate(notices)]
    rows += [(i, plain(rng), "x") for i in range(10, 40)]
    got = {r.doc_id: [(n.line, n.family) for n in r.notices] for r in licence_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: want for i, (_, want) in enumerate(notices)} | {i: [] for i in range(10, 40)}


def test_other_licences_are_not_taken_for_known_ones(spark):
    rng = random.Random(4)
    notices = ["Licensed under the Eclipse Public License, Version 2.0.", "Licensed under the Educational Community License, Version 2.0.",
               "Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
               "Licensed under the Riverbend Community License, Version 2.0.", "Released under the Millstone license."]  # the last two are made up
    known = {"Licensed under the Apache Software License, Version 2.0.": "Apache-2.0", "Licensed under CC BY 4.0.": "CC-BY", "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
             "Licensed under the GNU Lesser General Public License.": "LGPL", "Released under the BSD license.": "BSD"}
    rows = [(i, plain(rng) + "\n" + text + "\n" + plain(rng), "x") for i, text in enumerate([*notices, *known])] + [(i, plain(rng), "x") for i in range(20, 60)]
    got = {r.doc_id: [n.family for n in r.notices] for r in licence_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: [] for i in [*range(len(notices)), *range(20, 60)]} | {i: [f] for i, f in enumerate(known.values(), len(notices))}


def test_lines_for_training_come_from_whole_texts(spark):
    rows = [(i, "\n".join(f"line {j} of {i}" for j in range(100)) + "\nLicence: none", "x") for i in range(20)]
    places = [int(line.split()[1]) for line in other_lines(spark.createDataFrame(rows, SCHEMA), "text", 400)]
    assert len(places) == 400 and all(sum(p // 25 == part for p in places) > 50 for part in range(4))


def test_neighbours_match_brute_force_in_a_small_table(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).round(3)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8),
                                                               (904, [1.0, 2.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0, top=5).orderBy("query_id", "rank").collect()
    scores = vectors @ vectors.T
    want = [(q, sorted((i for i in range(300) if i != q), key=lambda i: (-round(scores[q, i], 9), i))[:5]) for q in range(0, 300, 20)]
    assert [(r.query_id, r.vec_id) for r in got] == [(q, i) for q, ids in want for i in ids]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_found_among_many_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(60, 24))[rng.integers(60, size=20_000)] + rng.normal(size=(20_000, 24)) * .7).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 100 == 0, share=0.15).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    exact = vectors.astype(np.float64)
    for query in range(0, 20_000, 100):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(found[query].keys() & set(np.argsort(-scores)[:20].tolist()))
        assert len(found[query]) == 20 and all(abs(scores[i] - s) < 1e-9 for i, s in found[query].items())
    assert hits >= 0.9 * 20 * 200
