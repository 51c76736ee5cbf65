"""Ranked phrases against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from souk.llm.phrases import NEVER, collocations, sorted_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string"


def expected(docs, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang if lang is not None else "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= frequent[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1):
            rows.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def corpus(seed):
    rng = random.Random(seed)
    words = ["the", "The", "river", "old", "mill", "é", "É", "x" * 300, "a\xa0b", "\x0b", "runs"] + [f"w{i}" for i in range(40)]
    docs = [(" ".join(rng.choice(words[:1 + int(rng.random() ** 2 * len(words))]) + rng.choice(["", "", "", ",", ".\n", "\t"])
                      for _ in range(rng.randint(0, 120))), rng.choice(["en", "fr", None, "", "und"])) for _ in range(300)]
    same = "one very common passage of nine words, not more than that"
    return docs + [(same, "en")] * 150 + [("the " * 500, "fr"), (None, "en"), ("", None), ("Straße  STRASSE", "de")]


@pytest.mark.parametrize("suffixes", [100_000, 60])
def test_phrases_match_a_plain_count(spark, suffixes):
    docs = corpus(suffixes)
    frame = spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(docs)], SCHEMA).repartition(5)
    for least, best in ((5, 40), (20, 2000)):
        got = collocations(frame, least=least, best=best, suffixes_per_task=suffixes).collect()
        assert sorted(map(tuple, got)) == expected(docs, least, best)


def test_no_words_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, ""), (None, " . ", "en", "")], SCHEMA)).count() == 0


def test_sorting_finds_every_frequent_beginning():
    rng = np.random.default_rng(1)
    suffixes = rng.integers(0, 5, (4000, 5)).astype(np.int32)
    suffixes[:, 0] += 1
    suffixes[np.cumsum(suffixes == 0, axis=1) > 0] = 0
    many = rng.integers(1, 4, 4000).astype(np.int32)
    want = Counter()
    for row, n in zip(suffixes.tolist(), many.tolist(), strict=True):
        for k in range(2, 6):
            if row[k - 1]:
                want[tuple(row[:k])] += n
    for complete, least in ((2, 40), (NEVER, 1)):
        got = sorted_phrases(suffixes, np.full(4000, complete, np.uint8), many, 40)
        assert {tuple(suffixes[i, :k].tolist()): n for i, k, n in got} == {p: n for p, n in want.items() if n >= least}
