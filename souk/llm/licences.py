"""Finds licence notices in documents with a trained paragraph classifier.

Paragraphs, which end at blank lines, are read in overlapping windows of words that each
hold the longest notice, so that line ends inside a notice do not matter. A softmax regression
over hashed word n-grams names the licence family of a passage, or none. It is trained on notice templates, with words left out
and other text around them, against notices of other licences and lines of the corpus itself. Its weights are sparse, so ordinary text costs one
table look-up a word. Its confidence is calibrated on lines kept apart from the fit, and a
family counts only if enough of one of its templates stands in the passage. A window with a
notice is searched for its place, and what lies before and after it for further ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.stores import first_rows
from souk.llm.wordhash import batches, mix, text_words

# Public notice wordings by licence family.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache 2.0 license.",
                   "you may not use this file except in compliance with the License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Released under the GPL license."],
    "LGPL": ["Licensed under the GNU Lesser General Public License."],
    "AGPL": ["Licensed under the GNU Affero General Public License."],
    "BSD": ["Released under the BSD license.", "Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC0": ["Released under CC0 1.0.", "dedicated to the public domain under the CC0 1.0 Universal dedication"],
}
# Licences of other families, which notices name in the same words.
OTHER_LICENCES = [
    "Eclipse Public License, Version 2.0", "Educational Community License, Version 2.0", "Common Development and Distribution License, Version 1.0",
    "European Union Public Licence, Version 1.2", "Open Software License, Version 3.0", "SIL Open Font License, Version 1.1", "Boost Software License, Version 1.0",
    "Artistic License 2.0", "Microsoft Public License", "ISC License", "zlib License", "Unlicense", "PostgreSQL License", "Python Software Foundation License",
    "GNU Free Documentation License, Version 1.3", "Open Database License 1.0", "Business Source License 1.1", "Server Side Public License, Version 1",
    "CC BY-ND 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "terms of our own commercial license, all rights reserved"]
OTHER_NOTICES = [f"{start} {name}." for name in OTHER_LICENCES for start in ("Licensed under the", "This work is released under the", "licensed under")]
FAMILIES = list(TEMPLATES)
BUCKETS, LONGEST_GRAM, VARIANTS = 1 << 16, 3, 60
LENGTHS = sorted({len(t.split()) for templates in TEMPLATES.values() for t in templates})
STEP = LENGTHS[-1] + LENGTHS[-1] // 3  # words that neighbouring windows share, and half of a window
PARAGRAPH, WORD = re.compile(rb"\S[^\n]*(?:\n[^\S\n]*\S[^\n]*)*"), re.compile(rb"\S+")
PLAIN = bytes((b + 32 if 65 <= b <= 90 else b) if chr(b).isalnum() or b >= 128 or b == 10 else 32 for b in range(256))


def line_grams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the word n-grams in each text, the text of each, and whether it is a single word."""
    words, bounds = text_words([(t or b"").translate(PLAIN) for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    grams, owners, value = [], [], np.zeros(len(words), np.uint64)
    for n in range(LONGEST_GRAM):
        if n < len(words):
            value = mix(value[:len(words) - n] * np.uint64(31) + words[n:])
            whole = owner[:len(words) - n] == owner[n:]
            grams.append(value[whole] >> np.uint64(48))
            owners.append(owner[:len(words) - n][whole])
    if not grams:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    single = np.concatenate([np.full(len(g), n == 0) for n, g in enumerate(grams)])
    return np.concatenate(grams).astype(np.int64), np.concatenate(owners), single


class Classifier:
    def __init__(self, other_lines: list[bytes]):
        """Fit on variants of the templates and on ``other_lines``, which are taken to hold no notice."""
        random = np.random.default_rng(3)
        texts, labels = [], []
        for family, templates in enumerate(TEMPLATES.values()):
            for template in templates:
                parts = template.encode().split()
                for variant in range(VARIANTS):
                    kept = [w for w in parts if variant == 0 or random.random() > 0.08]
                    around = other_lines[random.integers(len(other_lines))].split()[:30] if other_lines and variant % 3 == 2 else []
                    cut = int(random.integers(len(around) + 1))
                    texts.append(b" ".join([*around[:cut], *kept, *around[cut:]]))
                    labels.append(family)
        others = [notice.encode() for notice in OTHER_NOTICES for _ in range(VARIANTS // 3)]
        labels = np.array(labels + [len(FAMILIES)] * (len(other_lines) + len(others)))
        texts += others + other_lines
        kept_apart = np.arange(len(texts)) % 4 == 3
        self.sets = [[set(line_grams([t.encode()])[0].tolist()) for t in templates] for templates in TEMPLATES.values()]
        # What tells a template from the notices of all other licences.
        elsewhere = [set(line_grams([n.encode() for n in OTHER_NOTICES])[0].tolist()).union(
            *(s for other, sets in enumerate(self.sets) if other != family for s in sets)) for family in range(len(FAMILIES))]
        self.telling = [[s - elsewhere[family] for s in sets] for family, sets in enumerate(self.sets)]
        self.weights = np.zeros((BUCKETS, len(FAMILIES)))
        # Only n-grams of templates can speak for a family; all others have no weight.
        self.active = np.zeros(BUCKETS, bool)
        self.active[list(set().union(*(s for sets in self.sets for s in sets)))] = True
        self.bias, self.sharpness = np.full(len(FAMILIES), -4.0), 1.0
        grams, owner, _ = line_grams(texts)
        known = self.active[grams]
        grams, owner = grams[known], owner[known]
        truth = np.eye(len(FAMILIES) + 1)[labels]
        weight = np.where(kept_apart, 0, 1 / np.maximum(1, np.bincount(labels, minlength=len(FAMILIES) + 1))[labels])[:, None]
        for _ in range(300):
            error = (self._chances(grams, owner, len(texts)) - truth)[:, :-1] * weight
            step = np.zeros_like(self.weights)
            np.add.at(step, grams, error[owner])
            self.weights -= 1.0 * step + 1e-4 * self.weights
            self.bias -= 1.0 * error.sum(axis=0)
        best = []
        for sharpness in (0.25, 0.5, 1.0, 2.0, 4.0):  # temperature with the best likelihood on the lines kept apart
            self.sharpness = sharpness
            chances = self._chances(grams, owner, len(texts))[kept_apart]
            best.append((-np.log(chances[np.arange(len(chances)), labels[kept_apart]] + 1e-9).mean(), sharpness))
        self.sharpness = min(best)[1]

    def _chances(self, grams: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """The probability of each family and, last, of none."""
        logits = np.zeros((texts, len(FAMILIES) + 1))
        np.add.at(logits, (owner[:, None], np.arange(len(FAMILIES))), self.weights[grams])
        logits[:, :-1] = (logits[:, :-1] + self.bias) * self.sharpness
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    def families(self, passages: list[bytes], sure: float) -> list[tuple[int, int, float]]:
        """(passage, likeliest family, its probability) of each passage that probably holds a notice."""
        grams, owner, single = line_grams(passages)
        known = self.active[grams]
        # A notice has more than scattered words in common with a template.
        some = np.unique(owner[known & ~single])
        if not len(some):
            return []
        place = np.full(len(passages), -1)
        place[some] = np.arange(len(some))
        used = known & (place[owner] >= 0)
        chances = self._chances(grams[used], place[owner[used]], len(some))
        return [(int(some[i]), family := int(chances[i, :-1].argmax()), float(chances[i, family]))
                for i in np.flatnonzero(1 - chances[:, -1] >= sure)]

    def _shares(self, passages: list[bytes], family: int | None = None) -> list[float]:
        """The largest share of a template that each passage has: of any, or of those of ``family`` whose telling
        n-grams it has at least half of."""
        grams, owner, _ = line_grams(passages)
        order = np.argsort(owner, kind="stable")
        own = np.split(grams[order], np.searchsorted(owner[order], np.arange(1, len(passages))))
        if family is None:
            templates = [(t, set()) for sets in self.sets for t in sets]
        else:
            templates = list(zip(self.sets[family], self.telling[family], strict=True))
        return [max(len(t.intersection(g)) / len(t) if 2 * len(telling.intersection(g)) >= len(telling) else 0.0 for t, telling in templates)
                for g in map(np.ndarray.tolist, own)]

    def notices(self, words: list[bytes], sure: float, alike: float) -> list[tuple[int, int, str, float, float]]:
        """(first word, end, family, probability, share of the best template found) of each notice among ``words``."""
        spans = [(i, min(i + n, len(words))) for n in LENGTHS for i in range(max(1, len(words) - n + 1))]
        shares = self._shares([b" ".join(words[i:j]) for i, j in spans]) if words else [0.0]
        share = max(shares)
        if share < alike:
            return []
        start, end = max((s for s, x in zip(spans, shares, strict=True) if x == share), key=lambda s: (s[1] - s[0], -s[0]))
        while end - start > 1 and self._shares([b" ".join(words[start + 1:end])])[0] >= share:
            start += 1
        while end - start > 1 and self._shares([b" ".join(words[start:end - 1])])[0] >= share:
            end -= 1
        notice, found = b" ".join(words[start:end]), []
        for _, family, chance in self.families([notice], sure):
            share = self._shares([notice], family)[0]
            if share >= alike:
                found.append((start, end, FAMILIES[family], chance, share))
        after = [(i + end, j + end, *rest) for i, j, *rest in self.notices(words[end:], sure, alike)]
        return [*self.notices(words[:start], sure, alike), *found, *after]


def other_lines(docs: DataFrame, text_col: str, sample: int) -> list[bytes]:
    """At most ``sample`` lines that name no licence, from any place in the texts, chosen by a hash."""
    lines = (docs.select(F.crc32(F.col(text_col).cast("binary")).alias("of"), F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
                 .where((F.trim("line") != "") & ~F.lower("line").contains("licen")))
    chosen = lines.select(F.xxhash64("line", "of", "at").alias("hash"), F.substring("line", 1, 2000).alias("line"))
    return [r["line"].encode() for r in first_rows(chosen, ["hash", "line"], sample)]


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sure: float = 0.5,
                    alike: float = 0.6, sample: int = 6000) -> DataFrame:
    """Every row's id with ``notices``: an array of (line from 0, family, probability, similarity, text).

    Every paragraph of every text is classified, whatever its line ends. A passage counts if the probability that
    it is a notice is at least ``sure`` and at least ``alike`` of a template's n-grams of the predicted family occur
    in it. ``line`` is where it begins and ``text`` the passage as written; a paragraph may have several.
    The training also uses ``sample`` lines without a notice from anywhere in the texts.
    Null and empty texts have an empty array; ids may be null or repeated.
    """
    model = Classifier(other_lines(docs, text_col, sample))
    kind = docs.schema[id_col].dataType.simpleString()
    item = pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()),
                      ("similarity", pa.float64()), ("text", pa.string())])

    def scan(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(1).to_pylist()
            for start, end in batches(texts, 1 << 20):
                windows, places, found = [], [], [[] for _ in range(start, end)]
                for own, text in enumerate(texts[start:end]):
                    for paragraph in PARAGRAPH.finditer(text or b""):
                        words = paragraph[0].split()
                        for first in range(0, max(1, len(words) - STEP), STEP):
                            windows.append(b" ".join(words[first:first + 2 * STEP]))
                            places.append((own, paragraph.start(), paragraph.end(), first))
                met = {}
                for at, _, _ in model.families(windows, sure):
                    own, begin, stop, first = places[at]
                    met.setdefault((own, begin, stop), []).extend(
                        (i + first, j + first, *rest) for i, j, *rest in model.notices(windows[at].split(), sure, alike))
                for (own, begin, stop), notices in met.items():
                    text, kept = texts[start + own], []
                    # Of a notice that two windows share, the more complete finding stays.
                    for notice in sorted(notices, key=lambda n: (-n[4], n[0])):
                        if all(notice[1] <= k[0] or k[1] <= notice[0] for k in kept):
                            kept.append(notice)
                    spans = [w.span() for w in WORD.finditer(text, begin, stop)] if kept else []
                    for i, j, family, chance, share in sorted(kept):
                        found[own].append({"line": text.count(b"\n", 0, spans[i][0]), "family": family, "probability": chance,
                                           "similarity": share, "text": text[spans[i][0]:spans[j - 1][1]].decode("utf-8", "replace")})
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(found, pa.list_(item))],
                                                 names=["id", "notices"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
                .mapInArrow(scan, f"id {kind}, notices array<struct<line:int,family:string,probability:double,similarity:double,text:string>>")
                .withColumnRenamed("id", id_col))
