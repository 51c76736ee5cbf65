"""Finds the phrases whose words stand together far more often than their parts' frequencies suggest.

Every word with the four words after it is a suffix. Suffixes are dealt to tasks by their leading
words, so that a task holds every occurrence of the phrases that begin with them. There a multikey
three-way quicksort splits the pointers to the suffixes by one word after another: those equal in their
first words are one phrase, and their number is its count. Parts with fewer suffixes than a phrase needs
are left unsorted.

Two small tables keep the shuffle small and even. Word pairs that are too rare cut a suffix short, since no
frequent phrase holds one. Suffixes that begin with a pair too common for one task are dealt by more of
their words, and equal ones are counted before they travel; their phrases' counts are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.stores import salted_join, stored
from souk.llm.wordhash import batches, hash_words, mix

LONGEST = 5
LEAST = 100
BEST = 2000
SUFFIXES = 300_000  # about as many as one task sorts
FILTER_BITS = 1 << 26
CHUNK = 16 << 20  # bytes of text that are looked at together
NEVER = 99
UNKNOWN_LANGUAGE = "und"
# ASCII letters in lower case; marks that end a piece become line ends, tabs become spaces.
_READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 6 + b" ")
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some texts in their order: a 64-bit code of language and word, and the piece it stands in."""

    def __init__(self, texts: list[bytes], languages: list[str]):
        self.data = b"\n".join(texts).translate(_READ)
        codes, self.starts = hash_words(self.data)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        self.document = np.searchsorted(begins, self.starts, "right") - 1
        seeds = hash_words(b" ".join(b"=" + name.encode().hex().encode() for name in languages))[0]
        self.codes = mix(codes ^ seeds[self.document]) | np.uint64(1)  # 0 stands for no word
        raw = np.frombuffer(self.data, np.uint8)
        self.piece = np.searchsorted(np.flatnonzero((raw >= 10) & (raw <= 13)), self.starts)

    def pairs(self) -> np.ndarray:
        """A code of each word with the next; 0 where a piece ends between them."""
        joined = mix(self.codes[:-1] * _STEP + self.codes[1:]) | np.uint64(1)
        joined[self.piece[:-1] != self.piece[1:]] = 0
        return np.append(joined, np.uint64(0)) if len(self.codes) else joined


def _chunks(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    for batch in rows:
        texts, languages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for start, end in batches(texts, CHUNK):
            yield Words(texts[start:end], languages[start:end]), languages[start:end]


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, languages in _chunks(rows):
        codes, first, counts = np.unique(words.codes, return_index=True, return_counts=True)
        raw = np.frombuffer(words.data, np.uint8)
        gaps = np.append(np.flatnonzero((raw == 32) | ((raw >= 9) & (raw <= 13))), len(raw))
        starts = words.starts[first]
        ends = gaps[np.searchsorted(gaps, starts)]
        for i in range(0, len(codes), 100_000):
            spans = zip(starts[i:i + 100_000].tolist(), ends[i:i + 100_000].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([languages[d] for d in words.document[first[i:i + 100_000]].tolist()], pa.string()),
                 pa.array([words.data[a:b].decode() for a, b in spans], pa.string()),
                 pa.array(codes[i:i + 100_000].view(np.int64)), pa.array(counts[i:i + 100_000])],
                names=["lang", "word", "code", "n"])


def _count_pairs(rows: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for words, _ in _chunks(rows):
        known = _in_filter(frequent, words.codes)
        pairs = words.pairs()
        pairs = pairs[(pairs > 0) & known & np.append(known[1:], False)]
        codes, counts = np.unique(pairs, return_counts=True)
        for i in range(0, len(codes), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(codes[i:i + 100_000].view(np.int64)), pa.array(counts[i:i + 100_000])],
                                             names=["code", "n"])


def _filter_bits(codes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with one bit set for every code. Other codes may share a set bit."""
    place = F.pmod(F.shiftrightunsigned("code", 1), F.lit(FILTER_BITS))
    maps = codes.select(place.alias("p")).groupBy(F.expr("p div 32768").alias("part")).agg(
        F.bitmap_construct_agg(F.col("p") % 32768).alias("bits"))
    found = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part, bits in maps.collect():
        found[part] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def _in_filter(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = (codes >> np.uint64(1)) & np.uint64(FILTER_BITS - 1)  # the lowest bit is always set
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _suffixes(rows: Iterator[pa.RecordBatch], frequent: np.ndarray, common: np.ndarray, tasks: int) -> Iterator[pa.RecordBatch]:
    """Blocks of suffixes for each task, with a list of the block's words and numbers in their place."""
    for words, _ in _chunks(rows):
        pairs = words.pairs()
        going_on = (pairs > 0) & _in_filter(frequent, pairs)
        shared = np.isin(pairs, common)
        at = np.flatnonzero(going_on)
        suffixes = np.zeros((len(at), LONGEST), np.uint64)
        suffixes[:, 0] = words.codes[at]
        open_, crowded = np.ones(len(at), bool), np.ones(len(at), bool)
        route, complete = words.codes[at], np.full(len(at), NEVER, np.uint8)
        for k in range(1, LONGEST):
            before = np.minimum(at + k - 1, len(pairs) - 1)
            open_ = open_ & going_on[before]
            suffixes[open_, k] = words.codes[at[open_] + k]
            route = np.where(open_ & crowded, mix(route * _STEP + suffixes[:, k]), route)
            settled = open_ & crowded & ~shared[before]
            complete[settled] = k + 1
            crowded = crowded & ~settled
        many = np.ones(len(at), np.int32)
        repeated = np.flatnonzero(complete == NEVER)
        if len(repeated):  # equal suffixes of common pairs travel once
            _, first, counts = np.unique(route[repeated], return_index=True, return_counts=True)
            keep = complete < NEVER
            keep[repeated[first]], many[repeated[first]] = True, counts
            suffixes, route, complete, many = suffixes[keep], route[keep], complete[keep], many[keep]
        task = (route % np.uint64(tasks)).astype(np.int64)
        order = np.argsort(task, kind="stable")
        bounds = np.searchsorted(task[order], np.arange(tasks + 1))
        for t in np.flatnonzero(np.diff(bounds)).tolist():
            own = order[bounds[t]:bounds[t + 1]]
            names, numbers = np.unique(suffixes[own], return_inverse=True)
            parts = [names, numbers.astype("<u2" if len(names) < 1 << 16 else "<u4").ravel(), complete[own], many[own]]
            yield pa.RecordBatch.from_arrays([pa.array([t]), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                                             names=["task", "words", "numbers", "complete", "many"])


def sorted_phrases(suffixes: np.ndarray, complete: np.ndarray, many: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(a suffix, length, count) of every phrase of two words or more that ``suffixes`` begin with.

    A suffix is a row of word numbers, 0 after its end, and stands for ``many`` equal ones. Multikey three-way
    quicksort: a range of pointers whose suffixes share their first words is split into those whose next word is
    smaller than, equal to and greater than that of the middle one. ``complete`` is the length from which on a
    suffix's phrases are all here: shorter ones are given with any count, the others from ``least`` on.
    """
    pointers = np.arange(len(suffixes))
    ranges = [(0, len(pointers), 0)]
    while ranges:
        start, end, depth = ranges.pop()
        part = pointers[start:end]
        if many[part].sum() < least and complete[part].max(initial=0) <= max(depth + 1, 2):
            continue
        words = suffixes[part, depth]
        middle = words[len(words) // 2]
        smaller, equal = words < middle, words == middle
        same = part[equal]
        low, high = start + int(smaller.sum()), end
        pointers[start:end] = np.concatenate([part[smaller], same, part[~(smaller | equal)]])
        high = low + len(same)
        if start < low:
            ranges.append((start, low, depth))
        if high < end:
            ranges.append((high, end, depth))
        if middle:
            count = int(many[same].sum())
            if depth and (count >= least or complete[same[0]] > depth + 1):
                yield int(same[0]), depth + 1, count
            if depth + 1 < suffixes.shape[1]:
                ranges.append((low, high, depth + 1))


def _sort_task(least: int):
    def run(blocks: pa.Table) -> pa.Table:
        parts = []
        for names, numbers, complete, many in zip(*(blocks.column(c).to_pylist() for c in ("words", "numbers", "complete", "many")), strict=True):
            names = np.frombuffer(names, np.uint64)
            numbers = np.frombuffer(numbers, "<u2" if len(names) < 1 << 16 else "<u4").reshape(-1, LONGEST)
            parts.append((names, numbers, np.frombuffer(complete, np.uint8), np.frombuffer(many, np.int32)))
        names = np.unique(np.concatenate([np.zeros(1, np.uint64), *(p[0] for p in parts)]))  # 0 comes first: no word
        suffixes = np.concatenate([np.searchsorted(names, p[0]).astype(np.int32)[p[1]] for p in parts])
        found = list(sorted_phrases(suffixes, np.concatenate([p[2] for p in parts]), np.concatenate([p[3] for p in parts]), least))
        return pa.table({"phrase": pa.array([names[suffixes[i, :k]].astype(">u8").tobytes() for i, k, _ in found], pa.binary()),
                         "a": pa.array([c for _, _, c in found], pa.int64())})
    return run


def _key(code: str) -> Column:
    """A code as eight bytes, as phrases hold it."""
    return F.unhex(F.lpad(F.hex(code), 16, "0"))


def _words_of(first: Column | int, count: Column | int) -> Column:
    """``count`` words of the column ``phrase`` (eight bytes each) from the one numbered ``first``, from 0."""
    return F.substring("phrase", F.lit(first) * 8 + 1, F.lit(count) * 8)


def frequent_phrases(docs: DataFrame, least: int, suffixes_per_task: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Of ``docs`` (text as bytes, lang): (lang, n) counts of all words, (part, times, lang, word) of frequent ones,
    and (phrase, a) of frequent phrases of two words or more. Phrases are their words' keys in a row."""
    words = stored(docs.mapInArrow(_count_words, "lang string, word string, code long, n long")
                       .groupBy("lang", "word", "code").agg(F.sum("n").alias("times")), "phrase_words")
    frequent = words.where(F.col("times") >= least)
    known = _filter_bits(frequent)
    pairs = stored(docs.mapInArrow(lambda rows: _count_pairs(rows, known), "code long, n long")
                       .groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase_pairs")
    total = pairs.agg(F.sum("n")).first()[0] or 0
    # There are at most as many of these as tasks that sort.
    common = pairs.where(F.col("n") > suffixes_per_task).select("code").collect()
    common = np.array([r.code for r in common], np.int64).view(np.uint64)
    tasks, going_on = int(total // suffixes_per_task) + 1, _filter_bits(pairs)
    blocks = docs.mapInArrow(lambda rows: _suffixes(rows, going_on, common, tasks),
                             "task long, words binary, numbers binary, complete binary, many binary")
    phrases = (blocks.groupBy("task").applyInArrow(_sort_task(least), "phrase binary, a long")
                     .groupBy("phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least))
    return (words.groupBy("lang").agg(F.sum("times").alias("n")),
            frequent.select(_key("code").alias("part"), "times", "lang", "word"), stored(phrases, "phrases"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, best: int = BEST,
                 suffixes_per_task: int = SUFFIXES) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are runs of characters other than spaces and tabs, with ASCII letters in lower case; phrases have two to
    five and never run across one of ``.,;:!?`` or a line end. Everything is counted within a language, null being
    ``und``: ``n`` words in all and ``a`` occurrences of the phrase, overlapping ones too. Cutting the phrase in
    two, of which one part occurs ``l`` and the other ``r`` times, scores ``floor(1000 * a * n / (l * r))``, exactly;
    the lowest-scoring cut counts, the first of equal ones. Phrases with fewer than ``least`` occurrences are left
    out, and those that only ever occur inside one longer phrase. Equal scores are ordered by ``a``, then by the
    phrase. Null and empty texts have no words; repeated rows count each time; other columns are not read.

    Words are told apart by 64-bit codes: that any two of ten million share one has a chance of 5 in a million.
    """
    rows = docs.select(F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "UTF-8").alias("text"),
                       F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    totals, words, phrases = frequent_phrases(rows, least, suffixes_per_task)
    size = (F.octet_length("phrase") / 8).cast("int")

    # Only phrases of one more word need a look: those of two more cannot occur more often.
    longer = phrases.where(size > 2)
    inner = (longer.select(_words_of(0, size - 1).alias("phrase"), F.col("a").alias("longer"))
                   .unionByName(longer.select(_words_of(1, size - 1).alias("phrase"), F.col("a").alias("longer")))
                   .groupBy("phrase").agg(F.max("longer").alias("longer")))
    own = phrases.join(inner, "phrase", "left").where("longer IS NULL OR longer < a").select("phrase", "a")

    parts = phrases.select(F.col("phrase").alias("part"), F.col("a").alias("times")).unionByName(words.select("part", "times"))
    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    for name, first, count in (("l", 0, F.col("k")), ("r", F.col("k"), size - F.col("k"))):
        cuts = salted_join(cuts.withColumn("part", _words_of(first, count)), parts.withColumnRenamed("times", name), ["part"],
                           F.col("phrase"), "inner").drop("part")
    cuts = salted_join(cuts.withColumn("part", _words_of(0, 1)), words.select("part", "lang"), ["part"], F.col("phrase"),
                       "inner").drop("part").join(totals, "lang")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    score = F.call_function("div", wide["a"] * wide["n"] * 1000, wide["l"] * wide["r"])
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
                  .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("*", "cut.*"))

    order = [F.desc("score"), F.desc("a")]
    leading = (scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
                     .where(F.col("place") <= best))  # equals of the last one too, until the phrases' texts tell them apart
    spelled = (leading.select("phrase", F.posexplode(F.transform(F.sequence(F.lit(0), size - 1), lambda i: _words_of(i, 1))).alias("i", "part")))
    texts = (salted_join(spelled, words.select("part", "word"), ["part"], F.col("phrase"), "inner")
             .groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("words"))
             .select("phrase", F.array_join("words.word", " ").alias("text")))
    ranked = leading.join(texts, "phrase").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text")).cast("long"))
    return (ranked.where(F.col("rank") <= best)
                  .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))
