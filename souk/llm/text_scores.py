"""Language-model scores of whole texts: a gated recurrent network over exact word counts.

Word counts cover all training texts. The network is trained by rounds: each partition
continues from the shared weights on its own texts, and Spark averages the results by
their numbers of tokens. Frequent words are predicted by the network one by one; rarer
words share a symbol per ending, and their counts divide that symbol's probability.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.recurrent import ENDINGS, FREQUENT, PARAMETERS, Network, first_weights, run_texts
from souk.llm.stores import first_rows, free_name, stored

#: Words, by falling count, whose counts every task holds; rarer words meet theirs in a join.
HELD_WORDS, HELD_LENGTH = 150_000, 64
DISTINCT = 200_000
ROUNDS = 2
END = b""


def words(text: bytes | None) -> list[bytes]:
    """The text's words, with A to Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def _count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batches() -> Iterator[pa.RecordBatch]:
        some, counts = list(seen), list(seen.values())
        for at in range(0, len(some), 50_000):
            part = some[at:at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()), pa.array(list(map(ending, part)), pa.int32()),
                                              pa.array(counts[at:at + 50_000], pa.int64())], names=["word", "ending", "n"])
        seen.clear()

    seen: Counter[bytes] = Counter()
    for batch in rows:
        for text in batch.column(0):
            seen.update(words(text.as_py()))
            if len(seen) > DISTINCT:
                yield from batches()
    yield from batches()


def text_scores(docs: DataFrame, learns, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the log10-probability that the language model gives its text.

    Learns from the rows that ``learns`` (a condition) selects. A text is its words (runs of characters
    between ASCII white space, A to Z in lower case) and an end; a null text has the end alone.
    Added columns: ``n_tokens``, ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (by word counts alone, with 0.1 added to each count and one unknown word) and ``score``.

    To the network, unknown words with the same ending class are one outcome. Equal texts can differ in the
    last digits of a score. Without training rows all words are unknown. Columns with the names of the
    added ones are replaced.
    """
    row = free_name(docs, "row")
    docs = stored(docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
                      .withColumn(row, F.monotonically_increasing_id()), "documents")
    texts = docs.select(F.col(row).alias("row"), F.col(text_col).cast("binary").alias("text"),
                        F.coalesce(learns, F.lit(False)).alias("learns"))
    counts = stored(texts.where("learns").select("text").mapInArrow(_count, "word binary, ending int, n long")
                         .groupBy("word", "ending").agg(F.sum("n").alias("n")), "counts")
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    held = first_rows(counts.where(F.octet_length("word") <= HELD_LENGTH), [F.desc("n"), "word"], HELD_WORDS)
    frequent = {bytes(r["word"]): i for i, r in enumerate(held[:FREQUENT])}
    # Rarer words by ending: tokens and distinct words.
    rare = np.zeros((ENDINGS, 2))
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        rare[r["ending"]] = r["n"], r["words"]
    for r in held[:FREQUENT]:
        rare[r["ending"]] -= r["n"], 1
    symbol_counts = np.concatenate([[r["n"] for r in held[:FREQUENT]], np.zeros(FREQUENT - len(frequent)), rare[:, 0]])
    shares = np.log10(rare[:, 0] + 0.1 * (rare[:, 1] + 1))
    index = {bytes(r["word"]): i for i, r in enumerate(held)}
    symbol_of = np.array([frequent.get(w, FREQUENT + ending(w)) for w in index], np.uint16)
    log_count = np.log10(np.array([r["n"] for r in held]) + 0.1)
    shared = docs.sparkSession.sparkContext.broadcast((index, symbol_of, log_count, shares))
    start = int(symbol_of[index[END]]) if END in index else FREQUENT + ending(END)

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Symbols of each text, its words without a held count, and what its other words add to the scores."""
        find, symbol, logs, share = shared.value
        find, share = find.get, np.concatenate([np.zeros(FREQUENT), share])
        for batch in rows:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                columns = list(zip(*(coded_text(t.as_py(), find, symbol, logs, share) for t in part.column("text")), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("learns"), pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.list_(pa.binary())), pa.array(columns[3], pa.float64()), pa.array(columns[4], pa.float64())],
                    names=["row", "learns", "symbols", "n_tokens", "rest", "logs", "inner"])

    def coded_text(text: bytes | None, find, symbol: np.ndarray, logs: np.ndarray, share: np.ndarray) -> tuple:
        tokens = words(text)
        found = np.fromiter(map(find, tokens, repeat(-1)), np.int32, len(tokens))
        held, rest = found >= 0, [tokens[i] for i in np.flatnonzero(found < 0)]
        codes = np.empty(len(tokens), np.uint16)
        codes[held], codes[~held] = symbol[found[held]], [FREQUENT + ending(w) for w in rest]
        own = logs[found[held]]
        return codes.tobytes(), len(tokens), rest, own.sum(), own[codes[held] >= FREQUENT].sum() - share[codes].sum()

    coded = stored(texts.select("row", "learns", "text").mapInArrow(
        encode, "row long, learns boolean, symbols binary, n_tokens long, rest array<binary>, logs double, inner double"), "symbols")

    weights = first_weights(symbol_counts)
    for turn in range(ROUNDS):
        part = coded.where("learns").where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == turn).select("row", "symbols")
        weights = _trained(part, weights, start)

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pairs(run_texts(Network(weights), _symbols(rows), start))

    passed = coded.select("row", "symbols").mapInArrow(score, "row long, network double")
    rest = (coded.select("row", F.explode("rest").alias("word")).join(counts.select("word", "n"), "word", "left")
                 .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rest_logs"),
                                     F.count(F.when(F.col("n").isNull(), 1)).alias("unknown")))
    sums = coded.select("row", "n_tokens", "logs", "inner").join(passed, "row").join(rest, "row", "left")
    more = F.coalesce("rest_logs", F.lit(0.0))
    total = float(np.log10(train_tokens + 0.1 * (distinct + 1)))
    scored = sums.select(F.col("row").alias(row), "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
                         F.lit(train_tokens).cast("long").alias("train_tokens"),
                         (F.col("logs") + more - F.col("n_tokens") * total).alias("base_score"),
                         (F.col("network") / float(np.log(10)) + F.col("inner") + more).alias("score"))
    return docs.join(scored, row).drop(row)


def _symbols(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in rows:
        for key, symbols in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            yield key, np.frombuffer(symbols.as_py(), np.uint16)


def _pairs(scores: Iterator[tuple[int, float]]) -> Iterator[pa.RecordBatch]:
    ready = []
    for pair in scores:
        ready.append(pair)
        if len(ready) == 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*ready, strict=True)], names=["row", "network"])
            ready = []
    if ready:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*ready, strict=True)], names=["row", "network"])


def _trained(coded: DataFrame, weights: np.ndarray, start: int) -> np.ndarray:
    """The mean of the weights that each partition reaches from ``weights``, by its tokens."""
    def train(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, tokens = Network(weights, learns=True), 0

        def counted() -> Iterator[tuple[int, np.ndarray]]:
            nonlocal tokens
            for key, symbols in _symbols(rows):
                tokens += len(symbols)
                yield key, symbols

        for _ in run_texts(network, counted(), start):
            pass
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(PARAMETERS)), pa.array(network.flat * float(tokens), pa.float64()),
                                              pa.array(np.full(PARAMETERS, tokens))], names=["i", "value", "tokens"])

    rows = (coded.mapInArrow(train, "i long, value double, tokens long").groupBy("i")
                 .agg((F.sum("value") / F.sum("tokens")).alias("value")).collect())  # one row for each parameter
    out = weights.copy()
    for i, value in rows:
        out[i] = value
    return out
