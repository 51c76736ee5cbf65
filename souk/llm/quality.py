"""Document quality from text statistics: kernel ridge regression with calibrated scores.

Random Fourier features approximate a Gaussian kernel over each text's statistics. Every
partition sums its part of the normal equations, Spark adds the parts, and the solution of
one small linear system gives a raw score. Isotonic regression on labelled rows that the
fit did not see turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from souk.llm.stores import stored
from souk.llm.wordhash import batches, text_words

FEATURES = 256
BINS = 2000
# Bytes by kind: lower case, upper case, digits, spaces, line ends, full stops, commas, ! and ?, symbols, other marks, non-ASCII.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".", b",", b"!?",
         b"#$%&*@^~|<>{}[]\\_=+/", b"\"'()-:;`", bytes(range(128, 256))]
KIND = np.full(256, len(KINDS), np.uint8)
for _i, _members in enumerate(KINDS):
    KIND[list(_members)] = _i
STATISTICS = len(KINDS) + 7


def _kinds(text: bytes) -> np.ndarray:
    counts = np.zeros(len(KINDS) + 1, np.int64)
    for at in range(0, len(text), 1 << 20):
        counts += np.bincount(KIND[np.frombuffer(text[at:at + (1 << 20)], np.uint8)], minlength=len(counts))
    return counts


def statistics(texts: list[bytes | None]) -> np.ndarray:
    """One row of ``STATISTICS`` numbers per text; an empty or null text has zeros."""
    texts = [t or b"" for t in texts]
    kinds = np.array([_kinds(t) for t in texts]).reshape(len(texts), -1)
    size = np.array([len(t) for t in texts])
    words, bounds = text_words(texts)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), count)
    order = np.lexsort((words, owner))
    same = np.concatenate([[False], (words[order][1:] == words[order][:-1]) & (owner[1:] == owner[:-1])]) if len(words) else np.zeros(0, bool)
    repeated = np.bincount(owner[same], minlength=len(texts)) if len(words) else np.zeros(len(texts))
    some, letters = np.maximum(count, 1), kinds[:, 0] + kinds[:, 1] + kinds[:, 10]
    lines, stops = kinds[:, 4] + 1, kinds[:, 5] + kinds[:, 7] + 1
    return np.column_stack([kinds[:, :-1] / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(count), letters / some / 10,
                            repeated / some, np.log1p(count / lines), np.log1p(count / stops), kinds[:, 3] / some]) * (size > 0)[:, None]


def _measure(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        texts = batch.column(1).to_pylist()
        for start, end in batches(texts):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start),
                                              pa.array(statistics(texts[start:end]).tolist(), pa.list_(pa.float64()))],
                                             names=["id", "stats"])


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``positives / totals``, weighted by ``totals``."""
    blocks: list[list[float]] = []
    for hits, total in zip(positives, totals, strict=True):
        blocks.append([hits, total, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            hits, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + hits, blocks[-1][1] + total, blocks[-1][2] + n]
    return np.concatenate([np.full(int(n), hits / total) for hits, total, n in blocks])


class Model:
    """Random features of standardised statistics, their weights, and the calibration of the raw score."""

    def __init__(self, means: np.ndarray, spreads: np.ndarray):
        random = np.random.default_rng(11)
        self.means, self.spreads = means, np.where(spreads > 1e-9, spreads, 1.0)
        self.turns = random.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FEATURES))
        self.shifts = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.levels: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.means) / self.spreads, -8, 8)
        return np.column_stack([np.cos(scaled @ self.turns + self.shifts) * np.sqrt(2 / FEATURES), np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -0.5, 1.5)

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = self.raw(stats)
        return np.clip(raw, 0, 1) if self.levels is None else np.interp(raw, *self.levels)


def _stats_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column("stats").to_pylist(), np.float64).reshape(-1, STATISTICS)


def fit(labelled: DataFrame, ridge: float = 0.001) -> Model:
    """Fit on all rows of ``labelled`` (stats, label 0/1, calibrates boolean); without rows every score is 0."""
    one = labelled.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)], F.count(F.lit(1))).first()
    if not one[-1]:
        return Model(np.zeros(STATISTICS), np.ones(STATISTICS))
    model, width = Model(np.array(one[:STATISTICS]), np.array(one[STATISTICS:-1])), FEATURES + 2

    def equations(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in rows:
            wide = np.column_stack([model.features(_stats_matrix(batch)), batch.column("label").to_numpy(zero_copy_only=False)])
            total += wide.T @ wide
        for line in range(width):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width, line)), pa.array(np.arange(width)), pa.array(total[line])],
                                             names=["i", "j", "value"])

    sums = np.zeros((width, width))
    parts = labelled.where("NOT calibrates").select("stats", "label").mapInArrow(equations, "i long, j long, value double")
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():  # one row for each pair of features
        sums[i, j] = value
    count = max(1.0, sums[-2, -2])
    model.weights = np.linalg.solve(sums[:-1, :-1] + ridge * count * np.eye(FEATURES + 1) / FEATURES + 1e-9 * np.eye(FEATURES + 1), sums[:-1, -1])

    def raw_bins(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            bins = np.floor((model.raw(_stats_matrix(batch)) + 0.5) * (BINS / 2)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("label")], names=["bin", "label"])

    bins = (labelled.where("calibrates").select("stats", "label").mapInArrow(raw_bins, "bin long, label double")
                    .groupBy("bin").agg(F.sum("label"), F.count(F.lit(1))).orderBy("bin").collect())
    if bins:
        at, hits, totals = (np.array(x, float) for x in zip(*bins, strict=True))
        model.levels = (at + 0.5) / (BINS / 2) - 0.5, isotonic(hits, totals)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, learns_from, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Every row of ``docs`` with ``score``: the probability (0 to 1) that its text is of good quality.

    Learns from the labels (0 or 1, by id) of rows that ``learns_from``, a condition on the id, selects.
    A third of them, by a hash of the id, calibrates the scores. Only the text enters a score: equal texts
    have equal scores, and null and empty texts share one. Null labels and labels for unknown ids are
    ignored; an id with several labels counts with their mean. Rows without an id are scored too.
    An existing column ``score`` is replaced.
    """
    docs = docs.drop("score")
    kind = docs.schema[id_col].dataType.simpleString()
    stats = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).where("id IS NOT NULL").mapInArrow(
        _measure, f"id {kind}, stats array<double>")
    known = (labels.where(F.col(label_col).isin(0, 1)).where(learns_from)
                   .groupBy(F.col(id_col).alias("id")).agg(F.avg(label_col).alias("label")))
    labelled = stored(stats.join(known, "id").select("stats", "label", (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).alias("calibrates")),
                      "labelled")
    model, place = fit(labelled), docs.columns.index(text_col)

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Statistics are taken again here: that costs less than to store and join them to whole documents."""
        for batch in rows:
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            scores = [model.score(statistics(texts[a:b])) for a, b in batches(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
