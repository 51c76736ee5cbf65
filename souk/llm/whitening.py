"""Whitens embeddings: their leading principal components, each scaled to unit variance.

Covariances come from variances alone (polarisation): the variance of the sum of two
dimensions is the sum of their variances and twice their covariance. Spark therefore only
adds up squares, of every dimension and of every sum of two, centred first and in exact
integers. The driver gets one number for each pair of dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.stores import stored

STEPS = 64
COMPONENTS = 16
# Directions with less than this part of the whole variance are constant up to rounding, and have no unit variance.
FLAT = 1e-12
EXACT = pa.decimal128(38)
ROWS = 4096


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` numbers each, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def square_sums(values: np.ndarray, axis: int) -> np.ndarray:
    """Exact sums of squares; numbers that 64 bits might not hold are Python's own."""
    most = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))
    if most ** 2 * values.shape[axis] >= 1 << 62:
        values = values.astype(object)
    return (values * values).sum(axis)


def _pair_squares(middle: np.ndarray):
    """Sums of squares of each centred dimension (first = second) and of each sum of two."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(middle)
        totals = np.zeros((width, width), object)
        for batch in rows:
            for start in range(0, batch.num_rows, ROWS):
                x = matrix(batch.column(0).slice(start, ROWS), width) - middle
                for i in range(width):
                    sums = x[:, i:] + x[:, i:i + 1]
                    sums[:, 0] = x[:, i]
                    totals[i, i:] += square_sums(sums, 0)
        first, second = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), pa.array(second, pa.int32()),
                                          pa.array([Decimal(int(t)) for t in totals[first, second]], EXACT)],
                                         names=["first", "second", "squares"])
    return run


def _project(middle: np.ndarray, rest: np.ndarray, n: int, axes: np.ndarray):
    """Each vector's exact deviation and its whitened components; ``middle + rest / n`` is the mean."""
    shift = np.array([r / n for r in rest.tolist()])

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                x = matrix(part.column(1), len(middle)) - middle
                wide = n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) >= 1 << 62
                deviation = square_sums((x.astype(object) if wide else x) * n - rest, 1)
                held = [Decimal(int(d)) if d < 10 ** 38 else None for d in deviation]
                white = (x - shift) @ axes
                ends = np.arange(0, white.size + 1, axes.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(held, EXACT),
                                                  pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))],
                                                 names=["id", "deviation", "whitened"])
    return run


def _products(width: int):
    """Sums of the whitened components and of their products, one row a task."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in rows:
            w = matrix(batch.column(0), width)
            total += np.vstack([w.T @ w, w.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["products"])
    return run


def grid_vectors(vectors: DataFrame, id_col: str, vector_col: str, steps: int = STEPS) -> DataFrame:
    """(id, x): each entry times ``steps``, rounded down. Null vectors, and those with a null, infinite or NaN
    entry, are left out; numbers beyond 2**61 count as that."""
    most = float(1 << 61)
    whole = F.transform(F.col(vector_col), lambda c: F.floor(F.greatest(F.least(c.cast("double") * steps, F.lit(most)),
                                                                        F.lit(-most))).cast("long"))
    broken = F.exists(F.col(vector_col), lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & ~broken).select(F.col(id_col).alias("id"), whole.alias("x"))


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """(id, ``component`` from 1, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``).

    Entries are first rounded down to multiples of 1 / ``steps``. Mean and covariance are those of the distinct
    rounded vectors, ``n`` of them, so repeated rows weigh nothing more; every row is whitened, repeated ones
    too. ``deviation`` is the sum over dimensions of (n * x - sum of all x) ** 2, exact, null from 10**38 on.
    ``explained`` is the component's part of the whole variance. ``identity_error`` is measured on the result:
    how far the covariance of the whitened distinct vectors is from the identity.

    Vectors with missing or non-finite entries, and those whose length is not the commonest (the longer of two
    equally common ones), give no rows. Nor do components without variance, so one distinct vector or an
    empty table gives none at all. Null ids are kept. Other columns are dropped.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    rows = grid_vectors(vectors, id_col, vector_col, steps)
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    size = (distinct.groupBy(F.size("x").alias("width")).agg(F.count(F.lit(1)).alias("n"))
                    .orderBy(F.desc("n"), F.desc("width")).first())
    schema = f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    nothing = spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    if size is None or size.width == 0:
        return nothing
    width, n = size.width, size.n
    fit = distinct.where(F.size("x") == width)
    sums = dict(fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)"))).collect())
    total = [int(sums[i]) for i in range(width)]
    middle = np.array([round(Fraction(t, n)) for t in total])
    rest = [t - n * int(m) for t, m in zip(total, middle, strict=True)]

    squares = {(r.first, r.second): int(r.squares) for r in
               fit.mapInArrow(_pair_squares(middle), "first int, second int, squares decimal(38,0)")
                  .groupBy("first", "second").agg(F.sum("squares").alias("squares")).collect()}

    def variance(i: int, j: int) -> int:
        """n**2 times the exact variance of dimension i, or of the sum of i and j."""
        return n * squares[i, j] - (rest[i] if i == j else rest[i] + rest[j]) ** 2

    covariance = np.empty((width, width))
    for i, j in squares:
        shared = variance(i, i) if i == j else Fraction(variance(i, j) - variance(i, i) - variance(j, j), 2)
        covariance[i, j] = covariance[j, i] = shared / Fraction(n * n)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    whole = float(np.trace(covariance))
    kept = int((values[:components] > FLAT * whole).sum()) if whole > 0 else 0
    if not kept:
        return nothing
    project = _project(middle, np.array(rest), n, axes[:, :kept] / np.sqrt(values[:kept]))
    result = f"id {kind}, deviation decimal(38,0), whitened array<double>"
    white = fit.select(F.lit(None).cast(kind).alias("id"), "x").mapInArrow(project, result)
    products = white.select("whitened").mapInArrow(_products(kept), "products array<double>")
    added = products.select(F.posexplode("products")).groupBy("pos").agg(F.sum("col")).collect()
    table = np.array([v for _, v in sorted(tuple(r) for r in added)]).reshape(kept + 1, kept) / n
    error = float(np.abs(table[:-1] - np.outer(table[-1], table[-1]) - np.eye(kept)).max())
    explained = F.array(*[F.lit(float(v / whole)) for v in values[:kept]])
    every = rows.where(F.size("x") == width).mapInArrow(project, result)
    return (every.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
                 .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                         "deviation", "whitened", explained[F.col("place")].alias("explained"),
                         F.lit(error).alias("identity_error")))
