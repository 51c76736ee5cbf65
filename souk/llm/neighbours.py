"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Each vector is cut into two halves, and each half has its own codebook: with k centroids
a half there are k * k cells. A query orders each half's centroids by inner product and
walks the pairs from the best sum downwards with a heap, until the cells passed hold
enough vectors. All vectors of those cells are then ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from souk.llm.stores import first_rows, stored

BLOCK = 4096
QUERIES = 20_000
SAMPLE = 20_000


def _codebook(points: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """k-means centroids of ``points``; fewer points than ``size`` are their own centroids."""
    points = np.unique(points, axis=0)
    if len(points) <= size:
        return points
    centres = points[np.random.default_rng(7).choice(len(points), size, replace=False)]
    for _ in range(steps):
        nearest = np.argmax(points @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=size)[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    half = books[0].shape[1]
    codes = [np.argmax(x @ b.T - (b ** 2).sum(axis=1) / 2, axis=1)
             for x, b in zip((vectors[:, :half], vectors[:, half:]), books, strict=True)]
    return codes[0] * len(books[1]) + codes[1]


def _best_cells(query: np.ndarray, books: tuple[np.ndarray, np.ndarray], held: np.ndarray, wanted: int) -> list[int]:
    """Cells in falling order of the two centroids' summed inner products, until they hold ``wanted`` vectors.

    A crowded cell counts as an average one, so that thousands of copies don't end the walk early.
    """
    half = books[0].shape[1]
    scores = [b @ q for b, q in zip(books, (query[:half], query[half:]), strict=True)]
    order = [np.argsort(-s, kind="stable") for s in scores]
    fair = max(1, wanted // 16)
    heap, seen, out, found = [(-scores[0][order[0][0]] - scores[1][order[1][0]], 0, 0)], {(0, 0)}, [], 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(order[0][i]) * len(books[1]) + int(order[1][j])
        if held[cell]:
            out.append(cell)
            found += min(int(held[cell]), fair)
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(order[0]) and b < len(order[1]) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (-scores[0][order[0][a]] - scores[1][order[1][b]], a, b))
    return out


def _matrix(column) -> np.ndarray:
    return np.array(list(column), np.float64)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of rows of ``queries`` with columns of ``vectors``.

    Each is summed in the same order, so that equal vectors get equal scores.
    """
    out = np.zeros((len(queries), vectors.shape[1]))
    for d in range(queries.shape[1]):
        out += queries[:, d, None] * vectors[d]
    return out


def _ranked(top: int, cells: int):
    """The best ``top`` vectors of one block for each query that comes to it."""
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        columns = {"query_row": "int64", "query_id": "int64", "id": "int64", "row": "int64", "score": "float64"}
        out = [pd.DataFrame({c: pd.Series(dtype=t) for c, t in columns.items()})]
        if len(queries) and len(vectors):
            vectors = vectors.sort_values(["id", "row"])
            ids, rows, cell = (vectors[c].to_numpy() for c in ("id", "row", "cell"))
            points = np.ascontiguousarray(_matrix(vectors["vector"]).T)
            for at in range(0, len(queries), 64):
                part = queries.iloc[at:at + 64]
                scores = inner_products(_matrix(part["vector"]), points)
                for own, query, passed, line in zip(part["row"], part["query_id"], part["cells"], scores, strict=True):
                    wanted = np.zeros(cells, bool)
                    wanted[np.frombuffer(passed, np.int32)] = True
                    some = np.flatnonzero(wanted[cell] & (rows != own))
                    if len(some) > top:  # ids rise, so a stable order leaves ties to the smaller id
                        some = some[line[some] >= np.partition(line[some], -top)[-top]]
                    best = some[np.argsort(-line[some], kind="stable")[:top]]
                    out.append(pd.DataFrame({"query_row": own, "query_id": query, "id": ids[best], "row": rows[best],
                                             "score": line[best]}))
        return pd.concat(out)
    return run


def nearest_neighbours(table: DataFrame, is_query, top: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       share: float = 0.5, least: int = 2000, sample: int = SAMPLE) -> DataFrame:
    """For each row that ``is_query`` (a condition) selects, the ``top`` other rows with the largest inner product.

    Columns: ``query_id``, ``rank`` (from 1), the id, ``score``. Scores are exact, in double precision;
    equal scores are ordered by id. The index is approximate: a query ranks about ``share`` of the table
    (at least ``least`` vectors, and all of a smaller table). The default finds over nine in ten of the
    true neighbours even among vectors without any clusters; clustered ones need far less. Codebooks are fitted on at most ``sample``
    rows, chosen by a hash of the vector; every row is indexed.

    Rows without an id, and vectors that are null, zero, of another length than most, or hold a null, NaN
    or infinity take no part. A row is never its own neighbour; another row with the same id can be.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                               F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row"))
                       .where("id IS NOT NULL").where(sound & F.exists("vector", lambda x: x != 0)), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    kind = "query_id long, rank int, id long, score double"
    if lengths is None:
        return table.sparkSession.createDataFrame([], kind).withColumnRenamed("id", id_col)
    length, total = lengths
    rows = rows.where(F.size("vector") == length)
    wanted = max(least, int(share * total))
    fitted = _matrix(r.vector for r in first_rows(rows.select("vector", F.xxhash64("vector").alias("hash")), ["hash"], sample))
    size = int(np.clip(round((total / 8) ** 0.5), 1, 256))
    half = max(1, length // 2)
    books = _codebook(fitted[:, :half], size), _codebook(fitted[:, half:], size)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cell", pa.array(_cells(_matrix(batch.column("vector").to_pylist()), books)))

    indexed = stored(rows.mapInArrow(index, StructType([*rows.schema.fields, StructField("cell", LongType())])), "index")
    counts = indexed.groupBy("cell").count()
    held = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for r in counts.collect():  # at most 65,536 cells
        held[r["cell"]] = r["count"]
    # Cells lie in regions of about BLOCK vectors; a region with a crowded cell is cut into blocks.
    regions = -(-total // BLOCK)
    blocks = np.maximum(1, -(-np.bincount(np.arange(len(held)) % regions, held, regions).astype(int) // BLOCK)).tolist()
    parts = -(-indexed.where("asks").count() // QUERIES)
    item = rows.schema["vector"].dataType.elementType
    arrow_item = pa.float64() if isinstance(item, DoubleType) else pa.float32()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, own, vector in zip(*(batch.column(c).to_pylist() for c in ("id", "row", "vector")), strict=True):
                cells = np.array(_best_cells(np.array(vector, np.float64), books, held, wanted), np.int32)
                at = [(r, b, cells[cells % regions == r].tobytes()) for r in np.unique(cells % regions).tolist()
                      for b in range(blocks[r])]
                region, block, passed = map(list, zip(*at, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query] * len(at), pa.int64()), pa.array([own] * len(at), pa.int64()),
                     pa.array([vector] * len(at), pa.list_(arrow_item)), pa.array(region, pa.int64()),
                     pa.array(block, pa.int64()), pa.array(passed, pa.binary())],
                    names=["query_id", "row", "vector", "region", "block", "cells"])

    keys = ["region", "block", "part"]
    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, or small rows would share one task
    asked = (indexed.where("asks").select("id", "row", "vector").repartition(tasks, "row")
                    .mapInArrow(route, f"query_id long, row long, vector array<{item.simpleString()}>, region long, block long, cells binary")
                    .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(max(1, parts)))))
    cut = F.element_at(F.lit(blocks), (F.col("region") + 1).cast("int"))
    data = (indexed.select("id", "row", "vector", "cell", (F.col("cell") % regions).alias("region"))
                   .withColumn("block", F.pmod(F.xxhash64("row"), cut.cast("long")))
                   .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, parts - 1)).cast("long")))))
    met = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(
        _ranked(top, len(held)), "query_row long, query_id long, id long, row long, score double")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
               .select("query_id", "rank", F.col("id").alias(id_col), "score"))
