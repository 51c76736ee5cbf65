"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Min-hash values deal the documents into groups, once for each of several tables, so that a pair
at the similarity threshold shares a group in some table with the target recall. All documents of
a group are compared by short sketches of their min-hash values; those that look alike, directly
or through others, form a cluster. All pairs of a cluster are then compared on the complete
shingle sets, which gives the links of every document and the classes.

Large groups and clusters are cut into blocks, and each pair of blocks is compared inside one
task. A task returns one row for each document it has read, however many of its pairs are similar.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.components import components
from souk.llm.stores import free_name, grown, salted_join, stored
from souk.llm.wordhash import batches, min_hashes, mix, text_shingles

TABLES = 24
LONGEST_KEY = 9
# Blocks have BLOCK rows until a group has SPREAD of them, then grow up to what a task can hold.
BLOCK, SPREAD = 100, 32
MOST_ROWS, MOST_SHINGLES = 4096, 1 << 20


def key_length(similarity: float, recall: float, tables: int = TABLES) -> int:
    """The most values in a key at which a pair of this similarity shares a key with this recall."""
    length = LONGEST_KEY
    while length > 1 and 1 - (1 - similarity ** length) ** tables < recall:
        length -= 1
    return length


def least_matches(similarity: float, values: int, missed: float) -> int:
    """How many of ``values`` min-hash values agree, except in a share ``missed`` of pairs of this similarity."""
    below, matches = 0.0, 0
    while matches < values:
        below += math.comb(values, matches) * similarity ** matches * (1 - similarity) ** (values - matches)
        if below > missed:
            break
        matches += 1
    return matches


def _sign(shingle_words: int, length: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for start, end in batches(texts):
                shingles, bounds = text_shingles(texts[start:end], shingle_words)
                # The least of many values begins with zeros, so all its bits are mixed before some are kept.
                least = mix(min_hashes(shingles, bounds, TABLES * length).astype(np.uint64))
                keys = np.tile(np.arange(TABLES, dtype=np.uint64), (end - start, 1))
                for i in range(length):
                    keys = mix(keys * np.uint64(31) + least[:, i::length])
                digests = [hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest() if b > a else None
                           for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, end - start), pa.array(digests, pa.binary()), pa.array(np.diff(bounds).astype(np.int32)),
                     pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                     pa.array([s.tobytes() for s in (least >> np.uint64(56)).astype(np.uint8)], pa.binary())],
                    names=["row", "digest", "size", "keys", "sketch"])
    return run


def _dealt(members: DataFrame, group: str) -> DataFrame:
    """Every row once for each pair of blocks (``cell``) in which its group compares it.

    ``side`` is 0 where a block meets itself, else 1 or 2 for the two blocks.
    """
    own = F.pmod(F.xxhash64("row", F.lit("block")), F.col("blocks"))
    met = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return (met.withColumn("cell", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
               .withColumn("side", F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2))
               .drop(group, "blocks", "own", "other").repartition("cell").sortWithinPartitions("cell", "row"))


def _blocks(rows: Column, least: Column) -> Column:
    return F.greatest(F.least(F.ceil(rows / BLOCK), F.lit(SPREAD)), F.ceil(rows / MOST_ROWS), least).cast("long")


def _cells(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell together, from rows in the order of their cells."""
    held, last = [], None
    for batch in rows:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if held and cell[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = cell[start]
    if held:
        yield pa.Table.from_batches(held)


def _firsts(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` items the first one that it is connected to by near items, or itself."""
    first, waiting, reached = np.arange(count), np.arange(count), []
    while len(waiting):
        if not reached:
            reached, waiting = [int(waiting[0])], waiting[1:]
        item = reached.pop()
        is_near = near(item, waiting)
        first[waiting[is_near]] = first[item]
        reached += waiting[is_near].tolist()
        waiting = waiting[~is_near]
    return first


def _alike(least: int):
    """Links (a, b) that connect all rows of a cell whose sketches agree in ``least`` values."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(rows):
            row = cell.column("row").to_numpy()
            sketch = np.frombuffer(b"".join(cell.column("sketch").to_pylist()), np.uint8).reshape(len(row), -1)
            first = _firsts(len(row), lambda i, others: np.count_nonzero(sketch[others] == sketch[i], axis=1) >= least)
            linked = first != np.arange(len(row))
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(row[linked]), pa.array(row[first[linked]])], names=["a", "b"])
    return run


def _shingle_sets(shingle_words: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(1).to_pylist()
            for start, end in batches(texts):
                shingles, bounds = text_shingles(texts[start:end], shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start),
                     pa.array([shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                    names=["row", "shingles"])
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.bincount(value) > 1
    owner, value = owner[common[value]], (np.cumsum(common) - 1)[value[common[value]]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    both, step = np.zeros((len(sets), len(sets))), max(1, (1 << 24) // len(sets))
    for start in range(0, int(common.sum()), step):
        first, end = np.searchsorted(value, [start, start + step])
        has = np.zeros((len(sets), min(step, int(common.sum()) - start)), np.float32)
        has[owner[first:end], value[first:end] - start] = 1
        both += has @ has.T
    return both


def _similar(similarity: float):
    """Each row of a cell with the least one that similar rows connect it to (``b``), and how many are similar to it."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(rows):
            row, side = cell.column("row").to_numpy(), cell.column("side").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in cell.column("shingles").to_pylist()]
            size, both = np.array([len(s) for s in sets]), shared_counts(sets)
            near = both >= similarity * (size[:, None] + size - both)
            near &= side[:, None] != side if side.any() else ~np.eye(len(row), dtype=bool)
            first = _firsts(len(row), lambda i, others: near[i, others])
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(row[first]), pa.array(near.sum(axis=1))], names=["a", "b", "links"])
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                    shingle_words: int = 5, recall: float = 0.999) -> DataFrame:
    """Every row of ``docs`` with its class of near duplicates.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``similarity``; a class holds all documents that links connect.
    Added columns: ``class_id`` (smallest id in the class), ``class_size``, ``links`` (how many
    different shingle sets the document's set is linked to; copies are not links) and ``stays``
    (true for one row of each class: the one with the smallest id).

    Words are runs of characters between ASCII white space, as written. A text of fewer words
    than a shingle has one shingle. Rows without any word (null or blank texts) are classes of
    their own. Null ids are allowed and come last among a class's ids; repeated rows are copies.
    Existing columns with the names of the added ones are replaced.
    """
    row = free_name(docs, "row")
    docs = stored(docs.drop("class_id", "class_size", "links", "stays")
                      .withColumn(row, F.monotonically_increasing_id()), "documents")
    texts = docs.select(F.col(row).alias("row"), F.col(text_col).cast("binary").alias("text"))
    # A tenth of the pairs that may be missed is left to the sketches.
    length = key_length(similarity, 1 - 0.9 * (1 - recall))
    least = least_matches(similarity, TABLES * length, 0.1 * (1 - recall))
    signed = stored(texts.mapInArrow(_sign(shingle_words, length),
                                     "row long, digest binary, size int, keys array<long>, sketch binary"), "signatures")
    ids = docs.select(F.col(row).alias("row"), F.col(id_col).alias("id"))
    first = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    # Equal sets of shingles are compared once, however many documents have them.
    sets = stored(signed.where("size > 0").join(grown(ids), "row").groupBy("digest").agg(
        F.min("row").alias("node"), F.min(first).alias("first"), F.count(F.lit(1)).alias("copies")), "sets")
    distinct = stored(signed.join(grown(sets.select(F.col("node").alias("row"))), "row", "left_semi"), "distinct")
    clusters = _clusters(distinct, least)
    links = stored(_links(clusters, distinct, texts, shingle_words, similarity), "similar")
    classes = components(links.select("a", "b"))
    degree = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = stored(sets.join(grown(classes), "node", "left").join(grown(degree), "node", "left")
                       .withColumn("component", F.coalesce("component", "node")), "nodes")
    groups = nodes.groupBy("component").agg(F.min("first").alias("least"), F.sum("copies").alias("class_size"))
    placed = salted_join(nodes.select("component", "digest", "node", "links"), groups, ["component"], F.col("node"))
    member = salted_join(signed.select("row", "digest"), placed.drop("component", "node"), ["digest"], F.col("row"))
    member = member.select(F.col("row").alias(row), "least", "class_size", F.coalesce("links", F.lit(0)).alias("links"))
    return (docs.join(grown(member), row)
                .withColumn("class_id", F.when(F.col("least").isNull(), F.col(id_col)).otherwise(F.col("least.id")))
                .withColumn("class_size", F.coalesce("class_size", F.lit(1)))
                .withColumn("stays", F.coalesce(F.col("least.row") == F.col(row), F.lit(True)))
                .drop(row, "least"))


def _clusters(distinct: DataFrame, least: int) -> DataFrame:
    """(node, component) of all rows that share a key with another and look like it, directly or through others."""
    places = distinct.select("row", F.explode("keys").alias("key"))
    shared = (places.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
                    .select("key", _blocks(F.col("rows"), F.lit(1)).alias("blocks")))
    members = salted_join(places, shared, ["key"], F.col("row"), "inner").join(grown(distinct.select("row", "sketch")), "row")
    return components(_dealt(members, "key").mapInArrow(_alike(least), "a long, b long"))


def _links(clusters: DataFrame, distinct: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The result of comparing all pairs of each cluster on their complete shingle sets."""
    placed = clusters.withColumnRenamed("node", "row").join(grown(distinct.select("row", "size")), "row")
    sizes = (placed.groupBy("component").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size"))
                   .select("component", _blocks(F.col("rows"), F.ceil(F.col("size") / MOST_SHINGLES)).alias("blocks")))
    members = salted_join(placed.drop("size"), sizes, ["component"], F.col("row"), "inner")
    shingles = texts.join(grown(clusters.select(F.col("node").alias("row"))), "row", "left_semi").mapInArrow(
        _shingle_sets(shingle_words), "row long, shingles binary")
    return _dealt(members.join(grown(shingles), "row"), "component").mapInArrow(_similar(similarity), "a long, b long, links long")
