"""Even shards that keep documents with equal texts together, by balanced label propagation.

Documents with equal texts are neighbours. Their rows first lie anywhere in evenly filled shards.
Then, turn by turn, each text's rows move to the shard that already holds most of them. A shard
takes in no more than it has room for and gives away in the same turn, so full shards swap rows.

A few texts need more than that. Those that fill much of a shard are placed before the others, and
texts that are still in pieces after the last turn leave the shards and are placed anew, both by a
plan over their row counts: the largest first, each whole in a shard that has room for it. Texts of
a single row fill what is left.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.stores import numbered, salted_join, stored

BUCKETS = 4096
# Texts with more than this part of a shard's rows are placed first; there are at most LARGE for each shard.
LARGE = 16
TURNS = 10
# The rows that wish to move between two shards are granted in this many parts.
PARTS = 64


def planned(sizes: dict[int, int], room: list[int]) -> list[dict]:
    """Places for ``sizes`` (rows of a text: number of such texts) in shards with this room, which they take up.

    Each entry covers the texts of ``n`` rows up to number ``upto``. Its ``pieces`` say up to which
    of a text's rows a shard takes them.
    """
    plan = []
    for n, texts in sorted(sizes.items(), reverse=True):
        done = 0
        while done < texts:
            shard = max(range(len(room)), key=lambda s: (room[s], -s))
            whole, pieces, placed = min(texts - done, room[shard] // n), [], 0
            if whole:
                room[shard] -= whole * n
                pieces.append({"end": n, "shard": shard})
            while not whole and placed < n:
                shard = max(range(len(room)), key=lambda s: (room[s], -s))
                taken = min(room[shard], n - placed)
                room[shard] -= taken
                placed += taken
                pieces.append({"end": placed, "shard": shard})
            done += max(whole, 1)
            plan.append({"n": n, "upto": done, "pieces": pieces})
    return plan


def granted(wishes: dict[tuple[int, int], list[int]], room: list[int]) -> dict[tuple[int, int], int]:
    """How many parts of the rows that wish to move from one shard to another may do so.

    ``wishes`` has the rows of each part. No shard gets more rows than its room and the rows that leave it.
    """
    parts = {pair: len(rows) for pair, rows in wishes.items()}
    gain = [0] * len(room)
    for (source, target), rows in wishes.items():
        gain[source] -= sum(rows)
        gain[target] += sum(rows)
    while any(g > r for g, r in zip(gain, room, strict=True)):
        target = max(range(len(room)), key=lambda s: gain[s] - room[s])
        pair = max((p for p in parts if p[1] == target and parts[p]), key=lambda p: (parts[p], p))
        parts[pair] -= 1
        refused = wishes[pair][parts[pair]]
        gain[target] -= refused
        gain[pair[0]] += refused
    return parts


def _dealt(texts: DataFrame, room: list[int]) -> tuple[DataFrame, list[int]]:
    """The rows of ``texts`` in each shard (``key``, ``shard``, ``rows``) when dealt at random in proportion to room."""
    total = texts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    held = [total * r // max(1, sum(room)) for r in room]
    for _ in range(total - sum(held)):
        held[max(range(len(room)), key=lambda s: room[s] - held[s])] += 1
    ends = F.array(*(F.lit(sum(held[:s + 1])).cast("long") for s in range(len(held))))
    rows = texts.select("key", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"), F.lit(0).alias("all"))
    dealt = numbered(rows, "all", [F.col("key"), F.col("copy")], "number", BUCKETS)
    shard = F.size(F.filter(ends, lambda end: end <= F.col("number")))
    return dealt.groupBy("key", shard.alias("shard")).agg(F.count(F.lit(1)).alias("rows")), held


def propagated(texts: DataFrame, room: list[int]) -> DataFrame:
    """(``key``, ``shard``, ``rows``) after the rows of each text have moved together as far as ``room`` lets them."""
    places, held = _dealt(texts, room)
    places = stored(places, "places")
    for turn in range(TURNS):
        # Most rows first; a hash that changes with the turn decides between equal pieces.
        weight = F.struct("rows", F.xxhash64("key", "shard", F.lit(turn)))
        most = places.groupBy("key").agg(F.max_by("shard", weight).alias("target"))
        wishes = stored(places.join(most, "key").withColumn("part", F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(PARTS)).cast("int")),
                        "wishes")
        asked: dict[tuple[int, int], list[int]] = {}
        for r in wishes.where("shard != target").groupBy("shard", "target", "part").agg(F.sum("rows").alias("rows")).collect():
            asked.setdefault((r["shard"], r["target"]), [0] * PARTS)[r["part"]] = r["rows"]
        parts = granted(asked, [r - h for r, h in zip(room, held, strict=True)])
        moved = {pair: sum(asked[pair][:count]) for pair, count in parts.items()}
        if not any(moved.values()):
            break
        for (source, target), rows in moved.items():
            held[source] -= rows
            held[target] += rows
        limits = F.array(*(F.array(*(F.lit(parts.get((s, t), 0)) for t in range(len(room)))) for s in range(len(room))))
        shard = F.when(F.col("part") < limits[F.col("shard")][F.col("target")], F.col("target")).otherwise(F.col("shard"))
        places = stored(wishes.groupBy("key", shard.alias("shard")).agg(F.sum("rows").alias("rows")), "places")
    return places


def _by_plan(texts: DataFrame, room: list[int]) -> DataFrame:
    """``key`` and ``pieces`` of texts placed by their row counts; takes up room."""
    plan = planned({r["n"]: r["texts"] for r in texts.groupBy("n").agg(F.count(F.lit(1)).alias("texts")).collect()}, room)
    kind = "array<struct<n: long, upto: long, pieces: array<struct<end: long, shard: int>>>>"
    runs = (texts.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), kind)))
                 .groupBy("n").agg(F.sort_array(F.collect_list(F.struct("upto", "pieces"))).alias("runs")))
    return (salted_join(numbered(texts, "n", [F.col("key")], "number", BUCKETS), runs, ["n"], F.col("key"), "inner")
            .select("key", F.expr("filter(runs, r -> r.upto > number)[0].pieces").alias("pieces")))


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its shard; row counts of shards differ by one at most.

    Columns: the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` (from 0)
    and ``slot`` (0, 1, 2, ... in each shard). Documents with equal texts share a shard wherever
    one has room for all of them; a text with more rows than that fills as few shards as it can. A null text counts
    as an empty one. Ids may be null or repeated: every row gets a place of its own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    items = stored(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32"), F.md5(text.cast("binary")).alias("key"),
                               F.monotonically_increasing_id().alias("row")), "items")
    total = items.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    keys = stored(items.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "keys")
    most = max(1, total // shards // LARGE)
    large = _by_plan(keys.where(F.col("n") > most), room)
    places = propagated(keys.where(F.col("n").between(2, most)), room)
    whole = stored(places.join(keys, "key").where("rows = n").select("key", "n", "shard"), "whole")
    for r in whole.groupBy("shard").agg(F.sum("n").alias("rows")).collect():
        room[r["shard"]] -= r["rows"]
    others = _by_plan(keys.where(F.col("n") <= most).join(whole, "key", "left_anti"), room)
    together = whole.select("key", F.array(F.struct(F.col("n").alias("end"), "shard")).alias("pieces"))
    ends = large.unionByName(together).unionByName(others)

    # The rows of a text take its pieces in turn; a text in one piece needs no numbers.
    placed = stored(salted_join(items.select("key", "row"), ends, ["key"], F.col("row"), "inner"), "pieces")
    split = numbered(placed.where("size(pieces) > 1"), "key", [F.col("row")], "place")
    filled = (placed.where("size(pieces) = 1").select("row", F.expr("pieces[0].shard").alias("shard"))
                    .unionByName(split.select("row", F.expr("filter(pieces, p -> p.end > place)[0].shard").alias("shard"))))
    filled = stored(filled, "placed")
    out = numbered(items.join(filled, "row"), "shard", [F.col("row")], "slot", BUCKETS)
    return out.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
