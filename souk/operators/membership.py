"""Leaving out rows without a wanted key before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # of 64 bits each: so many at most are sent to every executor, however many keys there are


def _place(key: str) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a key."""
    place = F.pmod(F.xxhash64(key), F.lit(WORDS * 64))
    return F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


def mark_wanted(rows: DataFrame, key: str, wanted: DataFrame, mark: str) -> DataFrame:
    """``rows`` with a flag ``mark``: false where ``key`` is surely not among those of ``wanted``.

    Every wanted key sets one bit of a small filter. Other keys may share a set bit, so the flag is true for every
    wanted key and for a few others: an exact join can follow, and has few rows to shuffle.
    """
    word, bit = _place(key)
    bits = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = rows.join(F.broadcast(bits), word == F.col("_word"), "left")
    return marked.withColumn(mark, F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_word", "_bits")


def perhaps_wanted(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among ``wanted``; none with a wanted key is left out."""
    return mark_wanted(rows, key, wanted, "_wanted").where("_wanted").drop("_wanted")
