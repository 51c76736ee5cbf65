"""Exact duplicates by whole content, safe when one text fills a third of the table.

Copies are first combined inside each task, then merged in salted parts of their digest's
group, and last the parts' winners are combined. A digest only decides where rows meet:
every stage groups by the complete normalised text, so texts that shared a digest would
still be told apart. Texts whose digest occurs once never leave their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.stores import free_name, salted_join, stored

PART = 1024


def one_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Texts are equal if they are identical after each run of ASCII white space is replaced by
    one space; a null text equals an empty one. Added columns: ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` (true for exactly one row of each group, one that has
    ``keep_id``) and ``text_sha256`` (of the normalised text, lowercase hex).

    Rows without an id take part; such a row stays only if no row of its group has an id.
    Existing columns with the names of the added ones are replaced.
    """
    row, copies = free_name(docs, "row"), free_name(docs, "copies")
    docs = stored(docs.drop("keep_id", "group_size", "kept", "text_sha256")
                      .withColumn("text_sha256", F.sha2(one_spaced(F.col(text_col)), 256))
                      .withColumn(row, F.monotonically_increasing_id()), "documents")
    repeated = docs.groupBy("text_sha256").agg(F.count(F.lit(1)).alias(copies)).where(F.col(copies) > 1)
    met = docs.select("text_sha256", F.col(row).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("content"))
    met = stored(salted_join(met, repeated.withColumnRenamed(copies, "copies"), ["text_sha256"], F.col("row"), "inner")
                 .select("text_sha256", "row", "id", "copies", one_spaced(F.col("content")).alias("content"),
                         F.pmod(F.xxhash64("row"), F.floor(F.col("copies") / PART) + 1).alias("part")), "repeated")

    winners = (met.groupBy("text_sha256", "part", "content")
                  .agg(F.min("id").alias("id"), F.min_by("row", "id").alias("row"), F.min("row").alias("any"),
                       F.count(F.lit(1)).alias("n"), F.max("copies").alias("copies"))
                  .groupBy("text_sha256", "content")
                  .agg(F.min("id").alias("keep_id"), F.coalesce(F.min_by("row", "id"), F.min("any")).alias("keep_row"),
                       F.sum("n").alias("group_size"), F.max("copies").alias("copies")))
    winners = stored(winners, "winners")
    everywhere = winners.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("copies") / PART))))
    decided = (met.join(everywhere.drop("copies"), ["text_sha256", "part", "content"])
                  .select(F.col("row").alias(row), "keep_id", "keep_row", "group_size"))
    alone = F.col("group_size").isNull()
    return (docs.join(decided, row, "left")
                .withColumn("keep_id", F.when(alone, F.col(id_col)).otherwise(F.col("keep_id")))
                .withColumn("kept", alone | (F.col("keep_row") == F.col(row)))
                .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
                .drop(row, "keep_row"))
