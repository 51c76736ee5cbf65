"""The filter that leaves out rows before a join."""

from pyspark.sql import functions as F

from souk.operators.membership import mark_wanted, perhaps_wanted


def test_no_wanted_key_is_lost_and_few_others_stay(spark):
    rows = spark.range(50_000).select(F.concat(F.lit("k"), "id").alias("key"), "id")
    wanted = rows.where("id % 10 = 3").select("key")
    kept = {r.id for r in perhaps_wanted(rows, "key", wanted).collect()}
    assert kept >= set(range(3, 50_000, 10)) and len(kept) < 5_500
    assert perhaps_wanted(rows, "key", wanted.limit(0)).count() == 0


def test_rows_are_marked_once_each(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, id int")
    wanted = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    marked = mark_wanted(rows, "key", wanted, "mark")
    assert sorted((r.id, r.mark) for r in marked.collect()) == [(1, True), (2, True), (3, False), (4, True)]
