"""Runnable corpus jobs over a folder of tables: ``(spark, tables_dir)`` in, a DataFrame out.

Each job applies one operator of this package to its whole table, with production settings.
Tokenizer files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.byte_bpe import decode_ids, encode_texts as encode_bytes
from souk.llm.exact_duplicates import exact_duplicates
from souk.llm.licences import licence_notices
from souk.llm.near_duplicates import near_duplicates
from souk.llm.neighbours import nearest_neighbours
from souk.llm.packing import packed_sequences
from souk.llm.phrases import collocations
from souk.llm.quality import quality_scores
from souk.llm.sentencepiece import decode_texts, encode_texts
from souk.llm.sharding import balanced_shards
from souk.llm.text_scores import text_scores
from souk.llm.whitening import whitened_vectors

GOOD_QUALITY = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """A fixed fold (0 to parts - 1) of each document, from the CRC-32 of its id's text; null ids are in none."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates: five-word shingles, similarity of 0.8 or more."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).drop("text")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2,048 tokens at most, with a checksum of each piece's ids."""
    pieces = packed_sequences(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to exactly its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_texts(encode_texts(table(spark, tables_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.expr("decoded <=> text").alias("exact"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every 20th embedding."""
    found = nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, with equal texts kept together."""
    return balanced_shards(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    groups = exact_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from three quarters of the labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality_scores(docs, table(spark, tables_dir, "labels"), fold(4) != 2)
    return scored.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language model's score of every document, learnt from nine tenths of them."""
    scored = text_scores(table(spark, tables_dir, "documents").select("doc_id", "text"), fold(10) != 0)
    return scored.select("doc_id", F.coalesce(fold(10) == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licence notices found in it."""
    return licence_notices(table(spark, tables_dir, "documents"))


def ranked_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most surprisingly often."""
    return collocations(table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitened_vectors(table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of byte-pair tokens, with checksums of its ids and of the text that they decode to."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    decoded = decode_ids(encode_bytes(table(spark, tables_dir, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
