"""Turns raw documents into training sequences.

Each stage reads what the one before it kept: low-quality documents go, then exact copies,
then near copies, and the rest is packed into token sequences. Stages take
``(spark, docs, tables_dir)``; all but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.llm.exact_duplicates import exact_duplicates
from souk.llm.near_duplicates import near_duplicates
from souk.llm.packing import packed_sequences
from souk.llm.quality import quality_scores
from souk.llm.queries import GOOD_QUALITY, fold, table, tokenizer_file
from souk.llm.stores import stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    scored = quality_scores(docs, table(spark, tables_dir, "labels"), fold(4) != 2)
    return scored.where(scored["score"] >= GOOD_QUALITY).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates(docs).where("kept").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates(docs).where("stays").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as pieces of sequences of 2,048 tokens at most."""
    return packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality", good_quality), ("exact_duplicates", without_copies),
          ("near_duplicates", without_near_copies), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored before the next begins."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
