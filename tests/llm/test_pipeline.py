"""Each stage of the corpus pipeline on made-up documents: what goes, what stays, and with which columns."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import plain, shouted


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts 0-79, an exact copy and a near copy of some, shouted texts 200-279, odd rows; labels for two thirds."""
    rng = random.Random(7)
    clean = {i: " ".join(f"{plain(rng)} Part {i} {j}." for j in range(6)) for i in range(80)}
    rows = [*clean.items(), *((100 + i, clean[i].replace(" ", "  ")) for i in range(10)), *((120 + i, clean[i] + " And more.") for i in range(20, 30)),
            *((200 + i, shouted(rng)) for i in range(80)), (300, None), (None, clean[1])]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i, _ in rows if i is not None and i % 3], "doc_id long, quality int") \
        .write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), str(folder)


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


def test_stages_keep_clean_documents_once(spark, corpus):
    docs, folder = corpus
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality"](spark, docs, folder)
    assert good.columns == docs.columns and set(range(80)) <= set(ids(good)) and not set(range(200, 280)) & set(ids(good))
    single = stages["exact_duplicates"](spark, docs, folder)
    assert single.columns == docs.columns
    assert ids(single) == sorted([*range(80), *range(140, 150), *range(200, 280), 300], key=str)
    apart = stages["near_duplicates"](spark, single, folder)
    left = ids(apart)
    assert apart.columns == docs.columns and all((i in left) != (120 + i in left) for i in range(20, 30))
    assert set(range(20)) | set(range(30, 80)) <= set(left)
    packed = stages["packing"](spark, apart, folder)
    assert sorted({r.doc_id for r in packed.select("doc_id").collect()}, key=str) == left


def test_the_whole_pipeline(spark, corpus):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, corpus[1]).select("doc_id").collect()}
    assert len(kept & {*range(80), *range(140, 150)}) == 80 and not kept & {*range(100, 110), *range(200, 280)}
