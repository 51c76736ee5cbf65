"""Byte-pair encoding against the tokenizer's own library, whole and in blocks."""

import os
import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from souk.llm.byte_bpe import Encoder, Merges, decode_ids, encode_texts, sufficient_lookahead, text_of

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with awkward white space, marks and scripts.
TEXTS = ["", None, " ", "a  b", "a   b ", "I'll, we've 'sure' it's", "one. Two!\n\nThree \t four\r\n ", "<|endoftext|> x<|endoftext|>",
         " <|endoftext|", "naïve café 日本語 🙂‍🙂", " " * 3_000_000 + "x", "\n" * 1_000_000, "ab" * 300_000, "x y " * 200_000,
         "The same.", "The same."]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Merges.read(PATH))


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_tables_round_trip_with_the_librarys_ids(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")], "doc_id long, text string, ids string")
    encoded = encode_texts(docs, PATH)
    got = {r.doc_id: ids(r.ids) for r in encoded.collect()}
    assert len(got) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        assert got[i] == library.encode(text or "", add_special_tokens=False).ids, i
    decoded = {r.doc_id: r.decoded for r in decode_ids(encoded, PATH).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(TEXTS)} | {None: "no id"}
    assert encode_texts(docs.limit(0), PATH).count() == 0


def test_every_character_is_read_as_by_the_library(encoder, library):
    characters = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000] + ["　", "﻿", "𝔘", "🙂"]
    for start in range(0, len(characters), 64):
        text = "".join(f" {c}a{c}{c} b {c}1  {c}" for c in characters[start:start + 64])
        assert ids(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids, hex(start)


def test_random_texts(encoder, library):
    rng = random.Random(4)
    parts = ["the", "ing", "'re", "'", " ", "  ", "\n", "\t", ".", "12", "é", "ß", "語", "x", "THE", "<|endoftext|>", " ", "\x1c"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))
        assert ids(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids, text


def test_blocks_of_any_size_give_the_tokens_of_the_whole(encoder):
    rng = random.Random(6)
    words = [t for t in encoder.merges.spelled.values() if t.isalpha()]
    for _ in range(150):
        data = b"".join(rng.choice(words) if rng.random() < .8 else bytes([rng.choice(b"aeitn")]) * rng.randint(1, 30) for _ in range(400))
        size = rng.randint(1, 900)
        stream = [i for part in encoder.stream(data[i:i + size] for i in range(0, len(data), size)) for i in part]
        assert stream == encoder.merged(data)


def test_lookahead_of_small_merge_lists():
    spelled = {0: b"a", 1: b"b", 2: b"c", 3: b"bc", 4: b"abc", 5: b"ab"}
    assert sufficient_lookahead({}, [], spelled) == 0
    # A 'c' that follows takes the b before it; then the a before that goes with them.
    assert sufficient_lookahead({(1, 2): 0, (0, 3): 1}, [3, 4], spelled) == 2
    # Here a and b are merged before anything can follow.
    assert sufficient_lookahead({(0, 1): 0, (1, 2): 1}, [5, 3], spelled) == 1


def test_broken_ids_decode_as_by_the_library(encoder, library):
    rng = random.Random(8)
    assert sys.byteorder == "little"
    for _ in range(500):
        some = [rng.choice([*range(200, 256), rng.randint(0, 50256)]) for _ in range(rng.randint(0, 12))]
        got = "".join(text_of(memoryview(np.array(some, "<u4").tobytes()).cast("I"), encoder.merges.spelled))
        assert got == library.decode(some, skip_special_tokens=False)
