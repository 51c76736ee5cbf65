"""Packing and SentencePiece against the tokenizers' own libraries and by exact round trips."""

import os
import random

import numpy as np
import pytest

from souk.llm.packing import best_cuts, packed_sequences
from souk.llm.sentencepiece import SPACE, Encoder, Pieces, decode_texts, encode_texts, stream_ids

SCHEMA = "doc_id long, text string, ids string"
# Made-up texts with awkward white space, marks and scripts.
TEXTS = ["", None, " ", "a  b", "a   b ", "one. Two!\n\nThree \t four", "<|endoftext|> x", "naïve ▁ café 日本語 🙂", "▁▁", "  x",
         "Sentence one is here. " * 900, "x" * 5000, "The same. Again.", "The same. Again."]


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packed_ids_are_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    texts = [*TEXTS, "a" + " " * 2_000_000 + "b", "\n" * 1_000_000]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)] + [(None, "no id", "")], SCHEMA)
    pieces = packed_sequences(docs, folder("byte_bpe_50k.json"), length=64).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == [0, *np.cumsum([len(p.tokens) // 4 for p in own])[:-1]]
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.tokens) // 4))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        assert sum(n for _, n in parts) <= 64
    assert packed_sequences(spark.createDataFrame([], SCHEMA), folder("byte_bpe_50k.json")).count() == 0


def cost(positions, penalties, cuts, length):
    total, before = 0, 0
    for c in cuts:
        size = positions[c] - before
        if size > length:
            return float("inf")
        total += (0 if size & (size - 1) == 0 else length - size) + penalties[c] + 16
        before = positions[c]
    return total


def test_cuts_cost_as_little_as_the_best_of_all_choices():
    rng = random.Random(2)
    for _ in range(40):
        gaps = [rng.randint(1, 12) for _ in range(10)]
        positions, penalties = np.cumsum(gaps), np.array([rng.choice([0, 8]) for _ in gaps])
        cuts = best_cuts(positions, penalties, 20)
        every = ([i for i in range(9) if mask >> i & 1] + [9] for mask in range(512))
        assert cost(positions, penalties, cuts, 20) == min(cost(positions, penalties, c, 20) for c in every)


def test_sentencepiece_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], SCHEMA).drop("ids")
    got = decode_texts(encode_texts(docs, folder("piece_bpe_32k.model")), folder("piece_bpe_32k.model")).collect()
    assert [r.decoded for r in sorted(got, key=lambda r: r.doc_id)] == TEXTS


def brute_score(text, pieces):
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            found = pieces.scores.get(text[start:end], (0, pieces.least) if end == start + 1 else None)
            if found:
                best[end] = max(best[end], best[start] + found[1])
    return best[-1]


@pytest.mark.parametrize("apart", [True, False])
def test_streamed_segmentation_has_the_best_score(apart):
    rng = random.Random(5)
    letters = "ab▁" if not apart else "abc"
    grams = {"".join(rng.choice(letters) for _ in range(rng.randint(1, 5))) for _ in range(30)} | {"a"}
    pieces = Pieces({g: (1000 + i, -rng.randint(1, 60) / 4) for i, g in enumerate(sorted(grams))}, list(range(256)))
    names = {i: (g, s) for g, (i, s) in pieces.scores.items()}
    for _ in range(60):
        text = "".join(rng.choice(letters + "é") for _ in range(rng.randint(0, 90)))
        ids = [i for part in stream_ids(text, pieces) for i in part]
        spelled = b"".join(names[i][0].encode() if i in names else bytes([i]) for i in ids)
        assert spelled.decode() == text
        unknown = len(text) - sum(len(names[i][0]) for i in ids if i in names)
        assert sum(names[i][1] for i in ids if i in names) + unknown * pieces.least == pytest.approx(brute_score(text, pieces))


def test_words_by_themselves_have_the_ids_of_the_whole_text():
    pieces, rng = Pieces.read(folder("piece_bpe_32k.model")), random.Random(9)
    encoder = Encoder(pieces)
    for _ in range(300):
        text = "".join(rng.choice(["the", "er", " ", "  ", "\n", ".", "12", "é", "語", "x"]) for _ in range(rng.randint(0, 40)))
        whole = [i for part in stream_ids((" " + text).replace(" ", SPACE), pieces) for i in part]
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == whole
