"""SentencePiece encoding by a streaming Viterbi search, and exact decoding.

The search reads a text from left to right and keeps only the positions that a piece may
still reach back to. Whenever all open paths meet in one boundary, the ids before it are
final and leave the window. In vocabularies whose pieces never run on past a word, every
word begins at such a boundary, so a word's ids are the same wherever it occurs and are
looked up when it is met again.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
KNOWN_WORDS = 1_000_000
WORD = re.compile(" *[^ ]+| +")
UNREACHED = float("-inf")


@dataclass
class Pieces:
    """A vocabulary: each ordinary piece's id and score, and the ids of the 256 byte pieces."""

    scores: dict[str, tuple[int, float]]
    bytes: list[int]
    longest: int = field(init=False)
    least: float = field(init=False)
    words_apart: bool = field(init=False)
    #: All characters that stand side by side in some piece. Between any other two, all paths meet.
    joined: set[str] = field(init=False)
    #: Pieces by their characters: each leads to the pieces that go on with it; "" has the id and score of the piece that ends.
    tree: dict = field(init=False, default_factory=dict)

    def __post_init__(self):
        for piece, found in self.scores.items():
            branch = self.tree
            for character in piece:
                branch = branch.setdefault(character, {})
            branch[""] = found
        self.longest = max(map(len, self.scores))
        self.least = min(score for _, score in self.scores.values()) - 10
        self.joined = {piece[i:i + 2] for piece in self.scores for i in range(len(piece) - 1)}
        self.words_apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.scores)

    @classmethod
    def read(cls, model_path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        raw = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
        return cls({model.id_to_piece(i): (i, model.get_score(i)) for i in ids
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))},
                   [raw[f"<0x{b:02X}>"] for b in range(256)])


def stream_ids(text: str, pieces: Pieces) -> Iterator[list[int]]:
    """The ids of the segmentation of ``text`` with the highest sum of scores, in parts as they become final.

    Of equally good segmentations the one with the earlier last boundary wins. A character without a
    piece of its own is spelled with byte pieces. Holds at most a few times the longest piece.
    """
    tree, scores, spelled, longest = pieces.tree, pieces.scores, pieces.least, pieces.longest
    size, base, reach = len(text), 0, 0
    # For each position from base on: the best score, the start of its last piece, and that piece (-1: bytes).
    best, start, piece = [0.0, *[UNREACHED] * longest], [0] * (longest + 1), [-1] * (longest + 1)

    def ids_between(first: int, end: int) -> list[int]:
        out = []
        while end > first:
            before, found = start[end - base], piece[end - base]
            if found >= 0:
                out.append(found)
            else:
                out += [pieces.bytes[b] for b in reversed(text[before:end].encode())]
            end = before
        out.reverse()
        return out

    for at in range(size):
        here = at - base
        score = best[here]
        if score > UNREACHED:
            if here and reach == at:  # every path passes here
                yield ids_between(base, at)
                best, start, piece, base, here = best[here:], start[here:], piece[here:], at, 0
            elif here > 4 * longest:  # paths may have met further back
                ends = {at + i for i, x in enumerate(best[here:]) if x > UNREACHED}
                while len(ends) > 1:
                    end = max(ends)
                    ends.remove(end)
                    ends.add(max(start[end - base], base))
                if (met := ends.pop()) > base:
                    yield ids_between(base, met)
                    cut = met - base
                    best, start, piece, base, here = best[cut:], start[cut:], piece[cut:], met, at - met
            if text[at] not in scores and score + spelled > best[here + 1]:
                best[here + 1], start[here + 1], piece[here + 1] = score + spelled, at, -1
                reach = max(reach, at + 1)
            branch, end = tree, here
            for character in text[at:at + longest]:
                if character not in branch:
                    break
                branch = branch[character]
                end += 1
                if "" in branch:
                    found, gain = branch[""]
                    if score + gain > best[end]:
                        best[end], start[end], piece[end] = score + gain, at, found
                        if base + end > reach:
                            reach = base + end
        best.append(UNREACHED)
        start.append(0)
        piece.append(-1)
    if text:
        yield ids_between(base, size)


class Encoder(dict):
    """Ids of texts as 32-bit numbers; keeps those of words met before if the vocabulary allows it."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        """A word's ids, found part by part: no piece reaches from one part into the next."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        text, joined = word.replace(" ", SPACE), self.pieces.joined
        cuts = [i for i in range(1, len(text)) if text[i - 1:i + 1] not in joined]
        if cuts and len(word) <= 64:
            ids = b"".join([self[word[i:j]] for i, j in zip([0, *cuts], [*cuts, len(word)], strict=True)])
        else:
            ids = b"".join([array("i", part).tobytes() for part in stream_ids(text, self.pieces)])
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Spaces become the space mark, and one stands before the text; a mark in the text itself is spelled in bytes."""
        mark = array("i", [self.pieces.bytes[b] for b in SPACE.encode()]).tobytes()
        return mark.join([b"".join(map(self.__getitem__, WORD.findall(part) if self.pieces.words_apart else [part] if part else []))
                          for part in (" " + text).split(SPACE)])


_ENCODERS: dict[str, Encoder] = {}


def process_encoder(job: str, pieces: Pieces) -> Encoder:
    """The encoder that all tasks of ``job`` in this process share, with the words that earlier ones met."""
    if job not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[job] = Encoder(pieces)
    return _ENCODERS[job]


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, ``ids`` array of int) of each row of ``docs``; a null text has null ids.

    The ids are those of the segmentation with the highest total score. For unigram models that is
    the library's own encoding; a BPE model's scores order its merges, so there the pieces can differ
    from a merge-by-merge encoding, and decode to the same text.
    """
    kind, pieces, job = docs.schema[id_col].dataType.simpleString(), Pieces.read(model_path), uuid.uuid4().hex

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(job, pieces)
        for batch in rows:
            ids, start, held = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                ids.append(encoder.encode(text.as_py()) if text.is_valid else None)
                held += len(ids[-1] or b"")
                if held > 2_000_000 or i == batch.num_rows - 1:
                    ends = pa.array(np.cumsum([0, *(len(x or b"") // 4 for x in ids)]), pa.int32())
                    values = pa.array(np.frombuffer(b"".join([x for x in ids if x]), np.int32))
                    lists = pa.ListArray.from_arrays(ends, values, mask=pa.array([x is None for x in ids]))
                    yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(start, len(ids)) for c in (0, 1)), lists],
                                                     names=["id", "text", "ids"])
                    ids, start, held = [], i + 1, 0

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                .mapInArrow(run, f"id {kind}, text string, ids array<int>").withColumnsRenamed({"id": id_col, "text": text_col}))


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its column ``ids``, null for null ids."""
    pieces = Pieces.read(model_path)
    spelled = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in pieces.scores.items()}
    spelled |= {i: bytes([b]) for b, i in enumerate(pieces.bytes)}

    @F.pandas_udf("string")
    def text(ids):
        return ids.map(lambda x: None if x is None
                       else b"".join(map(spelled.__getitem__, x.tolist()))[1:].decode("utf-8", "replace"))

    return encoded.withColumn("decoded", text("ids"))
