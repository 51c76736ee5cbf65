"""Byte-pair encoding as a stream with bounded lookahead, and decoding byte by byte.

Text is cut where no merge can reach across, and merges run within each part. What follows a
part of unknown length can only change its last bytes: how far back is a property of the merge
list, its *lookahead*. So a run of any length is read in blocks, and all tokens that end before
the lookahead's last bytes are final and leave. Decoding keeps at most the bytes of one
unfinished character.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
import uuid
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as the tokenizers see it, and the parts that merges never cross.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCH = re.compile(rf" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
STRETCH_END = re.compile(rf"(?<=[^{_SPACES}])[{_SPACES}]")
PART = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE = 1 << 16  # characters looked at together
BLOCK = 4096  # bytes of a long part merged together
SHORT = 48
KNOWN_STRETCHES = 600_000
NEVER = 1 << 40


@dataclass
class Merges:
    """A byte-level vocabulary: the merge list and what every id spells."""

    first: list[int]  # the id of each single byte
    rank: dict[tuple[int, int], int]  # a pair's place in the merge list
    made: list[int]  # the id that each merge makes
    spelled: dict[int, bytes]
    special: dict[str, int] = field(default_factory=dict)
    lookahead: int = field(init=False)

    def __post_init__(self):
        self.lookahead = sufficient_lookahead(self.rank, self.made, self.spelled)

    @classmethod
    def read(cls, path: str) -> Merges:
        """Of a tokenizers JSON file with a byte-level BPE model, read where this is called."""
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        model, added = saved["model"], saved.get("added_tokens", [])
        if model["type"] != "BPE" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path}: not a plain byte-level BPE vocabulary")
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain}
        byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in byte.values())}
        special = {t["content"]: t["id"] for t in added}
        vocab = {token: i for token, i in model["vocab"].items() if token not in special}
        spelled = {i: bytes(map(byte.__getitem__, token)) for token, i in vocab.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        first = {spelled[i]: i for i in vocab.values() if len(spelled[i]) == 1}
        return cls([first[bytes([b])] for b in range(256)], {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(pairs)},
                   [vocab[a + b] for a, b in pairs], spelled | {i: token.encode() for token, i in special.items()}, special)


def sufficient_lookahead(rank: dict[tuple[int, int], int], made: list[int], spelled: dict[int, bytes]) -> int:
    """How many bytes before its end a text's tokens may still change when more text follows.

    Text that follows first changes tokens by a merge across the end. The change moves on to the left only
    by later merges, each of a token before it with one that begins where the change began. So its reach is
    the longest chain of merges of rising rank, where each one's right side begins with the last one's left side.
    """
    reach: dict[int, int] = {}
    begins: dict[int, int] = {}  # the left side of the merge that makes a token
    for (left, right), place in sorted(rank.items(), key=lambda item: item[1]):
        furthest, token = 0, right
        while token is not None:
            furthest, token = max(furthest, reach.get(token, 0)), begins.get(token)
        reach[left] = max(reach.get(left, 0), furthest + len(spelled[left]))
        begins[made[place]] = left
    return max(reach.values(), default=0)


class Encoder(dict):
    """Ids of texts as unsigned 32-bit numbers; keeps those of short stretches met before."""

    def __init__(self, merges: Merges):
        import regex

        super().__init__()
        self.merges, self.parts = merges, regex.compile(PART)
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(merges.special, key=len, reverse=True))) + ")")

    def merged(self, data: bytes) -> list[int]:
        """The ids of ``data``, all of it merged: again and again the first of the pairs that rank lowest."""
        rank, made = self.merges.rank.get, self.merges.made
        ids = [self.merges.first[b] for b in data]
        if len(ids) > SHORT:
            return self._merged_long(ids)
        ranks = [*map(rank, zip(ids, ids[1:]), repeat(NEVER)), NEVER]
        while (least := min(ranks)) < NEVER:
            at = ranks.index(least)
            ids[at] = made[least]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), NEVER)
            if at + 1 < len(ids):
                ranks[at] = rank((ids[at], ids[at + 1]), NEVER)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same with the pairs in a heap, so that the time does not grow with the square of the length."""
        rank, made, size = self.merges.rank.get, self.merges.made, len(ids)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        heap = [(r, i) for i, r in enumerate(map(rank, zip(ids, ids[1:]), repeat(NEVER))) if r < NEVER]
        heapq.heapify(heap)
        while heap:
            place, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= size or rank((ids[i], ids[j])) != place:
                continue  # one of the two has since been merged
            ids[i], ids[j], after[i] = made[place], -1, after[j]
            if after[i] < size:
                before[after[i]] = i
                if (r := rank((ids[i], ids[after[i]]), NEVER)) < NEVER:
                    heapq.heappush(heap, (r, i))
            if before[i] >= 0 and (r := rank((ids[before[i]], ids[i]), NEVER)) < NEVER:
                heapq.heappush(heap, (r, before[i]))
        return [i for i in ids if i >= 0]

    def stream(self, blocks: Iterable[bytes]) -> Iterator[list[int]]:
        """The ids of one part that arrives in blocks, each as soon as nothing that follows can change it.

        No merge crosses the end of a final token, so what is left is merged anew together with the next block.
        """
        held, spelled = b"", self.merges.spelled
        for block in blocks:
            held += block
            ids, end, count = self.merged(held), 0, 0
            for i in ids:
                if end + len(spelled[i]) > len(held) - self.merges.lookahead:
                    break
                end, count = end + len(spelled[i]), count + 1
            yield ids[:count]
            held = held[end:]
        yield self.merged(held)

    def __missing__(self, stretch: str) -> bytes:
        """The ids of a stretch, part by part; short parts are kept, as they come back beside other marks."""
        short = len(stretch) <= SHORT
        if short and len(self) > KNOWN_STRETCHES:
            self.clear()
        if short and len(parts := self.parts.findall(stretch)) > 1:
            ids = b"".join(map(self.__getitem__, parts))
        else:
            ids = b"".join(array("I", final).tobytes() for found in self.parts.finditer(stretch)
                           for final in self._part(stretch, *found.span()))
        if short:
            self[stretch] = ids
        return ids

    def _part(self, text: str, start: int, end: int) -> Iterator[list[int]]:
        if end - start <= BLOCK:
            yield self.merged(text[start:end].encode())
        else:
            yield from self.stream(text[i:min(i + BLOCK, end)].encode() for i in range(start, end, BLOCK))

    def _plain(self, text: str) -> Iterator[bytes]:
        start = 0
        while start < len(text):
            cut = STRETCH_END.search(text, start + SLICE)
            end = cut.start() if cut else len(text)
            yield b"".join(map(self.__getitem__, STRETCH.findall(text, start, end)))
            start = end

    def encode(self, text: str) -> bytes:
        """The ids of a whole text. A special token's own string has that token's id."""
        if not self.merges.special:
            return b"".join(self._plain(text))
        out = []
        for i, part in enumerate(self.specials.split(text)):
            out += [array("I", [self.merges.special[part]]).tobytes()] if i % 2 else self._plain(part)
        return b"".join(out)


_ENCODERS: dict[str, Encoder] = {}


def process_encoder(job: str, merges: Merges) -> Encoder:
    """The encoder that all tasks of ``job`` in this process share, with the words that earlier ones met."""
    if job not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[job] = Encoder(merges)
    return _ENCODERS[job]


def text_of(ids: memoryview, spelled: dict[int, bytes]) -> Iterator[str]:
    """The text that ids spell, in parts; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, len(ids), SLICE):
        yield decoder.decode(b"".join(map(spelled.get, ids[start:start + SLICE].tolist(), repeat(b""))))
    yield decoder.decode(b"", final=True)


def _converted(frame: DataFrame, column: str, name: str, kind: pa.DataType, convert) -> DataFrame:
    """``frame`` with a column ``name``: each value of ``column`` converted, in batches of a few megabytes."""
    kept = [c for c in frame.columns if c != name]
    place = kept.index(column)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = convert()
        for batch in rows:
            out, start, held = [], 0, 0
            for i, value in enumerate(batch.column(place)):
                out.append(change(value))
                held += len(out[-1])
                if held > 8_000_000 or i == batch.num_rows - 1:
                    own = batch.slice(start, len(out))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(out, kind)], names=[*batch.schema.names, name])
                    out, start, held = [], i + 1, 0

    chosen = frame.select(*kept)
    return chosen.mapInArrow(run, T.StructType([*chosen.schema, T.StructField(name, T.BinaryType() if kind == pa.binary() else T.StringType())]))


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``ids``) of every row of ``docs``: its text's ids as little-endian unsigned 32-bit numbers.

    The ids are those of the tokenizer's own library without added special tokens; a special token's string
    inside a text has that token's id. Null and empty texts have no ids (an empty value). Null and repeated
    document ids are kept, other columns dropped.
    """
    merges, job = Merges.read(tokenizer_path), uuid.uuid4().hex

    def convert():
        encoder = process_encoder(job, merges)
        return lambda text: encoder.encode(text.as_py() or "")

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return _converted(rows, "text", "ids", pa.binary(), convert).select(F.col("id").alias(id_col), "ids")


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded`` (replaced if there is one): the text that the ids spell, special tokens
    included. Null ids spell the empty text."""
    spelled = Merges.read(tokenizer_path).spelled

    def convert():
        return lambda ids: "".join(text_of(memoryview(ids.as_py() or b"").cast("I"), spelled))

    return _converted(encoded, ids_col, "decoded", pa.string(), convert)
