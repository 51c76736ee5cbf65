"""Packs tokenized documents into training sequences of bounded length, in their order.

Each task lays its documents end to end and chooses the cuts by dynamic programming: a
sequence costs its padding, a cut inside a document costs a truncation penalty. The best
earlier cut for each position comes from a monotone queue, so a boundary costs constant
time. Finished sequences leave the task as it goes; only the last few wait for more text.
"""

from __future__ import annotations

import re
from array import array
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.byte_bpe import PART, Encoder, Merges

LONG_GAP = 100_000
GAP = re.compile(rf"\s{{{LONG_GAP}}}")
# Sentence ends closer than this many tokens count as one place to cut.
SHORTEST_CUT = 24
HORIZON = 64
SEQUENCE_COST, SENTENCE_CUT, WORD_CUT = 16, 8, 256


def text_encoder(merges: Merges) -> Callable[[str], array]:
    """Ids of whole texts, as the tokenizer's own library gives them.

    The fast encoder takes special tokens' strings for ordinary text, and its pattern runs out of stack in very
    long white space. Texts with either are read as a stream instead.
    """
    import tiktoken

    own = set(merges.special.values())
    ranks = {token: i for i, token in merges.spelled.items() if i not in own}
    fast = tiktoken.Encoding("packing", pat_str=PART, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    streamed = Encoder(merges)

    def encode(text: str) -> array:
        if any(map(text.__contains__, merges.special)) or (len(text) > LONG_GAP and GAP.search(text)):
            return array("I", streamed.encode(text))
        return array("I", fast(text))
    return encode


def best_cuts(ends: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indexes into ``ends`` (ascending positions, none over ``length`` apart) after which sequences end.

    Minimises, over all sequences, the padding to ``length`` (none at a power of two), the
    penalty of the cut and a small cost for the sequence itself. The last position is always a cut.
    """
    positions = [0, *ends.tolist()]
    at = np.array(positions)
    exact: dict[int, list[int]] = {}
    for power in range(length.bit_length()):
        start = np.searchsorted(at, at - (1 << power))
        for j in np.flatnonzero((at >= 1 << power) & (at[start] == at - (1 << power)) & ((1 << power) <= length)).tolist():
            exact.setdefault(j, []).append(int(start[j]))
    cost, back = [0.0], [0]
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # cost + position rises towards the end
    for j, penalty in enumerate(penalties.tolist(), 1):
        here = positions[j]
        while positions[queue[0][1]] < here - length:
            queue.popleft()
        least, source = queue[0][0] + length - here, queue[0][1]
        for i in exact.get(j, ()):
            if cost[i] < least:
                least, source = cost[i], i
        least += penalty + SEQUENCE_COST
        cost.append(least)
        back.append(source)
        while queue and queue[-1][0] >= least + here:
            queue.pop()
        queue.append((least + here, j))
    cuts, j = [], len(positions) - 1
    while j:
        cuts.append(j - 1)
        j = back[j]
    return cuts[::-1]


class Packer:
    """Takes documents one by one and gives the pieces of finished sequences."""

    def __init__(self, length: int, sentence_end: np.ndarray, first_sequence: int):
        self.length, self.sentence_end, self.sequence = length, sentence_end, first_sequence
        self.waiting: list[tuple[object, int, int, np.ndarray]] = []  # id, start, tokens of the document, ids
        self.held = 0

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[tuple]:
        room, step = HORIZON * self.length, 0
        while step < len(ids):  # a very long document is packed in parts
            part = ids[step:step + room]
            self.waiting.append((doc_id, step, len(ids), part))
            self.held, step = self.held + len(part), step + room
            if self.held >= room:
                yield from self.pack(keep=4)

    def pack(self, keep: int = 0) -> Iterator[tuple]:
        """Pieces of all sequences but the last ``keep``, whose tokens go on waiting."""
        if not self.held:
            return
        ends, costs, begin = [], [], 0
        for _, start, total, ids in self.waiting:
            inner = np.flatnonzero(self.sentence_end[ids[:-1]]) + 1
            inner = inner[np.diff(inner // SHORTEST_CUT, prepend=0) > 0]
            ends += [inner + begin, [begin + len(ids)]]
            costs += [np.full(len(inner), SENTENCE_CUT), [0 if start + len(ids) == total else SENTENCE_CUT]]
            begin += len(ids)
        ends, costs = np.concatenate(ends).astype(np.int64), np.concatenate(costs)
        gaps = np.diff(ends, prepend=0)
        long = np.flatnonzero(gaps > self.length)
        extra = [np.arange(ends[i] - gaps[i] + self.length, ends[i], self.length) for i in long]
        if extra:
            more = np.concatenate(extra)
            order = np.argsort(ends := np.concatenate([ends, more]), kind="stable")
            ends, costs = ends[order], np.concatenate([costs, np.full(len(more), WORD_CUT)])[order]
        cuts = ends[best_cuts(ends, costs, self.length)].tolist()
        cuts = cuts[:-keep] if keep else cuts
        begin, cut, offset, rest = 0, 0, 0, []
        for doc_id, start, total, ids in self.waiting:
            used = 0
            while used < len(ids) and cut < len(cuts):
                size = min(len(ids) - used, cuts[cut] - begin - used)
                yield doc_id, start + used, ids[used:used + size], total, self.sequence, offset
                used, offset = used + size, offset + size
                if begin + used == cuts[cut]:
                    cut, offset, self.sequence = cut + 1, 0, self.sequence + 1
            if used < len(ids):
                rest.append((doc_id, start + used, total, ids[used:]))
            begin += len(ids)
        self.waiting, self.held = rest, sum(len(r[3]) for r in rest)


def _pack(merges: Merges, end_id: int, length: int):
    names = ["id", "start", "tokens", "doc_tokens", "sequence_id", "offset"]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(merges)
        sentence_end = np.zeros(max(end_id, *merges.spelled) + 1, bool)
        sentence_end[[i for i, t in merges.spelled.items() if t[-1:] in b".!?" or b"\n" in t]] = True
        packer = Packer(length, sentence_end, TaskContext.get().partitionId() << 40)
        ready, kind = [], None

        def batch() -> pa.RecordBatch:
            columns = list(zip(*ready, strict=True))
            columns[2] = [ids.tobytes() for ids in columns[2]]
            ready.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), pa.array(columns[1], pa.int64()),
                                               pa.array(columns[2], pa.binary()),
                                               *(pa.array(c, pa.int64()) for c in columns[3:])], names=names)

        for rows_in in rows:
            kind = rows_in.schema.field(0).type
            for doc_id, text in zip(rows_in.column(0).to_pylist(), rows_in.column(1), strict=True):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                ids = np.frombuffer(ids, "<u4")
                for piece in packer.add(doc_id, ids):
                    ready.append(piece)
                    if len(ready) >= 1000:
                        yield batch()
        ready.extend(packer.pack())
        if ready:
            yield batch()
    return run


def packed_sequences(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents, packed into sequences of at most ``length`` tokens.

    A document's tokens are those of its text, then ``end_id``; a null text counts as empty, and
    a special token's string has that token's id. Sequences hold documents in their order
    and end at a document's or sentence's end where that costs little padding. A sentence that is longer
    than a sequence is cut inside.

    Columns: the id, ``start`` (tokens of the document before the piece), ``tokens`` (ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``
    (the piece's place in its sequence). Null and repeated ids are kept as they are.
    ``tokenizer_path`` is read once, where this function is called.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                .mapInArrow(_pack(Merges.read(tokenizer_path), end_id, length),
                            f"id {kind}, start long, tokens binary, doc_tokens long, sequence_id long, offset long")
                .withColumnRenamed("id", id_col))
