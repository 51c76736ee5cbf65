"""Word, shingle and min-hash values of many texts at once, as numpy arrays.

Words are runs of bytes other than ASCII white space, so a text's words are the same in
any language and for any letter case. Every value depends on the text alone: two tasks,
machines or runs agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, _STEP + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:size]


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the first byte's position of each word in ``data``.

    Works through slices of about a megabyte that end between words, so that memory
    stays bounded however long the text is.
    """
    hashes, starts, at = [], [], 0
    raw = np.frombuffer(data, np.uint8)
    while at < len(raw):
        end = min(at + _STEP, len(raw))
        while end < len(raw) and not SPACE[raw[end]]:
            end = min(len(raw), end + 64)
            gap = np.flatnonzero(SPACE[raw[end - 64:end]]) if end < len(raw) else []
            if len(gap):
                end = end - 64 + int(gap[-1])
        piece = raw[at:end]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = ~SPACE[piece]
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(piece)), out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _power_table(_INVERSE, len(piece) + 1)[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def batches(texts: list[bytes | None], limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts that hold about ``limit`` bytes together."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or b"")
        if held >= limit:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def text_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words in order, and the index where each text's words begin (one more at the end)."""
    texts = [t or b"" for t in texts]
    hashes, starts = hash_words(b" ".join(texts))
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, begins)


def text_shingles(texts: list[bytes | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each text, and where each text's begin.

    A text of fewer words has one shingle, the words it has; a text without words has none.
    """
    words, bounds = text_words(texts)
    counts = np.diff(bounds)
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        factor = np.uint64(pow(_BASE, k + 1, 1 << 64))
        total[:len(words) - k] += words[k:] * factor if len(words) > k else np.uint64(0)
    owner = np.repeat(np.arange(len(texts)), counts)
    keep = np.arange(len(words)) <= (bounds[1:] - size)[owner]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        own = words[bounds[i]:bounds[i + 1]]
        total[bounds[i]] = sum(int(w) * pow(_BASE, k + 1, 1 << 64) for k, w in enumerate(own)) % (1 << 64)
        keep[bounds[i]] = True
    values, owner = mix(total[keep]), owner[keep]
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))


def min_hashes(values: np.ndarray, bounds: np.ndarray, functions: int) -> np.ndarray:
    """The least value of each of ``functions`` hash functions over each text's shingles (texts x functions).

    Texts without shingles get the greatest value throughout.
    """
    out = np.full((len(bounds) - 1, functions), np.uint32(0xFFFFFFFF), np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if not len(full):
        return out
    narrow = (values >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(1, 2 * functions + 1, dtype=np.uint64))
    for j in range(functions):
        shift, factor = np.uint32(seeds[2 * j] >> np.uint64(32)), np.uint32(seeds[2 * j + 1] >> np.uint64(32)) | np.uint32(1)
        turned = (narrow ^ shift) * factor
        turned ^= turned >> np.uint32(15)
        turned *= np.uint32(0x2C1B3C6D)
        out[full, j] = np.minimum.reduceat(turned, bounds[:-1][full])
    return out
