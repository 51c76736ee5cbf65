"""A gated recurrent language model in numpy: class-factored softmax, truncated backpropagation.

Inputs are symbols: frequent words have one each, all other words share one per ending.
The output first chooses a class. Frequent words lie in ``WORD_CLASSES`` classes of
``CLASS_WORDS``, and a second softmax chooses the word; each shared symbol is a class by itself.
Texts run side by side in lanes. A lane's state is carried from window to window to the end
of its text, so every prediction rests on the whole text before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np

WORD_CLASSES, CLASS_WORDS, ENDINGS, STATE = 16, 64, 32, 16
FREQUENT = WORD_CLASSES * CLASS_WORDS
SYMBOLS = FREQUENT + ENDINGS
# Windows have WINDOW steps. When few texts are left, they grow to LONGEST_WINDOW steps at most,
# so that a window still has about FEWEST tokens to learn from.
WINDOW, LONGEST_WINDOW, FEWEST = 16, 256, 2048
LANES = 512
# The last row of the output matrices is the bias: it belongs to a state value that is always 1.
SHAPES = {"inputs": (SYMBOLS, 3 * STATE), "gates": (STATE, 3 * STATE), "classes": (STATE + 1, WORD_CLASSES + ENDINGS),
          "words": (WORD_CLASSES, STATE + 1, CLASS_WORDS)}
PARAMETERS = sum(math.prod(s) for s in SHAPES.values())
# Neighbouring ranks lie in different classes, so that classes are about equally frequent.
CLASS_OF = np.concatenate([np.arange(FREQUENT) % WORD_CLASSES, WORD_CLASSES + np.arange(ENDINGS)]).astype(np.uint8)


def views(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The model's matrices as views of one vector."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = math.prod(shape)
        out[name], at = flat[at:at + size].reshape(shape), at + size
    return out


def first_weights(counts: np.ndarray) -> np.ndarray:
    """Weights that predict each symbol by its count, with small random recurrent weights."""
    flat = np.random.default_rng(5).normal(0, 0.1, PARAMETERS).astype(np.float32)
    part = views(flat)
    part["classes"][:], part["words"][:] = part["classes"] * 0.1, part["words"] * 0.1
    total = np.log(counts.sum() + 1)
    part["classes"][-1] = np.log(np.bincount(CLASS_OF, counts + 0.1)) - total
    part["words"][:, -1] = np.log(counts[:FREQUENT] + 0.1).reshape(CLASS_WORDS, WORD_CLASSES).T - total
    return flat


def _softmax(states: np.ndarray, weights: np.ndarray, target: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of the targets, and the sums that turn the values left in ``room`` into probabilities."""
    values = np.matmul(states, weights, out=room)
    if np.abs(weights).sum(axis=0).max() > 60:  # states lie within -1 and 1, so only such weights could overflow
        np.minimum(values, 60, out=values)
    chosen = values[np.arange(len(values)), target]
    np.exp(values, out=values)
    total = values @ np.ones(values.shape[1], np.float32)
    return chosen - np.log(total), total


def _slopes(states: np.ndarray, weights: np.ndarray, target: np.ndarray, values: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the weights and of the states, from what ``_softmax`` left; dividing the states is cheaper than the values."""
    values[np.arange(len(values)), target] -= total
    share = 1 / total[:, None]
    return (states * share).T @ values, (values @ weights[:-1].T) * share


class Network:
    def __init__(self, flat: np.ndarray, learns: bool = False):
        self.flat, self.part, self.learns = flat.copy(), None, learns
        self.part = views(self.flat)
        self.squares = np.full(PARAMETERS, 1e-8, np.float32) if learns else None
        self.room: dict[str, np.ndarray] = {}

    def space(self, name: str, *shape: int) -> np.ndarray:
        """An array to write into; the same memory serves all windows."""
        size = math.prod(shape)
        if name not in self.room or len(self.room[name]) < size:
            self.room[name] = np.empty(size, np.float32)
        return self.room[name][:size].reshape(shape)

    def window(self, before: np.ndarray, symbols: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities (time x lanes) of ``symbols``, and the state after them; takes one training step if it learns."""
        p, (steps, lanes) = self.part, symbols.shape
        given = np.take(p["inputs"], before, axis=0, out=self.space("given", steps, lanes, 3 * STATE), mode="clip")
        states = self.space("states", steps + 1, lanes, STATE)
        states[0], kept = state, []
        half, one = np.float32(0.5), np.float32(1)
        for t in range(steps):
            from_state = states[t] @ p["gates"]
            candidate = from_state[:, 2 * STATE:]
            gate = given[t, :, :2 * STATE] + from_state[:, :2 * STATE]
            gate *= half
            np.tanh(gate, out=gate)
            gate += one
            gate *= half
            reset, keep = gate[:, :STATE], gate[:, STATE:]
            new = reset * candidate
            new += given[t, :, 2 * STATE:]
            np.tanh(new, out=new)
            after = np.subtract(states[t], new, out=states[t + 1])
            after *= keep
            after += new
            if self.learns:
                kept.append((reset, keep, new, candidate))
        where = np.flatnonzero(real)
        hidden, target = self.space("hidden", len(where), STATE + 1), symbols.ravel()[where]
        hidden[:, :STATE], hidden[:, STATE] = states[1:].reshape(-1, STATE)[where], 1
        cls = CLASS_OF[target]
        values = self.space("values", len(where), WORD_CLASSES + ENDINGS)
        logs, total = _softmax(hidden, p["classes"], cls, values)
        grads = views(np.zeros(PARAMETERS, np.float32)) if self.learns else None
        if self.learns:
            grads["classes"][:], d_hidden = _slopes(hidden, p["classes"], cls, values, total)
        order = np.argsort(cls, kind="stable")
        ends = np.searchsorted(cls[order], np.arange(WORD_CLASSES + 1))
        for c in range(WORD_CLASSES):
            own = order[ends[c]:ends[c + 1]]
            if len(own):
                h, word, weights = hidden[own], target[own] // WORD_CLASSES, p["words"][c]
                values = self.space("word", len(own), CLASS_WORDS)
                more, total = _softmax(h, weights, word, values)
                logs[own] += more
                if self.learns:
                    grads["words"][c], d_own = _slopes(h, weights, word, values, total)
                    d_hidden[own] += d_own
        if self.learns:
            d_states = np.zeros((steps * lanes, STATE), np.float32)
            d_states[where] = d_hidden
            self._learn(grads, d_states.reshape(steps, lanes, STATE), states, kept, before, len(where))
        out = np.zeros(steps * lanes, np.float32)
        out[where] = logs
        return out.reshape(steps, lanes), states[-1].copy()

    def _learn(self, grads: dict, d_states: np.ndarray, states: np.ndarray, kept: list, before: np.ndarray, count: int) -> None:
        """Backpropagation through the window's steps, then one step of Adagrad."""
        steps, lanes, _ = d_states.shape
        d_given = self.space("given", steps, lanes, 3 * STATE)  # what was given is no longer needed
        later = np.zeros((lanes, STATE), np.float32)
        for t in reversed(range(steps)):
            reset, keep, new, candidate = kept[t]
            d = d_states[t] + later
            d_new = d * (1 - keep) * (1 - new * new)
            d_given[t, :, 2 * STATE:] = d_new
            d_given[t, :, :STATE] = d_new * candidate * reset * (1 - reset)
            d_given[t, :, STATE:2 * STATE] = d * (states[t] - new) * keep * (1 - keep)
            from_state = d_given[t].copy()
            from_state[:, 2 * STATE:] *= reset
            grads["gates"] += states[t].T @ from_state
            later = from_state @ self.part["gates"].T + d * keep
        symbol = before.ravel().astype(np.int16)
        order = np.argsort(symbol, kind="stable")
        firsts = np.flatnonzero(np.diff(symbol[order], prepend=-1))
        ordered = np.take(d_given.reshape(-1, 3 * STATE), order, axis=0, out=self.space("ordered", steps * lanes, 3 * STATE), mode="clip")
        grads["inputs"][symbol[order][firsts]] = np.add.reduceat(ordered, firsts, axis=0)
        flat = np.concatenate([g.ravel() for g in grads.values()]) / max(1, count)
        self.squares += flat * flat
        self.flat -= 0.05 * flat / np.sqrt(self.squares)


def run_texts(network: Network, texts: Iterable[tuple[int, np.ndarray]], start: int) -> Iterator[tuple[int, float]]:
    """(key, natural log-probability) of each text of symbols, as texts end; holds one text per lane."""
    texts = iter(texts)
    keys, symbols, at, sums = [], [], [], np.zeros(0)
    state, last = np.zeros((0, STATE), np.float32), np.zeros(0, np.int32)
    more = True
    while True:
        while more and len(keys) < LANES:
            one = next(texts, None)
            if one is None:
                more = False
                break
            key, text = one
            keys.append(key)
            symbols.append(text)
            at.append(0)
        if not keys:
            return
        new = len(keys) - len(state)
        state = np.concatenate([state, np.zeros((new, STATE), np.float32)])
        last = np.concatenate([last, np.full(new, start, np.int32)])
        sums = np.concatenate([sums, np.zeros(new)])
        steps = min(max(WINDOW, FEWEST // len(keys)), LONGEST_WINDOW)
        now = np.full((len(keys), steps), -1, np.int32)
        for lane, (text, a) in enumerate(zip(symbols, at, strict=True)):
            part = text[a:a + steps]
            now[lane, :len(part)] = part
        now = now.T
        real = now >= 0
        now = np.maximum(now, 0)
        logs, state = network.window(np.concatenate([last[None], now[:-1]]), now, real, state)
        sums, last = sums + logs.sum(axis=0, dtype=np.float64), now[-1]
        at = [a + steps for a in at]
        over = np.array([a >= len(s) for s, a in zip(symbols, at, strict=True)])
        if over.any():
            yield from ((keys[i], float(sums[i])) for i in np.flatnonzero(over).tolist())
            going = np.flatnonzero(~over).tolist()
            keys, symbols, at = ([x[i] for i in going] for x in (keys, symbols, at))
            state, last, sums = state[going], last[going], sums[going]
