"""The recurrent network, checked against a plain loop over symbols and against measured slopes."""

import numpy as np

from souk.llm.recurrent import CLASS_OF, FREQUENT, PARAMETERS, STATE, SYMBOLS, WORD_CLASSES, Network, first_weights, run_texts, views


def made_up(seed: int, lengths: list[int]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Weights that are not nearly zero, and texts of random symbols."""
    rng = np.random.default_rng(seed)
    flat = first_weights(rng.integers(0, 50, SYMBOLS).astype(float)) + rng.normal(0, 0.3, PARAMETERS).astype(np.float32)
    return flat, [rng.integers(0, SYMBOLS, n).astype(np.uint16) for n in lengths]


def plain_score(flat: np.ndarray, text: np.ndarray, start: int) -> float:
    part = {name: m.astype(np.float64) for name, m in views(flat).items()}
    log_share = lambda values, i: values[i] - np.log(np.exp(values).sum())
    state, before, total = np.zeros(STATE), start, 0.0
    for symbol in text.tolist():
        given, own = part["inputs"][before], state @ part["gates"]
        reset, keep = np.split(1 / (1 + np.exp(-(given[:2 * STATE] + own[:2 * STATE]))), 2)
        state = (1 - keep) * np.tanh(given[2 * STATE:] + reset * own[2 * STATE:]) + keep * state
        total += log_share(np.append(state, 1) @ part["classes"], CLASS_OF[symbol])
        if symbol < FREQUENT:
            total += log_share(np.append(state, 1) @ part["words"][CLASS_OF[symbol]], symbol // WORD_CLASSES)
        before = symbol
    return total


def test_scores_of_whole_texts_equal_a_plain_loop():
    flat, texts = made_up(1, [1, 15, 16, 17, 40, 700, 3] + [5] * 600)
    got = dict(run_texts(Network(flat), enumerate(texts), 7))
    assert sorted(got) == list(range(len(texts)))
    for i in [*range(7), 300, 606]:
        want = plain_score(flat, texts[i], 7)
        assert abs(got[i] - want) < 1e-4 * abs(want)


def test_learning_follows_the_measured_slopes():
    flat, texts = made_up(2, [16] * 8)
    network = Network(flat, learns=True)
    now = np.array(texts, np.int32).T
    before = np.concatenate([np.full((1, 8), 7), now[:-1]])
    network.window(before, now, np.ones(now.shape, bool), np.zeros((8, STATE), np.float32))
    slopes = np.sqrt(np.maximum(network.squares - 1e-8, 0)) * np.sign(network.flat - flat)
    tried = [int(part[np.argmax(np.abs(slopes[part]))])
             for part in np.array_split(np.arange(PARAMETERS), 12)]
    for i in tried:
        moved = [flat.astype(np.float64) for _ in range(2)]
        moved[0][i] -= 1e-4
        moved[1][i] += 1e-4
        low, high = (sum(plain_score(m, t, 7) for t in texts) / now.size for m in moved)
        assert abs((high - low) / 2e-4 - slopes[i]) < 0.02 * abs(slopes[i]) + 1e-4
