"""A gated recurrent network over word ids, in numpy.

The output softmax has two factors: the class of the next word, then the word within its
class. Ids run from the most frequent word; classes are runs of ids, about as many as each
holds. The last id stands for all rarer words and is a class of its own. Biases start at the logarithms of
the words' shares, so an untrained network is a unigram model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

UNITS = 16
#: Texts read side by side, and steps of a window. Errors flow back through one window;
#: states are carried on into the next.
LANES, WINDOW = 256, 32


def new_weights(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Weights for words of the given counts; the last count is that of all rarer words."""
    size, random = len(counts) - 1, np.random.default_rng(7)
    held = math.isqrt(size - 1) + 1
    share = (counts + 1.0) / (counts.sum() + len(counts))
    classes = np.append(np.add.reduceat(share[:-1], np.arange(0, size, held)), share[-1])
    draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    inner = np.full(-(-size // held) * held, -30.0, np.float32)
    inner[:size] = np.log(share[:-1] / classes[np.arange(size) // held])
    return {
        "input": draw(size + 1, 3 * UNITS), "state": draw(UNITS, 3 * UNITS),
        "class": np.zeros((UNITS, len(classes)), np.float32), "class_bias": np.log(classes).astype(np.float32),
        "word": np.zeros((len(classes) - 1, UNITS, held), np.float32), "word_bias": inner.reshape(-1, held),
    }


def lanes(ids: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole texts laid end to end in lanes, as windows of positions in ``ids`` (-1 past a
    lane's end) and marks where a text starts."""
    load, rows = np.zeros(LANES, np.int64), [[] for _ in range(LANES)]
    for i in np.argsort(-np.diff(offsets), kind="stable").tolist():
        lane = int(load.argmin())
        rows[lane].append(np.arange(offsets[i], offsets[i + 1]))
        load[lane] += offsets[i + 1] - offsets[i]
    table = np.full((-(-int(load.max()) // WINDOW) * WINDOW, LANES), -1)
    for lane, row in enumerate(rows):
        if row:
            table[: load[lane], lane] = np.concatenate(row)
    starts = np.zeros(len(ids) + 1, bool)
    starts[offsets[:-1]] = True
    for low in range(0, len(table), WINDOW):
        part = table[low : low + WINDOW]
        yield part, starts[part] & (part >= 0)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    def __init__(self, weights: dict[str, np.ndarray], end: int):
        self.w, self.end, self.squares = weights, end, {k: np.full_like(v, 1e-3) for k, v in weights.items()}

    def run(self, ids: np.ndarray, offsets: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Natural log-probability of each id, given those before it in its text. With a
        rate above 0, the weights also learn, window by window."""
        out, state = np.zeros(len(ids)), np.zeros((LANES, UNITS), np.float32)
        before = np.concatenate(([self.end], ids[:-1]))
        for at, starts in lanes(ids, offsets):
            used = np.flatnonzero(at[0] >= 0)  # lanes fill from the top
            if len(used) < LANES:
                at, starts = at[:, used], starts[:, used]
            given = np.where(starts, self.end, before[at])
            states, kept, new = self._read(given, ~starts, state[used])
            state = np.zeros((LANES, UNITS), np.float32)
            state[used] = new
            real = at >= 0
            flat, target = states[real], ids[at[real]]
            out[at[real]], back = self._predict(flat, target, rate > 0)
            if rate:
                error = np.zeros_like(states)
                error[real] = back.pop("states")
                self._learn(back | self._back(given, ~starts, kept, error), rate)
        return out

    def _read(self, given: np.ndarray, carried: np.ndarray, state: np.ndarray):
        inputs, states, kept = self.w["input"][given], np.empty((*given.shape, UNITS), np.float32), []
        for t in range(len(given)):
            state = state * carried[t][:, None]
            inner = state @ self.w["state"]
            gates = _squash(inputs[t, :, : 2 * UNITS] + inner[:, : 2 * UNITS])
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            fresh = np.tanh(inputs[t, :, 2 * UNITS :] + reset * inner[:, 2 * UNITS :])
            kept.append((state, keep, reset, fresh, inner[:, 2 * UNITS :]))
            state = fresh + keep * (state - fresh)
            states[t] = state
        return states, kept, state

    def _predict(self, states: np.ndarray, target: np.ndarray, learn: bool):
        held = self.w["word"].shape[2]
        kind = target // held
        kind[target == len(self.w["input"]) - 1] = len(self.w["class_bias"]) - 1
        score = states @ self.w["class"] + self.w["class_bias"]
        score -= score.max(axis=1, keepdims=True)
        share = np.exp(score)
        total = share.sum(axis=1)
        row = np.arange(len(target))
        out = score[row, kind] - np.log(total)
        back: dict[str, np.ndarray] = {}
        if learn:
            share /= -total[:, None]
            share[row, kind] += 1
            back = {"class": states.T @ share, "class_bias": share.sum(axis=0), "states": share @ self.w["class"].T}
            back |= {k: np.zeros_like(self.w[k]) for k in ("word", "word_bias")}
        order = np.argsort(kind, kind="stable")
        ends = np.searchsorted(kind[order], np.arange(len(self.w["word"]) + 1))
        for k, (low, high) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            if low == high:
                continue
            own = order[low:high]
            near, word = states[own], target[own] - k * held
            score = near @ self.w["word"][k] + self.w["word_bias"][k]
            score -= score.max(axis=1, keepdims=True)
            share = np.exp(score)
            total = share.sum(axis=1)
            out[own] += score[np.arange(len(own)), word] - np.log(total)
            if learn:
                share /= -total[:, None]
                share[np.arange(len(own)), word] += 1
                back["word"][k], back["word_bias"][k] = near.T @ share, share.sum(axis=0)
                back["states"][own] += share @ self.w["word"][k].T
        return out, back

    def _back(self, given: np.ndarray, carried: np.ndarray, kept: list, error: np.ndarray) -> dict[str, np.ndarray]:
        inputs, inner = np.empty((*given.shape, 3 * UNITS), np.float32), np.zeros_like(self.w["state"])
        flow = np.zeros_like(error[0])
        for t in reversed(range(len(given))):
            state, keep, reset, fresh, held = kept[t]
            flow = flow + error[t]
            new = flow * (1 - keep) * (1 - fresh * fresh)
            gates = np.concatenate((flow * (state - fresh) * keep * (1 - keep), new * held * reset * (1 - reset), new), axis=1)
            inputs[t] = gates
            gates = np.concatenate((gates[:, : 2 * UNITS], new * reset), axis=1)
            inner += state.T @ gates
            flow = (flow * keep + gates @ self.w["state"].T) * carried[t][:, None]
        word, place = np.unique(given, return_inverse=True)
        order = np.argsort(place.ravel(), kind="stable")
        first = np.searchsorted(place.ravel()[order], np.arange(len(word)))
        rows = np.zeros_like(self.w["input"])
        rows[word] = np.add.reduceat(inputs.reshape(-1, 3 * UNITS)[order], first)
        return {"input": rows, "state": inner}

    def _learn(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        """Adagrad: steps shrink with the squares of the slopes so far."""
        for k, slope in slopes.items():
            slope = slope / np.float32(LANES * WINDOW)
            self.squares[k] += slope * slope
            self.w[k] = self.w[k] + np.float32(rate) * slope / np.sqrt(self.squares[k])
