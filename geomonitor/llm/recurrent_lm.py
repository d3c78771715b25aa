"""A small gated recurrent language model in NumPy.

One layer of gated units reads word numbers; the output softmax is factored into a class and a
word within it. Training backpropagates through windows of fixed length and carries the state
from one window to the next; so does scoring, which covers texts of any length.
Word 0 ends every text and also stands before its first word.

States and gates lie in memory unit by unit, and scores of classes or members one class or member
after the other, so that NumPy works on long runs of numbers.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

MEMBERS = 64
NEVER = np.float32(-1e4)


def _exponentials(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the scores of each column by exponentials relative to its largest one; return these largest ones and the sums."""
    largest = scores.max(axis=0)
    scores -= largest
    np.exp(scores, out=scores)
    return largest, scores.sum(axis=0)


@dataclass
class RecurrentModel:
    """Parameters. Word ``w`` is member ``w % MEMBERS`` of class ``w // MEMBERS``.

    ``inputs`` holds each word's contribution to the update gate, the reset gate and the candidate.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_word: np.ndarray
    word_bias: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, units: int, seed: int) -> RecurrentModel:
        """An untrained model that knows how frequent each word is; count 0: the word never occurs."""
        rng = np.random.default_rng(seed)
        classes = -(-len(counts) // MEMBERS)
        table = np.zeros(classes * MEMBERS)
        table[:len(counts)] = counts
        table = table.reshape(classes, MEMBERS)
        with np.errstate(divide="ignore"):
            class_bias, word_bias = (np.maximum(np.log(x), NEVER).astype(np.float32) for x in (table.sum(axis=1), table))
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(units)).astype(np.float32)
        return cls(draw(table.size, 3 * units), draw(units, 3 * units), draw(units, classes) * np.float32(0.1), class_bias,
                   draw(classes, units, MEMBERS) * np.float32(0.1), word_bias)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.to_class, self.class_bias, self.to_word, self.word_bias]

    def step(self, state: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state of each row, and the gates that led to it."""
        units = state.shape[1]
        gates, own = np.asfortranarray(self.inputs[words]), (self.recurrent.T @ state.T).T
        both, candidate, own_part = gates[:, :2 * units], gates[:, 2 * units:], own[:, 2 * units:]
        both += own[:, :2 * units]
        both *= 0.5
        np.tanh(both, out=both)
        both += 1
        both *= 0.5
        update, reset = both[:, :units], both[:, units:]
        candidate += reset * own_part
        np.tanh(candidate, out=candidate)
        after = state - candidate
        after *= update
        after += candidate
        return after, update, reset, candidate, own_part

    def blocks(self, targets: np.ndarray, rows: int) -> list[np.ndarray]:
        """Places of ``targets`` in order of their classes, in blocks that fit the processor's cache."""
        order = np.argsort((targets // MEMBERS).astype(np.min_scalar_type(len(self.class_bias))), kind="stable")
        return [order[low:low + rows] for low in range(0, len(order), rows)]

    def runs(self, kind: np.ndarray) -> list[tuple[int, slice]]:
        """Each class that occurs in the sorted ``kind``, and where."""
        ends = np.searchsorted(kind, np.arange(len(self.class_bias) + 1)).tolist()
        return [(c, slice(a, b)) for c, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]

    def class_scores(self, states: np.ndarray) -> np.ndarray:
        """A row per class, a column per state."""
        scores = self.to_class.T @ states.T
        scores += self.class_bias[:, None]
        return scores

    def member_scores(self, states: np.ndarray, runs: list[tuple[int, slice]]) -> np.ndarray:
        """A row per member of the class of each state, a column per state."""
        scores = np.empty((MEMBERS, len(states)), states.dtype)
        for c, run in runs:
            np.add(self.to_word[c].T @ states[run].T, self.word_bias[c][:, None], out=scores[:, run])
        return scores

    def log_probability(self, states: np.ndarray, targets: np.ndarray, rows: int = 1024) -> np.ndarray:
        """Natural logarithm of the probability of each target after each state."""
        out = np.empty(len(targets), states.dtype)
        for at in self.blocks(targets, rows):
            own, (kind, member), column = states[at], np.divmod(targets[at], MEMBERS), np.arange(len(at))
            found = np.zeros(len(at), states.dtype)
            for scores, target in ((self.class_scores(own), kind), (self.member_scores(own, self.runs(kind)), member)):
                found += scores[target, column]
                largest, total = _exponentials(scores)
                found -= largest + np.log(total)
            out[at] = found
        return out


def _output_gradient(model: RecurrentModel, states: np.ndarray, targets: np.ndarray, grads: list[np.ndarray], rows: int = 1024) -> np.ndarray:
    """Add the gradients of the output layers to ``grads``; return those of the states."""
    out, scale = np.empty_like(states), states.dtype.type(1 / len(targets))

    def errors(scores: np.ndarray, target: np.ndarray) -> np.ndarray:
        scores *= scale / _exponentials(scores)[1]
        scores[target, np.arange(len(target))] -= scale
        return scores

    for at in model.blocks(targets, rows):
        own, (kind, member) = states[at], np.divmod(targets[at], MEMBERS)
        error = errors(model.class_scores(own), kind)
        grads[2] += own.T @ error.T
        grads[3] += error.sum(axis=1)
        back = error.T @ model.to_class.T
        runs = model.runs(kind)
        error = errors(model.member_scores(own, runs), member)
        for c, run in runs:
            grads[4][c] += own[run].T @ error[:, run].T
            back[run] += error[:, run].T @ model.to_word[c].T
        grads[5][[c for c, _ in runs]] += np.add.reduceat(error, [run.start for _, run in runs], axis=1).T
        out[at] = back
    return out


def gradients(model: RecurrentModel, state: np.ndarray, words: np.ndarray, grads: list[np.ndarray] | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradients of the mean loss over a window, and the state after it.

    ``words`` has a column per stream and a row per step; each row predicts the next one.
    The gradients are added to ``grads`` if given.
    """
    steps, width = len(words) - 1, words.shape[1]
    units = state.shape[1]
    grads = grads or [np.zeros_like(p) for p in model.parameters()]
    goes_on = (words[:-1] != 0).astype(state.dtype)
    room = np.empty((7, steps, units, width), state.dtype)
    before, after, to_candidate, error = room[:4]
    # What the next state's error means for the update gate, the reset gate and the candidate's recurrent part.
    slopes = room[4:].reshape(steps, 3, units, width)
    updates = []
    for t in range(steps):
        np.multiply(state.T, goes_on[t], out=before[t])
        state, *gates = model.step(before[t].T, words[t])
        update, reset, candidate, own = (x.T for x in gates)
        after[t] = state.T
        updates.append(update)
        closed = 1 - update
        np.multiply(closed, 1 - candidate * candidate, out=to_candidate[t])
        closed *= update
        np.multiply(before[t] - candidate, closed, out=slopes[t, 0])
        np.multiply(to_candidate[t], reset, out=slopes[t, 2])
        own *= 1 - reset
        np.multiply(slopes[t, 2], own, out=slopes[t, 1])
    back = _output_gradient(model, after.transpose(0, 2, 1).reshape(-1, units), words[1:].ravel(), grads)
    error[:] = back.reshape(steps, width, units).transpose(0, 2, 1)
    later = np.zeros((units, width), state.dtype)
    flat = slopes.reshape(steps, 3 * units, width)
    for t in reversed(range(steps)):
        error[t] += later
        slopes[t] *= error[t]
        later = model.recurrent @ flat[t]
        updates[t] *= error[t]
        later += updates[t]
        later *= goes_on[t]
    grads[1] += (before @ flat.transpose(0, 2, 1)).sum(axis=0)
    np.multiply(error, to_candidate, out=slopes[:, 2])
    order = np.argsort(words[:-1], axis=None, kind="stable")
    seen, first = np.unique(words[:-1].ravel()[order], return_index=True)
    grads[0][seen] += np.add.reduceat(flat.transpose(0, 2, 1).reshape(-1, 3 * units)[order], first)
    return grads, state


def _adapt(p: np.ndarray, gradient: np.ndarray, first: np.ndarray, second: np.ndarray, pace: float, size: int = 1 << 14) -> None:
    """One step of Adam in place, piece by piece so that all of it stays in the processor's cache; sets ``gradient`` to 0.

    ``first`` and ``second`` are the sums behind the moving averages: 10 and 1000 times these.
    """
    p, gradient, first, second = (x.reshape(-1) for x in (p, gradient, first, second))
    root = 0.001**0.5
    for low in range(0, p.size, size):
        g, a, b = (x[low:low + size] for x in (gradient, first, second))
        a *= 0.9
        a += g
        b *= 0.999
        g *= g
        b += g
        np.sqrt(b, out=g)
        g += 1e-8 / root
        np.divide(a, g, out=g)
        g *= 0.1 * pace / root
        p[low:low + size] -= g
        g[:] = 0


def train(model: RecurrentModel, pieces: Iterable[np.ndarray], rate: float = 0.005, streams: int = 256, window: int = 20) -> int:
    """Fit ``model`` in place, once over every word of ``pieces``; return how many words these had.

    A piece holds whole texts end to end as word numbers, each text ended by 0.
    """
    grads, first, second = ([np.zeros_like(p) for p in model.parameters()] for _ in range(3))
    done = used = 0
    for words in pieces:
        width = min(streams, -(-len(words) // (2 * window)))
        length = -(-len(words) // max(width, 1))
        # Each stream ends with the first word of the next one, and the last stream with that of the first.
        table = words[(np.arange(length + 1)[:, None] + length * np.arange(width)) % max(len(words), 1)]
        state = np.zeros((width, len(model.recurrent)), np.float32)
        for at in range(0, length if width else 0, window):
            _, state = gradients(model, state, table[at:at + window + 1], grads)
            done += 1
            pace = rate * float(np.sqrt(1 - 0.999**done) / (1 - 0.9**done))
            for p, g, a, b in zip(model.parameters(), grads, first, second):
                _adapt(p, g, a, b, pace)
        used += len(words)
    return used


def score(model: RecurrentModel, words: np.ndarray, offsets: np.ndarray, window: int = 32, rows: int = 2048) -> np.ndarray:
    """Natural logarithm of the probability of whole texts; text ``d`` is ``words[offsets[d]:offsets[d + 1]]``.

    Each text ends with 0. Texts of similar length advance together, window by window.
    """
    lengths = np.diff(offsets)
    total = np.zeros(len(lengths))
    order = np.argsort(-lengths, kind="stable")
    for low in range(0, len(order), rows):
        texts = order[low:low + rows]
        state = np.zeros((len(texts), model.recurrent.shape[0]), np.float32)
        last = np.zeros(len(texts), np.int64)
        for at in range(0, int(lengths[texts[0]]), window):
            active = int(np.searchsorted(-lengths[texts], -at, side="left"))
            texts, state, last = texts[:active], state[:active], last[:active]
            place = at + np.arange(min(window, int(lengths[texts[0]]) - at))
            inside = place[:, None] < lengths[texts][None, :]
            target = np.where(inside, words[np.minimum(offsets[texts][None, :] + place[:, None], len(words) - 1)], 0)
            states = np.empty((*target.shape, state.shape[1]), np.float32)
            for t in range(len(place)):
                state = model.step(state, last)[0]
                states[t], last = state, target[t]
            found = np.zeros(target.shape)
            found[inside] = model.log_probability(states[inside], target[inside])
            total[texts] += found.sum(axis=0)
    return total
