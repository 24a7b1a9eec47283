"""A small gated recurrent language model in NumPy.

Words are numbers below ``CLASSES * CLASS_WORDS``. The output is factored: a class is chosen
first, then a word within it, so that a step costs two short softmaxes instead of a long one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CLASSES = 64
CLASS_WORDS = 64
WORDS = CLASSES * CLASS_WORDS
HIDDEN = 32
START = 1  # the number of the token that ends a text; it also stands before each text

RATE = 0.01

_POSITIONS = 32_768
_FEWEST_STREAMS, _MOST_STREAMS, _STREAM_WORDS = 8, 256, 2500
_SHAPES = {
    "word_gates": (WORDS, 3 * HIDDEN), "recurrence": (HIDDEN, 3 * HIDDEN), "class_weights": (HIDDEN, CLASSES),
    "class_bias": (CLASSES,), "word_weights": (CLASSES, HIDDEN, CLASS_WORDS), "word_bias": (CLASSES, CLASS_WORDS)}
_ALL = slice(None)
# Powers of e up to this, and sums of them, are far from the limits of 32-bit floats.
_SAFE_POWER = 40
_SIZE = sum(math.prod(shape) for shape in _SHAPES.values())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Computed in place."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _softmax(x: np.ndarray, chosen: np.ndarray, error: bool) -> np.ndarray:
    """The log of each row's probability of its ``chosen`` column. With ``error``, ``x`` becomes the
    loss's gradient by it, else its values are lost."""
    rows = np.arange(len(x))
    if len(x) and max(x.max(), -x.min()) > _SAFE_POWER:
        x -= x.max(axis=1, keepdims=True)
    picked = x[rows, chosen]
    total = np.exp(x, out=x) @ np.ones(x.shape[1], x.dtype)
    if error:
        x *= (1 / total)[:, None]
        x[rows, chosen] -= 1
    return picked - np.log(total)


@dataclass
class RecurrentModel:
    """Parameters: what each word adds to the gates, the recurrence, and both output layers."""

    word_gates: np.ndarray
    recurrence: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray
    word_weights: np.ndarray
    word_bias: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 7) -> RecurrentModel:
        """A model that predicts words by their overall frequency."""
        draw = np.random.default_rng(seed)
        new = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
        share = np.log((counts + 1.0).reshape(CLASSES, CLASS_WORDS))
        whole = np.log(np.exp(share).sum(axis=1))
        return cls(new(WORDS, 3 * HIDDEN), new(HIDDEN, 3 * HIDDEN), new(HIDDEN, CLASSES) * 0.1,
                   whole.astype(np.float32), new(CLASSES, HIDDEN, CLASS_WORDS) * 0.1,
                   (share - whole[:, None]).astype(np.float32))

    def step(self, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state for each row, and what its gradient needs."""
        given, past = self.word_gates.take(words, axis=0), state @ self.recurrence
        gates = _sigmoid(given[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = reset * past[:, 2 * HIDDEN:]
        new += given[:, 2 * HIDDEN:]
        np.tanh(new, out=new)
        return new + keep * (state - new), (words, state, keep, reset, new, past[:, 2 * HIDDEN:])

    def log_chances(self, states: np.ndarray, words: np.ndarray, gradient: dict | None = None) -> np.ndarray:
        """Natural log of each word's probability after its state. With ``gradient``, the loss's
        gradients by the output layers and by the states are put there; see ``Learner``."""
        order = np.argsort((words // CLASS_WORDS).astype(np.uint8), kind="stable")
        states, classes, places = states[order], words[order] // CLASS_WORDS, words[order] % CLASS_WORDS
        learning = gradient is not None
        error = states @ self.class_weights
        error += self.class_bias
        logs = _softmax(error, classes, learning)
        ends = np.searchsorted(classes, np.arange(CLASSES + 1))
        present = np.flatnonzero(np.diff(ends))
        if learning:
            by_weights = np.empty((len(present), HIDDEN, CLASS_WORDS), np.float32)
            by_bias = np.empty((len(present), CLASS_WORDS), np.float32)
            gradient.update(class_weights=(_ALL, states.T @ error), class_bias=(_ALL, error.sum(0)),
                            word_weights=(present, by_weights), word_bias=(present, by_bias))
            by_state = error @ self.class_weights.T
        for n, c in enumerate(present):
            at = slice(ends[c], ends[c + 1])
            error = states[at] @ self.word_weights[c]
            error += self.word_bias[c]
            logs[at] += _softmax(error, places[at], learning)
            if learning:
                np.matmul(states[at].T, error, out=by_weights[n])
                error.sum(0, out=by_bias[n])
                by_state[at] += error @ self.word_weights[c].T
        out = np.empty_like(logs)
        out[order] = logs
        if learning:
            gradient["states"] = np.empty_like(by_state)
            gradient["states"][order] = by_state
        return out

    def score(self, words: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Natural log probability of each text; text ``i`` is ``words[begins[i]:begins[i + 1]]``.

        All texts advance together, the longest first, and each one's state is carried from its
        first word to its last.
        """
        lengths = np.diff(begins)
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = begins[:-1][order], lengths[order]
        total = np.zeros(len(sizes))
        state = np.zeros((len(sizes), HIDDEN), np.float32)
        last = np.full(len(sizes), START)
        states, targets, owners, held = [], [], [], 0
        active = len(sizes)
        for place in range(int(sizes[0]) if len(sizes) else 0):
            while sizes[active - 1] <= place:
                active -= 1
            state, _ = self.step(last[:active], state[:active])
            last = words[starts[:active] + place]
            states.append(state)
            targets.append(last)
            owners.append(np.arange(active))
            held += active
            if held >= _POSITIONS or place == sizes[0] - 1:
                logs = self.log_chances(np.concatenate(states), np.concatenate(targets).astype(np.int64))
                total += np.bincount(np.concatenate(owners), logs, minlength=len(total))
                states, targets, owners, held = [], [], [], 0
        out = np.zeros(len(sizes))
        out[order] = total
        return out


class Learner:
    """A model in training, with running means of its gradients and of their squares.

    All of it is one array, ``state``, so that learners that saw different texts can be averaged.
    The last entry's gradient is always 1; its means tell how far the others have filled up.
    A gradient is a pair of the rows that it is for and its values there: a step touches only
    the words and classes that occur in its window.
    """

    def __init__(self, state: np.ndarray):
        self.state = state
        self.parts = dict(zip(_SHAPES, zip(*map(_views, state))))
        self.model = RecurrentModel(*(values for values, _, _ in self.parts.values()))

    @classmethod
    def start(cls, counts: np.ndarray) -> Learner:
        learner = cls(np.zeros((3, _SIZE + 1), np.float32))
        for value, first in zip(_views(learner.state[0]), vars(RecurrentModel.start(counts)).values()):
            value[:] = first
        return learner

    def learn(self, words: np.ndarray, rate: float, window: int = 20) -> None:
        """One pass over texts that each end with ``START``, by truncated backpropagation.

        The texts run one after another through parallel streams. The state is carried from
        window to window and cleared after each text; gradients end at the window's edge. The
        more words, the more streams; the last one is filled up with words from the beginning.
        """
        if not len(words):
            return
        streams = min(len(words), max(_FEWEST_STREAMS, min(_MOST_STREAMS, len(words) // _STREAM_WORDS)))
        wanted = np.resize(words.astype(np.int64), (streams, -(-len(words) // streams)))
        given = np.roll(wanted.ravel(), 1).reshape(wanted.shape)
        given[0, 0] = START
        given, wanted = given.T.copy(), wanted.T.copy()
        hidden = np.zeros((streams, HIDDEN), np.float32)
        for at in range(0, len(wanted), window):
            hidden = self._update(given[at:at + window], wanted[at:at + window], hidden, rate)

    def _update(self, given: np.ndarray, wanted: np.ndarray, hidden: np.ndarray, rate: float) -> np.ndarray:
        states, kept = [], []
        for row in given:
            hidden = hidden * (row != START)[:, None]
            hidden, parts = self.model.step(row, hidden)
            states.append(hidden)
            kept.append(parts)
        gradient: dict = {}
        self.model.log_chances(np.concatenate(states), wanted.ravel(), gradient)
        by_state = gradient.pop("states").reshape(len(given), -1, HIDDEN)
        _back(self.model, kept, by_state, gradient)
        filled = self.state[1:, -1]
        filled += np.array([0.1, 0.01], np.float32) * (1 - filled)
        speed = np.float32(rate * np.sqrt(filled[1]) / filled[0])
        for name, (rows, g) in gradient.items():
            values, means, squares = self.parts[name]
            g = g / np.float32(wanted.size)
            mean, square = means[rows], squares[rows]
            mean += np.float32(0.1) * (g - mean)
            square += np.float32(0.01) * (g * g - square)
            means[rows], squares[rows] = mean, square
            values[rows] -= speed * mean / (np.sqrt(square) + np.float32(1e-6))
        return hidden


def _views(values: np.ndarray) -> list[np.ndarray]:
    """The parameters of a model as parts of one array."""
    ends = np.cumsum([math.prod(shape) for shape in _SHAPES.values()])
    return [part.reshape(shape) for part, shape in zip(np.split(values, ends), _SHAPES.values())]


def train(texts: list[np.ndarray], counts: np.ndarray, passes: int = 4, rate: float = RATE) -> RecurrentModel:
    """Learn in this process from texts that each end with ``START``."""
    learner = Learner.start(counts)
    for part in range(passes):
        learner.learn(np.concatenate([np.zeros(0, np.int64), *texts[part::passes]]), rate * (1 - part / passes))
    return learner.model


def _back(model: RecurrentModel, kept: list[tuple], by_state: np.ndarray, gradient: dict) -> None:
    """Carry the gradients by the states back through the window's steps."""
    steps, streams = by_state.shape[:2]
    by_given, by_past = np.empty((2, steps, streams, 3 * HIDDEN), np.float32)
    later = np.zeros_like(by_state[0])
    for at in reversed(range(steps)):
        words, before, keep, reset, new, past = kept[at]
        by_keep, by_reset, by_new = np.split(by_given[at], 3, axis=1)
        error = by_state[at] + later
        rest = error * (1 - keep)
        by_keep[:] = rest * keep * (before - new)
        by_new[:] = rest * (1 - new * new)
        by_reset[:] = by_new * past * reset * (1 - reset)
        by_past[at] = by_given[at]
        by_past[at, :, 2 * HIDDEN:] *= reset
        later = (error * keep + by_past[at] @ model.recurrence.T) * (words != START)[:, None]
    words, before = (np.concatenate([parts[n] for parts in kept]) for n in range(2))
    gradient["recurrence"] = _ALL, np.matmul(before.reshape(steps, streams, -1).transpose(0, 2, 1), by_past).sum(0)
    gradient["word_gates"] = _sums_by_word(words, by_given.reshape(-1, 3 * HIDDEN))


def _sums_by_word(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words, in order, and the sum of each one's rows."""
    order = np.argsort(words.astype(np.int16), kind="stable")
    words, rows = words[order], rows.take(order, axis=0)
    begins = np.flatnonzero(np.diff(words, prepend=-1))
    sizes = np.diff(begins, append=len(words))
    sums = rows.take(begins, axis=0)
    # Most words occur once and have nothing to add up.
    often = sizes > 1
    if often.any():
        sums[often] = np.add.reduceat(rows[np.repeat(often, sizes)], np.cumsum(sizes[often]) - sizes[often])
    return words[begins], sums
