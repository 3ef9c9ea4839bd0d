"""A small causal self-attention language model over subword ids, in numpy.

One attention layer reads the ids before each place. What it gathers, with the last id itself, weighs a few dozen topics,
and each topic is a distribution over all ids; so the chances of all ids add up to one without a sum over the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np

from ladle.llm.batches import ranges

_FAR = np.float32(-1e9)
BATCH = 12_288  # tokens that are scored at a time
BY_ID, SHARED = ("query", "key", "value", "last"), ("out", "bias", "apart")  # weights that each id has, and the others
RATE = 0.1  # length of the first gradient steps over a corpus
FIRST_FIT = 100  # tokens in each topic that the first fit counts for beside those of the whole corpus


def _softmax(x: np.ndarray, axis: int) -> np.ndarray:
    e = np.exp(x - x.max(axis=axis, keepdims=True))
    return e / e.sum(axis=axis, keepdims=True)


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums along the last axis, which stays; a product with ones is faster than ``sum`` on short rows."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones((x.shape[-1], 1), x.dtype)).reshape(*x.shape[:-1], 1)


def _sums_by_id(ids: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids (below ``size``), the sum of each one's rows, and how many rows it has."""
    order = np.argsort(ids.astype(np.min_scalar_type(size)), kind="stable")  # 16-bit ids sort much faster
    ids = ids[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[first], np.add.reduceat(rows.take(order, axis=0), first, axis=0), np.diff(np.append(first, len(ids)))


@dataclass
class Gates:
    """What attention makes of a batch of windows: ``pull`` of the inputs (not yet shares), ``state``, and ``mix``, the topics' chances.

    The first ``before`` inputs of each window are only seen; a token is scored after each of the others.
    """

    inputs: np.ndarray
    before: int
    pull: np.ndarray
    state: np.ndarray
    mix: np.ndarray


@dataclass
class AttentionModel:
    """Weights by id, the topics' distributions over ids, and the shape of windows.

    A window scores ``stride`` tokens and sees at least ``context`` tokens before them.
    """

    weights: dict[str, np.ndarray]
    topics: np.ndarray
    end: int
    stride: int
    context: int

    def _windows(self, ids: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Gates]]:
        """Places of the tokens that each batch of windows scores, the tokens, their numbers in the batch, and the gates.

        The ids lie end to end, ``counts`` of them for each text; an end follows each text. Every token is scored once.
        """
        starts = np.cumsum(counts + 1) - (counts + 1)
        tokens = np.full(len(ids) + len(counts), self.end, np.int32)
        tokens[ranges(starts, counts)] = ids
        inputs = np.full(len(tokens) + self.context + self.stride, self.end, np.int32)
        inputs[self.context + 1:self.context + len(tokens)] = tokens[:-1]
        inputs[self.context + starts] = self.end  # a text begins as after an end
        windows = -(-(counts + 1) // self.stride)
        number = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        begin = np.repeat(starts, windows) + number * self.stride
        ends = np.repeat(starts + counts + 1, windows)
        for group, before in ((number == 0, 0), (number > 0, self.context)):  # nothing stands before a text
            group = np.flatnonzero(group)
            for a in range(0, len(group), BATCH // self.stride):
                some = group[a:a + BATCH // self.stride]
                at = begin[some, None]
                gates = self._gates(inputs[at + np.arange(self.context - before, self.context + self.stride)], before)
                place = at + np.arange(self.stride)
                own = np.flatnonzero(place < ends[some, None])
                place = place.ravel()[own]
                yield place, tokens[place], own, gates

    def _gates(self, inputs: np.ndarray, before: int) -> Gates:
        w, last = self.weights, inputs[:, before:]
        apart = np.arange(before, inputs.shape[1])[:, None] - np.arange(inputs.shape[1])
        pull = w["query"].take(last, axis=0) @ w["key"].take(inputs, axis=0).transpose(0, 2, 1)
        pull += np.where(apart >= 0, w["apart"][np.maximum(apart, 0)], _FAR)
        np.exp(np.minimum(pull, 60, out=pull), out=pull)
        state = pull @ w["value"].take(inputs, axis=0)
        state /= _row_sums(pull)
        state += w["last"].take(last, axis=0)
        state = np.tanh(state, out=state).reshape(-1, state.shape[2])
        mix = state @ w["out"]
        mix += w["bias"]
        np.exp(np.minimum(mix, 60, out=mix), out=mix)
        mix /= _row_sums(mix)
        return Gates(inputs, before, pull, state, mix)

    def token_logs(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural log probability of every token of all texts, the end of each text included."""
        logs = np.empty(len(ids) + len(counts), np.float32)
        for place, tokens, own, gates in self._windows(ids, counts):
            logs[place] = np.einsum("tk,tk->t", gates.mix.take(own, axis=0), self.topics.take(tokens, axis=0))
        return np.log(np.maximum(logs, 1e-30, out=logs), out=logs)

    def add_topics(self, ids: np.ndarray, counts: np.ndarray, sums: np.ndarray,
                   learn: Callable[[Gates, np.ndarray], None] | None = None) -> None:
        """Add to ``sums`` (ids by topics) from which topics the tokens of all texts come; each token counts for one.

        ``learn`` is called after each batch of windows, with its gates and how far the topics' chances fell short.
        """
        for _, tokens, own, gates in self._windows(ids, counts):
            mix = gates.mix.take(own, axis=0)
            topics = mix * self.topics.take(tokens, axis=0)
            topics /= np.maximum(_row_sums(topics), 1e-30)
            found, rows, _ = _sums_by_id(tokens, topics, len(sums))
            sums[found] += rows
            if learn:
                short = np.zeros_like(gates.mix)
                short[own] = np.subtract(topics, mix, out=topics)
                learn(gates, short)

    def with_topics(self, sums: np.ndarray) -> AttentionModel:
        """The model whose topics have the tokens of a whole corpus, as ``add_topics`` summed them."""
        topics = sums + FIRST_FIT * self.topics.astype(np.float64)
        return AttentionModel(self.weights, (topics / topics.sum(axis=0)).astype(np.float32), self.end, self.stride, self.context)


class CorpusFit:
    """Fits a model further to all texts of a corpus, of which each task reads a part.

    Every task starts from the same model and takes gradient steps over its own texts. The corpus's weights are the mean of
    the tasks' weights: for an id by how often each task met it, for the others by how many tokens it read.
    """

    def __init__(self, start: AttentionModel):
        self.start, self.model = start, replace(start, weights={k: x.copy() for k, x in start.weights.items()})
        self.squares = {k: np.ones_like(x) for k, x in start.weights.items()}
        self.sums, self.seen = np.zeros(start.topics.shape), np.zeros((len(start.topics), 1))

    def read(self, ids: np.ndarray, counts: np.ndarray) -> None:
        """Learn from texts whose ids lie end to end, ``counts`` of them for each text."""
        self.model.add_topics(ids, counts, self.sums, self._step)
        self.model.topics = self.start.with_topics(self.sums).topics

    def _step(self, gates: Gates, short: np.ndarray) -> None:
        w, x, before = self.model.weights, gates.inputs, gates.before
        last, stride = x[:, before:], x.shape[1] - before
        pull = gates.pull
        pull /= _row_sums(pull)
        state = short @ w["out"].T
        state *= 1 - gates.state * gates.state
        state = state.reshape(len(x), stride, -1)
        near = state @ w["value"].take(x, axis=0).transpose(0, 2, 1)
        near *= pull
        near -= pull * _row_sums(near)
        half, width = w["query"].shape[1], w["value"].shape[1]
        rows = np.zeros((*x.shape, 2 * half + 2 * width), np.float32)
        parts = dict(zip(BY_ID, np.split(rows, np.cumsum([half, half, width]), axis=2)))
        parts["query"][:, before:] = near @ w["key"].take(x, axis=0)
        parts["key"][:] = near.transpose(0, 2, 1) @ w["query"].take(last, axis=0)
        parts["value"][:] = pull.transpose(0, 2, 1) @ state
        parts["last"][:, before:] = state
        found, rows, times = _sums_by_id(x.ravel(), rows.reshape(-1, rows.shape[2]), len(self.seen))
        self.seen[found, 0] += times
        apart = np.arange(before, x.shape[1])[:, None] - np.arange(x.shape[1])
        steps = {"out": gates.state.T @ short, "bias": short.sum(axis=0),
                 "apart": np.bincount(np.maximum(apart, 0).ravel(), weights=np.where(apart >= 0, near.sum(axis=0), 0).ravel(),
                                      minlength=len(w["apart"])).astype(np.float32)}
        for name, step in steps.items():
            self._move(name, slice(None), step)
        for name, step in zip(BY_ID, np.split(rows, np.cumsum([half, half, width]), axis=1)):
            self._move(name, found, step)

    def _move(self, name: str, at: np.ndarray | slice, step: np.ndarray) -> None:
        """One step of Adagrad: the more a weight has moved, the less it moves."""
        square = self.squares[name][at] + step * step
        self.squares[name][at] = square
        self.model.weights[name][at] += RATE * step / np.sqrt(square)

    def totals(self) -> np.ndarray:
        """What to add up over all tasks: a row for each id, then rows with the weights that no id has of its own."""
        w = self.model.weights
        by_id = np.concatenate([self.sums, self.seen, *[w[k] * self.seen for k in BY_ID]], axis=1)
        shared = np.concatenate([w[k].ravel() for k in SHARED]) * self.seen.sum()
        shared.resize(-(-len(shared) // by_id.shape[1]), by_id.shape[1])
        return np.concatenate([by_id, shared])

    def result(self, totals: np.ndarray) -> tuple[AttentionModel, np.ndarray]:
        """The corpus's model, and how many of its tokens are each id."""
        size, topics = self.start.topics.shape
        sums, seen, rest = np.split(totals[:size], [topics, topics + 1], axis=1)
        w = dict(self.start.weights)
        if seen.any():
            by_id = np.split(rest / np.maximum(seen, 1), np.cumsum([w[k].shape[1] for k in BY_ID])[:-1], axis=1)
            shared = np.split(totals[size:].ravel() / seen.sum(), np.cumsum([w[k].size for k in SHARED]))
            w = {k: np.where(seen > 0, x, w[k]).astype(np.float32) for k, x in zip(BY_ID, by_id)} | {
                k: x.reshape(w[k].shape).astype(np.float32) for k, x in zip(SHARED, shared)}
        return replace(self.start, weights=w).with_topics(sums), sums.sum(axis=1)


def train_attention(texts: list[np.ndarray], end: int, size: int, stride: int, context: int, steps: int = 500, width: int = 16,
                    topics: int = 32, batch: int = 96, least: int = 4) -> AttentionModel:
    """A fit to some texts (arrays of ids below ``size``) by gradient steps on random windows.

    Ids that the texts have fewer than ``least`` times share their weights and their chance.
    """
    rng = np.random.default_rng(11)
    length, half = stride + context, width // 2
    stream = np.concatenate([np.concatenate([[end], t]) for t in texts] + [np.full(length + 1, end)]).astype(np.int64)
    seen = np.bincount(stream, minlength=size)
    own = np.flatnonzero((seen >= least) | (np.arange(size) == end))
    classes = np.zeros(size, np.int64)
    classes[own] = np.arange(1, len(own) + 1)
    stream = classes[stream]
    start = np.log(np.bincount(stream, minlength=len(own) + 1) + 0.5)

    def draw(*shape: int, s: float = 0.1) -> np.ndarray:
        return rng.normal(0, s, shape).astype(np.float32)

    n = len(own) + 1
    w = {"query": draw(n, half), "key": draw(n, half), "value": draw(n, width, s=0.3), "last": draw(n, width, s=0.3),
         "apart": np.zeros(length, np.float32), "out": draw(width, topics, s=0.5), "bias": np.zeros(topics, np.float32),
         "topics": (start[:, None] + rng.normal(0, 0.5, (n, topics))).astype(np.float32)}
    mean, square = ({k: np.zeros_like(x) for k, x in w.items()} for _ in range(2))
    for t in range(1, steps + 1):
        at = rng.integers(0, len(stream) - length, batch)[:, None] + np.arange(length)
        rate = 0.03 * min(1, t / 20) * (1 - t / (steps + 1)) ** 0.5
        for k, g in _gradient(w, stream[at], stream[at + 1], classes[end]).items():  # Adam
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.02 * (g * g - square[k])
            w[k] -= rate * (mean[k] / (1 - 0.9 ** t)) / (np.sqrt(square[k] / (1 - 0.98 ** t)) + 1e-6)
    chances = _softmax(w.pop("topics"), 0)
    chances[0] /= max(size - len(own), 1)
    return AttentionModel({k: x[classes] if k in ("query", "key", "value", "last") else x for k, x in w.items()},
                          chances[classes], end, stride, context)


def _gradient(w: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, end: int) -> dict[str, np.ndarray]:
    """Gradient of the mean negative log probability of ``y``, the tokens after ``x``; no token sees past an end before it."""
    topics = _softmax(w["topics"], 0)
    apart = np.arange(x.shape[1])[:, None] - np.arange(x.shape[1])
    text = np.cumsum(x == end, axis=1)
    hidden = (apart < 0) | (text[:, :, None] != text[:, None, :])
    q, k, v = w["query"][x], w["key"][x], w["value"][x]
    pull = _softmax(np.where(hidden, _FAR, q @ k.transpose(0, 2, 1) + w["apart"][np.maximum(apart, 0)]), 2)
    state = np.tanh(pull @ v + w["last"][x])
    mix = _softmax(state @ w["out"] + w["bias"], 2)
    joint = mix * topics[y]
    joint /= np.maximum(joint.sum(axis=2, keepdims=True), 1e-30)
    d_mix = (mix - joint) / y.size
    d_state = (d_mix @ w["out"].T) * (1 - state * state)
    d_pull = d_state @ v.transpose(0, 2, 1)
    d_pull = pull * (d_pull - (pull * d_pull).sum(axis=2, keepdims=True))

    def flat(a: np.ndarray) -> np.ndarray:
        return a.reshape(-1, a.shape[-1])

    def onto(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        order = np.argsort(ids, axis=None, kind="stable")
        found, first = np.unique(ids.ravel()[order], return_index=True)
        out = np.zeros((len(w["query"]), rows.shape[-1]), np.float32)
        out[found] = np.add.reduceat(flat(rows)[order], first, axis=0)
        return out

    drawn = onto(y, joint / y.size)
    return {"query": onto(x, d_pull @ k), "key": onto(x, d_pull.transpose(0, 2, 1) @ q), "value": onto(x, pull.transpose(0, 2, 1) @ d_state),
            "last": onto(x, d_state), "out": flat(state).T @ flat(d_mix), "bias": flat(d_mix).sum(axis=0),
            "apart": np.bincount(np.maximum(apart, 0).ravel(), weights=np.where(apart >= 0, d_pull.sum(axis=0), 0).ravel(),
                                 minlength=len(w["apart"])).astype(np.float32), "topics": topics * drawn.sum(axis=0) - drawn}
