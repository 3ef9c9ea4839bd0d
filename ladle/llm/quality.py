"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of the lines beside it speak for one of the two, and so do the
labels of its neighbours. The chance of each line to be good, weighted by its length, adds up to the document's share
of good text, which a logistic curve fitted on the training documents turns into a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladle.llm.batches import quoted, text_buffers, with_text_result
from ladle.llm.words import Words

# Kinds of bytes whose shares describe a line.
_KINDS = np.full(256, 7, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b".",
                                b",;:'\"()-?!", bytes(range(128, 256)))):
    _KINDS[list(_bytes)] = _kind
OWN = 14


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the lines of each text (one at least, also of a null or empty text)."""
    data, offsets = text_buffers(texts)
    words = Words(texts)
    breaks = np.flatnonzero(data == 10)
    counts = np.diff(np.searchsorted(breaks, offsets)) + 1
    n = int(counts.sum())
    first = np.cumsum(counts) - counts
    begins = np.zeros(n, np.int64)
    begins[first] = offsets[:-1]
    begins[np.delete(np.arange(n), first)] = breaks + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = offsets[owner + 1]
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    ends[inner] = begins[inner + 1] - 1
    length = ends - begins
    kinds = np.bincount(np.repeat(np.arange(n), length) * 8 + _KINDS[data[data != 10]], minlength=8 * n).reshape(n, 8)
    nonempty = np.flatnonzero(length > 0)
    line = nonempty[np.searchsorted(begins[nonempty], words.starts, side="right") - 1]
    per_line = np.bincount(line, minlength=n)
    same = np.zeros(len(line), bool)
    for back in (1, 2):
        same[back:] |= (words.hashes[back:] == words.hashes[:-back]) & (line[back:] == line[:-back])
    repeats = np.bincount(line[same], minlength=n)
    some, heard = np.maximum(length, 1), np.maximum(per_line, 1)
    own = np.column_stack([np.log1p(length), length == 0, kinds / some[:, None], repeats / heard,
                           np.log1p((length - kinds[:, 3]) / heard), np.log1p(per_line), kinds[:, 7] > kinds[:, 4]]).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[inner + 1], after[inner] = own[inner], own[inner + 1]
    return np.column_stack([own, before, after]), length, counts


def line_marginals(unary: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line to be good, and the expected number of each pair of neighbouring labels.

    ``unary`` is what speaks for good in each line, ``moves`` the weight of each pair of labels. Forward and
    backward sums run over all texts at once, line by line.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    longest = int(counts.max(initial=0))
    active = len(counts) - np.searchsorted(np.sort(counts), np.arange(longest), side="right")
    node = np.stack([np.exp(-np.logaddexp(0, unary)), np.exp(-np.logaddexp(0, -unary))], axis=1)
    step = np.exp(moves - moves.max())
    ahead, back = np.empty_like(node), np.full_like(node, 0.5)
    for t in range(longest):
        at = first[:active[t]] + t
        a = node[at] if not t else (ahead[at - 1] @ step) * node[at]
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = first[:active[t]] + t
        seen = node[at] * back[at]
        b = seen @ step.T
        joint = ahead[at - 1][:, :, None] * step * seen[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[at - 1] = b / b.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass
class LineModel:
    """A fitted field: feature scaling, weights, label pairs, and the curve from good share to score."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    curve: tuple[float, float]

    def good_lines(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (features - self.center) / self.scale
        return line_marginals(x @ self.weights[:-1] + self.weights[-1], counts, self.moves)[0]

    def good_share(self, features: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
        first = np.cumsum(counts) - counts
        weight = length + 1.0
        return np.add.reduceat(self.good_lines(features, counts) * weight, first) / np.add.reduceat(weight, first)

    def score(self, texts: pa.Array) -> np.ndarray:
        a, b = self.curve
        return 1 / (1 + np.exp(-(a * _odds(self.good_share(*line_features(texts))) + b)))


def _odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.log(share / (1 - share))


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam steps along a gradient."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return x


def fit_lines(features: np.ndarray, length: np.ndarray, counts: np.ndarray, label: np.ndarray) -> LineModel:
    """Fit the field to documents that are labelled as a whole.

    At first every line takes its document's label. As a bad document may hold good lines, those that the first fit
    finds clearly good are relabelled, and the field is fitted again.
    """
    center, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = np.column_stack([(features - center) / scale, np.ones(len(features))])
    owner = np.repeat(np.arange(len(counts)), counts)
    follows = np.flatnonzero(owner[1:] == owner[:-1])
    y = label[owner].astype(np.int64)
    theta = np.zeros(x.shape[1] + 4)
    for steps in (120, 60):
        seen = np.bincount(y[follows] * 2 + y[follows + 1], minlength=4)

        def gradient(theta: np.ndarray) -> np.ndarray:
            good, pairs = line_marginals(x @ theta[:-4], counts, theta[-4:].reshape(2, 2))
            return np.concatenate([(y - good) @ x, seen - pairs.ravel()]) / len(x) - 1e-4 * theta

        theta = _ascend(gradient, theta, steps, 0.1)
        model = LineModel(center, scale, theta[:-4], theta[-4:].reshape(2, 2), (1.0, 0.0))
        share = model.good_share(features, length, counts)
        y = np.where((label[owner] == 0) & (model.good_lines(features, counts) > 0.8) & (share[owner] < 0.8), 1, label[owner])
    odds = np.column_stack([_odds(share), np.ones(len(share))])
    model.curve = tuple(_ascend(lambda c: (label - 1 / (1 + np.exp(-odds @ c))) @ odds / len(odds) - 1e-4 * c,
                                np.array([1.0, 0.0]), 1500, 0.02))
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                        label: str = "quality", max_documents: int = 8000) -> LineModel:
    """Learn from at most ``max_documents`` labelled documents, picked by a hash of their ids.

    Only line features travel to the driver. Rows with a null id or label are left out. Without both labels among the
    documents there is nothing to tell apart, and every text gets the same score: the share of good documents, with one
    of each label added.
    """
    picked = labels.select(quoted(id_column).alias("id"), quoted(label).cast("int").alias("label")).dropna().orderBy(
        F.xxhash64("id"), "id").limit(max_documents)
    known = docs.select(quoted(id_column).alias("id"), quoted(text).alias("text")).join(F.broadcast(picked), "id")

    def compute(texts: pa.Array) -> pa.Array:
        features, length, counts = line_features(texts)
        rows = np.column_stack([length, features]).astype(np.float32)
        return pa.array([r.tobytes() for r in np.split(rows, np.cumsum(counts)[:-1])], pa.binary())

    rows = with_text_result(known, "lines", T.BinaryType(), compute, keep=["id", "label"]).orderBy("id").collect()
    lines = [np.frombuffer(r.lines, np.float32).reshape(-1, 3 * OWN + 1) for r in rows]
    marks = np.array([r.label for r in rows])
    if len(set(marks.tolist())) < 2:
        good = int(marks.sum())
        return LineModel(np.zeros(3 * OWN), np.ones(3 * OWN), np.zeros(3 * OWN + 1), np.zeros((2, 2)),
                         (0.0, float(np.log((good + 1) / (len(marks) - good + 1)))))
    flat = np.concatenate(lines).astype(np.float64)
    return fit_lines(flat[:, 1:], flat[:, 0], np.array([len(x) for x in lines]), marks)


def score_quality(docs: DataFrame, model: LineModel, name: str = "score", text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Append the quality of each whole text, from 0 to 1; a null or empty text counts as one empty line."""
    return with_text_result(docs, name, T.DoubleType(), lambda t: pa.array(model.score(t), pa.float64()), text, keep)
