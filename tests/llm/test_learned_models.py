"""Models and shards of the corpus operators against plain versions on small data, and their results on empty tables."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ladle.llm.attention import CorpusFit, train_attention
from ladle.llm.language import ORDER, build_trees, identify_language, train_language_trees
from ladle.llm.pieces import read_model
from ladle.llm.quality import line_marginals, score_quality, train_quality_model
from ladle.llm.samples import hashed_sample
from ladle.llm.scoring import language_model_scores
from ladle.llm.shards import shard_by_size

DOCS = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    from ladle.session import build_session

    s = build_session("local[8]", app_name="ladle-tests", shuffle_partitions=8)
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    return s


def test_line_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    counts, moves = np.array([1, 4, 6, 2]), rng.normal(size=(2, 2))
    unary = rng.normal(size=counts.sum())
    good, pairs = line_marginals(unary, counts, moves)
    want, want_pairs, begin = np.zeros(len(unary)), np.zeros((2, 2)), 0
    for n in counts:
        part = unary[begin:begin + n]
        weights = {y: np.exp(sum(part[i] for i in range(n) if y[i]) + sum(moves[a, b] for a, b in zip(y, y[1:])))
                   for y in product((0, 1), repeat=int(n))}
        total = sum(weights.values())
        for y, w in weights.items():
            want[begin:begin + n] += np.array(y) * w / total
            for a, b in zip(y, y[1:]):
                want_pairs[a, b] += w / total
        begin += n
    assert np.allclose(good, want) and np.allclose(pairs, want_pairs)


def test_code_lengths_equal_plain_escapes():
    """Each byte's chance in a context, from counts alone: seen bytes by their counts, the others by the shorter context."""
    texts = [b"abracadabra banana", b"cab abba dab", b"abcabcabd"]
    grams, after = Counter(), defaultdict(Counter)
    for t in texts:
        padded = b" " * ORDER + t
        for i in range(ORDER, len(padded)):
            grams[int.from_bytes(padded[i - ORDER:i + 1], "big")] += 1
            for k in range(ORDER + 1):
                after[padded[i - k:i]][padded[i]] += 1

    def chance(byte: int, context: bytes) -> float:
        shorter = (lambda b: chance(b, context[1:])) if context else (lambda b: 1 / 256)
        seen = after[context]
        if not seen:
            return shorter(byte)
        total = sum(seen.values()) + len(seen)
        if seen[byte]:
            return seen[byte] / total
        return len(seen) / total * shorter(byte) / (1 - sum(shorter(b) for b in seen if seen[b]))

    keys = np.array(list(grams))
    trees = build_trees(keys, np.zeros(len(keys), np.int64), np.array(list(grams.values())), ["xx"], least=1)
    for text in (b"abra", b"banana cab", b"dad!", b"zebra"):
        padded = b" " * ORDER + text
        want = -sum(np.log(chance(padded[i], padded[i - ORDER:i])) for i in range(ORDER, len(padded)))
        assert np.isclose(trees.code_lengths(pa.array([text.decode()]))[0, 0], want, rtol=1e-4)


@pytest.mark.parametrize("copies", [100, 900])
def test_equal_texts_share_a_shard(spark, copies):
    rng = random.Random(copies)
    texts = [f"text {i} " * rng.randint(1, 9) for i in range(5000 // copies + 20)]
    rows = [(i, texts[i % len(texts)], None) for i in range(len(texts) * copies)]
    got = shard_by_size(spark.createDataFrame(rows, DOCS)).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    largest = got.groupby("text_crc32")["size"].sum().max()
    assert got.groupby("text_crc32")["shard"].nunique().max() == 1
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * largest
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])


def test_models_without_anything_to_learn_from(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    some = spark.createDataFrame([(1, "a line", None), (2, None, None)], DOCS)
    assert score_quality(none, train_quality_model(none, labels)).count() == 0
    assert {r.score for r in score_quality(some, train_quality_model(some, labels.where("false"))).collect()} == {0.5}
    assert {r.score for r in score_quality(some, train_quality_model(some, labels)).collect()} == {0.75}
    assert identify_language(none, train_language_trees(none)).count() == 0
    assert {tuple(r.language) for r in identify_language(some, train_language_trees(some)).collect()} == {("und", 0.0)}


def test_attention_equals_a_plain_loop_and_its_chances_add_up():
    rng, size, end = np.random.default_rng(4), 12, 2
    texts = [rng.integers(3, size, n) for n in (0, 1, 4, 9, 23)]
    model = train_attention(texts * 5, end, size, stride=4, context=3, steps=30)
    w = model.weights

    def chances(before: list[int], at: int) -> np.ndarray:
        """Of every id at place ``at`` after the ids ``before``, with one attention head written out."""
        inputs = [end, *before]
        seen = range(max(0, at // 4 * 4 - 3), at + 1)
        pull = np.array([w["query"][inputs[at]] @ w["key"][inputs[j]] + w["apart"][at - j] for j in seen])
        pull = np.exp(pull) / np.exp(pull).sum()
        state = np.tanh(sum(p * w["value"][inputs[j]] for p, j in zip(pull, seen)) + w["last"][inputs[at]])
        topic = np.exp(state @ w["out"] + w["bias"])
        return model.topics @ (topic / topic.sum())

    want = []
    for t in texts:
        for at, token in enumerate([*t, end]):
            all_ids = chances(list(t[:at]), at)
            assert all_ids.sum() == pytest.approx(1, abs=1e-4)
            want.append(np.log(all_ids[token]))
    flat, counts = np.concatenate(texts).astype(np.int64), np.array([len(t) for t in texts])
    assert np.allclose(model.token_logs(flat, counts), want, atol=1e-3)
    sums = np.zeros(model.topics.shape)
    model.add_topics(flat, counts, sums)
    assert np.allclose(sums.sum(axis=1), np.bincount(np.append(flat, [end] * len(texts)), minlength=size), atol=1e-3)
    assert np.allclose(model.with_topics(sums).topics.sum(axis=0), 1, atol=1e-4)


def test_attention_weights_learn_from_texts_outside_the_first_fit():
    rng, size, end = np.random.default_rng(5), 12, 2
    model = train_attention([rng.integers(3, size, 20) for _ in range(20)], end, size, stride=8, context=4, steps=50)
    # In these texts, made up for the test, each id tells the next one.
    texts = [(np.arange(60) * 2 + i) % 9 + 3 for i in range(400)]
    flat, counts = np.concatenate(texts), np.full(len(texts), 60)
    topics = np.zeros(model.topics.shape)
    model.add_topics(flat, counts, topics)
    fits = [CorpusFit(model) for _ in range(3)]  # one for each of three tasks, of which the last has nothing to read
    for part in range(20):
        for task, fit in enumerate(fits[:2]):
            fit.read(np.concatenate(texts[part * 20 + task * 10:][:10]), counts[:10])
    learned, times = fits[0].result(sum(fit.totals() for fit in fits))
    assert np.allclose(times, np.bincount(np.append(flat, [end] * len(texts)), minlength=size), atol=1e-2)
    assert learned.token_logs(flat, counts).mean() > model.with_topics(topics).token_logs(flat, counts).mean() + 0.3
    unread, _ = fits[2].result(fits[2].totals())
    assert all((unread.weights[k] == w).all() for k, w in model.weights.items())


def test_model_scores_without_anything_to_learn_from(spark):
    pieces = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, None, None), (None, "two words", None)], DOCS)
    got = {r.doc_id: r for r in language_model_scores(some, none, pieces).collect()}
    assert (got[1].n_tokens, got[None].n_tokens, got[None].n_known, got[1].train_tokens) == (1, 3, 0, 0)
    assert got[None].score < got[1].score < 0 and got[None].base_score == got[1].base_score == 0
    assert language_model_scores(none, some, pieces).count() == 0


def test_samples_have_the_smallest_hashes(spark):
    rows = spark.range(5000).select((F.col("id") % 4000).alias("id"), F.when(F.col("id") % 3 > 0, F.lit("a")).alias("text"))
    everything = [tuple(r) for r in rows.orderBy(F.xxhash64("id", "text"), "id", "text").collect()]
    for size in (1, 700, 6000):
        assert [tuple(r) for r in hashed_sample(rows, size, ["id", "text"]).collect()] == everything[:size]
    assert hashed_sample(rows.where("id < 0"), 5, ["id"]).count() == 0
