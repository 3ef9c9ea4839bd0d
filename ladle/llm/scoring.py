"""Language-model scores of whole documents, with a count-based score beside them.

Tokens are the words between ASCII white space, in lower case for ASCII letters, and one end for each text. A word's
chance has two factors, and the chances of all words and the end add up to one at most:

- Its first subword, or the end, is predicted by self-attention over the first subwords of the words before it.
- The word, given its first subword, is predicted by its share among the corpus words that begin so. A part of that chance
  is left to new words, which a second attention model spells from their subwords. The part is as large as
  the share of words seen only once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from ladle.llm.attention import AttentionModel, CorpusFit, train_attention
from ladle.llm.batches import quoted, slices, with_text_result
from ladle.llm.samples import hashed_sample
from ladle.llm.storage import stored

FREQUENT = 200_000  # words whose counts go to every task; the rest are joined
SAMPLE, LONGEST = 800, 50_000  # documents from which the fit to all texts starts, and their largest size in bytes
WORDS_KEPT = 500_000  # distinct words that a Python worker remembers

SCORED = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("n_frequent", T.LongType()),
                       T.StructField("frequent_log", T.DoubleType()),
                       T.StructField("rare", T.ArrayType(T.StructType([T.StructField("word", T.StringType()),
                                                                       T.StructField("new_times", T.DoubleType())]))),
                       T.StructField("score", T.DoubleType())])
GATHERED = "word string, times long, piece int, sums binary"


def tokens(text: bytes) -> list[bytes]:
    """The words of a text in order, without its end."""
    return text.lower().split()


def _split(texts: pa.Array) -> list[list[bytes]]:
    return [tokens(t) for t in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()]


class Numbers(dict):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words end to end, and how many words each text has."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum())), sizes

    def since(self, count: int) -> list[bytes]:
        """The words numbered from ``count`` on, in order."""
        return list(islice(reversed(self), len(self) - count))[::-1]


class Subwords:
    """Cuts distinct words into subword ids."""

    def __init__(self, pieces: bytes):
        self.library = SentencePieceProcessor(model_proto=pieces)
        self.end, self.size = self.library.eos_id(), self.library.get_piece_size()

    def cut(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each word has: at least one."""
        made = [ids or [self.library.unk_id()] for ids in self.library.encode(words, num_threads=1)]
        lengths = np.fromiter(map(len, made), np.int64, len(made))
        return np.fromiter(chain.from_iterable(made), np.int64, int(lengths.sum())), lengths


def _sums_rows(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    found = np.flatnonzero(sums.any(axis=1))
    for a in range(0, len(found), 4096):
        at = found[a:a + 4096]
        none = pa.nulls(len(at))
        yield pa.RecordBatch.from_arrays([none.cast(pa.string()), none.cast(pa.int64()), pa.array(at, pa.int32()),
                                          pa.array([r.tobytes() for r in sums[at].astype(np.float32)], pa.binary())],
                                         ["word", "times", "piece", "sums"])


def _added(rows: DataFrame, fit: CorpusFit) -> np.ndarray:
    """The totals of all tasks of a fit."""

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                row = np.frombuffer(row, np.float32)
                total[piece] = total[piece] + row if piece in total else row.astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array([r.tobytes() for r in total.values()], pa.binary())],
                                         ["piece", "sums"])

    found = rows.where("piece is not null").select("piece", "sums").repartition("piece").mapInArrow(add, "piece int, sums binary").toArrow()
    sums = np.zeros_like(fit.totals())
    for piece, row in zip(found["piece"].to_pylist(), found["sums"].to_pylist()):
        sums[piece] = np.frombuffer(row)
    return sums


def gather(training: DataFrame, text: str, openings: AttentionModel, pieces: bytes) -> DataFrame:
    """One reading of all texts: how often each word occurs (the end is the empty word), and a fit to their first subwords."""

    def read(batches):
        subwords, fit, ends = Subwords(pieces), CorpusFit(openings), 0
        known = Numbers()
        first, times = np.zeros(0, np.int32), np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            n = len(known) + 1
            return pa.RecordBatch.from_arrays([pa.array([*known, b""], pa.binary()).cast(pa.string()), pa.array(np.append(times, ends)),
                                               pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], ["word", "times", "piece", "sums"])

        for batch in batches:
            for part in slices(batch, 0):
                split = _split(part.column(0))
                of, sizes = known.of(split)
                if new := known.since(len(first)):
                    ids, lengths = subwords.cut(new)
                    first = np.append(first, ids[np.cumsum(lengths) - lengths].astype(np.int32))
                    times = np.append(times, np.zeros(len(new), np.int64))
                times += np.bincount(of, minlength=len(times))
                ends += len(split)
                fit.read(first[of], sizes)
                if len(known) > WORDS_KEPT:
                    yield counted()
                    known.clear()
                    first, times, ends = first[:0], times[:0], 0
        if ends:
            yield counted()
        yield from _sums_rows(fit.totals())

    return training.select(quoted(text).cast("string").alias("text")).mapInArrow(read, GATHERED)


def gather_spellings(words: DataFrame, spelling: AttentionModel, pieces: bytes) -> DataFrame:
    """A fit to the subwords of all ``words``, each word a text of its own.

    Words are read in the order of their hashes: a fit depends on the order, and a shuffle leaves them in any.
    """

    def read(batches):
        subwords, fit = Subwords(pieces), CorpusFit(spelling)
        for batch in batches:
            fit.read(*subwords.cut(batch.column(0).cast(pa.binary()).to_pylist()))
        yield from _sums_rows(fit.totals())

    return words.select("word").repartition("word").sortWithinPartitions(F.xxhash64("word"), "word").mapInArrow(read, GATHERED)


class Scorer:
    """Scores texts in one Python worker; each distinct word is cut and spelled once."""

    def __init__(self, frequent: pa.Table, openings: AttentionModel, spelling: AttentionModel, opened: np.ndarray, once: np.ndarray,
                 pieces: bytes):
        self.times = dict(zip(frequent["word"].cast(pa.binary()).to_pylist(), frequent["times"].to_pylist()))
        self.openings, self.spelling, self.opened = openings, spelling, opened
        self.new = np.minimum((once + 1) / (opened + 2), 0.9)  # chance of a new word, by first subword
        self.subwords = Subwords(pieces)
        self.known = Numbers()
        self.first, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.rest, self.new_times = np.zeros(0), np.zeros(0)
        self.known.of([[w for w in self.times if w]])
        self.lasting = len(self.known)
        self.learn()

    def forget(self) -> None:
        """Forget all words but the frequent ones."""
        self.known = Numbers(islice(self.known.items(), self.lasting))
        self.first, self.counts, self.rest, self.new_times = (x[:self.lasting] for x in (self.first, self.counts, self.rest, self.new_times))

    def learn(self) -> None:
        """Cut and spell the words that were numbered since the last time."""
        if not (words := self.known.since(len(self.first))):
            return
        ids, lengths = self.subwords.cut(words)
        at = np.cumsum(lengths) - lengths
        first, counts = ids[at], np.array([self.times.get(w, 0) for w in words], np.int64)
        logs = self.spelling.token_logs(ids, lengths).astype(np.float64)
        at += np.arange(len(words))
        spelled = np.add.reduceat(logs, at) - logs[at] + np.log(self.new[first])  # the first subword is given
        # As a new word it is as likely as a known one with this many occurrences.
        new_times = spelled - np.log(1 - self.new[first]) + np.log(np.maximum(self.opened[first], 1))
        seen = np.log(np.maximum(counts, 1))
        self.rest = np.append(self.rest, spelled + np.where(counts > 0, np.logaddexp(seen, new_times) - new_times, 0))
        self.first, self.counts = np.append(self.first, first.astype(np.int32)), np.append(self.counts, counts)
        self.new_times = np.append(self.new_times, new_times)

    def score(self, texts: pa.Array) -> pa.Array:
        split = _split(texts)
        if len(self.known) > self.lasting + WORDS_KEPT:
            self.forget()
        of, sizes = self.known.of(split)
        self.learn()
        bounds = np.append(0, np.cumsum(sizes))

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values))[bounds])

        opening = np.add.reduceat(self.openings.token_logs(self.first[of], sizes).astype(np.float64), bounds[:-1] + np.arange(len(sizes)))
        counts, ends = self.counts[of], self.times.get(b"", 0)
        rare = np.flatnonzero(counts == 0)  # their counts are joined later
        words = list(self.known) if len(rare) else []
        listed = pa.StructArray.from_arrays([pa.array([words[i] for i in of[rare].tolist()], pa.binary()).cast(pa.string()),
                                             pa.array(self.new_times[of[rare]])], ["word", "new_times"])
        columns = [pa.array(sizes + 1), pa.array(by_text((counts > 0).astype(np.int64)) + int(ends > 0)),
                   pa.array(by_text(np.log10(counts + 1.0)) + np.log10(ends + 1.0)),
                   pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds).astype(np.int32)), listed),
                   pa.array((opening + by_text(self.rest[of])) / np.log(10))]
        return pa.StructArray.from_arrays(columns, SCORED.names)


_scorers: dict[str, Scorer] = {}


def language_model_scores(docs: DataFrame, training: DataFrame, pieces: bytes, id_column: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Score each whole text of ``docs`` after learning from ``training``; null texts count as empty.

    Returns the id, ``n_tokens``, ``n_known`` tokens that occur in training, ``train_tokens``, ``base_score`` (log10
    probability by add-one word counts) and ``score`` (log10 probability by the model).

    The attention weights, the distributions over subwords that they choose from, and all counts come from all training texts.
    ``SAMPLE`` texts only give the weights from which each task starts to learn; so scores depend slightly on how the
    training texts are spread over tasks. The counts of the most frequent words go to every task; the other words of
    each document meet their counts in a join, which completes both scores.
    """
    subwords = Subwords(pieces)
    short = training.select(quoted(id_column).alias("id"), quoted(text).cast("string").alias("text")).where(F.octet_length("text") <= LONGEST)
    sample = hashed_sample(short, SAMPLE, ["id", "text"]).collect()
    split = [tokens(r.text.encode()) for r in sample]
    words = sorted(set().union(*split))
    ids, lengths = subwords.cut(words)
    cut = dict(zip(words, np.split(ids, np.cumsum(lengths)[:-1])))
    openings = train_attention([np.array([cut[w][0] for w in t], np.int64) for t in split], subwords.end, subwords.size, stride=24, context=8)
    spelling = train_attention(list(cut.values()), subwords.end, subwords.size, stride=4, context=4)

    gathered = stored(gather(training, text, openings, pieces), "words-and-topics")
    counts = stored(gathered.where("word is not null").groupBy("word").agg(F.sum("times").alias("times")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    floor = counts.agg(F.percentile_approx("times", F.lit(max(0.0, 1 - FREQUENT / max(distinct, 1))), 10 ** 5)).first()[0] or 0
    frequent = counts.where(((F.col("times") > floor) | (F.col("word") == "")) if distinct > FREQUENT else F.lit(True)).toArrow()
    fit = CorpusFit(openings)
    openings, opened = fit.result(_added(gathered, fit))
    fit = CorpusFit(spelling)
    spelling, once = fit.result(_added(gather_spellings(counts.where("times = 1 and word <> ''"), spelling, pieces), fit))
    key = uuid.uuid4().hex

    def compute(texts: pa.Array) -> pa.Array:
        if key not in _scorers:
            _scorers.clear()
            _scorers[key] = Scorer(frequent, openings, spelling, opened, once, pieces)
        return _scorers[key].score(texts)

    found = with_text_result(docs.select(quoted(id_column).alias("id"), quoted(text).alias("text")), "found", SCORED, compute, keep=["id"])
    scored = stored(found.select(F.monotonically_increasing_id().alias("row"), "id", "found.*"), "scores")
    ahead = F.log(F.col("times")) - F.col("new_times")
    gain = F.greatest(ahead, F.lit(0.0)) + F.log1p(F.exp(-F.abs(ahead)))  # what the word's count adds to its log
    rare = scored.select("row", F.inline("rare")).join(counts, "word").groupBy("row").agg(
        F.sum(F.log10(F.col("times") + 1)).alias("rare_log"), F.count("*").alias("n_rare"), (F.sum(gain) / np.log(10)).alias("gain"))
    base = F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"))
