"""Language identification by prediction by partial matching over bytes.

For each language a tree of byte contexts, up to three bytes long, holds how often each byte followed. A byte that a
context has not seen costs an escape to the shorter context, whose chances are shared out among the unseen
bytes only, so the code lengths are exact. After training the counts are frozen and become one table of code
lengths; a text belongs to the language that encodes it in the fewest bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladle.llm.batches import quoted, slices, text_buffers, with_text_result

ORDER = 3
UNDETERMINED = "und"


def _past(symbols: np.ndarray, offsets: np.ndarray, blank: int) -> list[np.ndarray]:
    """For each byte the one before it, the one before that and so on; before a text stand blanks."""
    begins = offsets[:-1][np.diff(offsets) > 0]
    past = [symbols]
    for _ in range(ORDER):
        earlier = np.empty_like(symbols)
        earlier[1:] = past[-1][:-1]
        earlier[begins] = blank
        past.append(earlier)
    return past[1:]


@dataclass
class LanguageTrees:
    """Frozen trees of several languages over one set of contexts."""

    languages: list[str]
    symbols: np.ndarray  # the number of each byte; bytes never seen share the last one
    context: np.ndarray  # the longest known context after any ORDER symbols
    nats: np.ndarray  # code length by context and symbol, and language

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_buffers(texts)
        size = int(self.symbols.max()) + 1
        s = self.symbols[data]
        key = np.zeros(len(s), np.int32)
        for p in reversed(_past(s, offsets, int(self.symbols[32]))):
            key = key * size + p
        cost = self.nats[self.context[key] * size + s]
        total = np.zeros((len(texts), len(self.languages)))
        full = np.diff(offsets) > 0
        if full.any():
            total[full] = np.add.reduceat(cost, offsets[:-1][full], axis=0, dtype=np.float64)
        return total


def build_trees(grams: np.ndarray, language: np.ndarray, counts: np.ndarray, languages: list[str],
                least: int = 40, most: int = 8000) -> LanguageTrees:
    """Trees from counts of byte runs (``ORDER`` bytes of context, then the byte), packed into integers.

    Contexts seen at least ``least`` times are kept, the ``most`` frequent of each length.
    """
    bytes_ = [(grams >> (8 * k)) & 255 for k in range(ORDER + 1)]  # the byte itself, then backwards
    seen = np.unique(np.concatenate([*bytes_, [32]]))
    size = len(seen) + 1
    symbols = np.full(256, len(seen), np.int32)
    symbols[seen] = np.arange(len(seen))
    s = [symbols[b].astype(np.int64) for b in bytes_]
    unseen = 257 - size  # bytes that share the last symbol
    base = np.full(size, 1 / 256)
    base[-1] = max(unseen, 1) / 256

    def refined(count: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Chances in contexts with these counts, given those of the contexts one byte shorter."""
        total, kinds = count.sum(axis=1, keepdims=True), (count > 0).sum(axis=1, keepdims=True)
        left = np.where(count > 0, 0, shorter)
        room = left.sum(axis=1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        escaped = np.where(room > 0, escape * left / np.maximum(room, 1e-300), 0)
        direct = count / np.maximum(total + np.where(room > 0, kinds, 0), 1)
        return np.where(total > 0, direct + escaped, shorter)

    n = len(languages)
    context = np.zeros(size ** ORDER, np.int32)
    tables, key, rows = [], np.zeros(len(grams), np.int64), 0
    for order in range(ORDER + 1):
        if order:
            key = key + s[order] * size ** (order - 1)
        width = size ** order
        totals = np.bincount(key, weights=counts, minlength=1)
        kept = np.flatnonzero(totals >= (least if order > 1 else 1))
        kept = np.sort(kept[np.argsort(-totals[kept], kind="stable")[:most]])
        place = np.full(width, -1, np.int64)
        place[kept] = np.arange(len(kept))
        here = place[key]
        ok = here >= 0
        table = np.zeros((n, len(kept), size))
        np.add.at(table, (language[ok], here[ok], s[0][ok]), counts[ok])
        shorter = tables_all[:, context[kept % (width // size)]] if order else np.broadcast_to(base, table.shape)
        chances = np.stack([refined(table[i], shorter[i]) for i in range(n)])
        tables.append(chances)
        tables_all = np.concatenate(tables, axis=1)
        rows_of = np.where(place >= 0, place + rows, -1)
        context = context.reshape(-1, width)
        context = np.where(rows_of >= 0, rows_of, context).astype(np.int32).ravel()
        rows += len(kept)
    lengths = -np.log(np.maximum(tables_all, 1e-12))
    lengths[:, :, -1] += np.log(max(unseen, 1))
    return LanguageTrees(languages, symbols, context, np.ascontiguousarray(lengths.reshape(n, -1).T.astype(np.float32)))


def train_language_trees(docs: DataFrame, text: str = "text", language: str = "lang", id_column: str = "doc_id",
                         per_language: int = 3000) -> LanguageTrees:
    """Learn from about ``per_language`` documents of each language, picked by a hash of their ids.

    Byte runs are counted in the tasks and summed by Spark; the driver gets one row for each distinct run. Rows
    with a null text or language are left out. Without any text, no language is known and every text is ``und``.
    """
    known = docs.select(quoted(text).cast("string").alias("text"), quoted(language).cast("string").alias("lang"),
                        F.xxhash64(quoted(id_column)).alias("pick")).where("text is not null and lang is not null")
    share = known.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share"))
    picked = known.join(F.broadcast(share), "lang").where(F.pmod("pick", F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches):
        for batch in batches:
            for part in slices(batch, 0):
                data, offsets = text_buffers(part.column(0))
                names = part.column(1).dictionary_encode()
                gram = np.zeros(len(data), np.int64)
                for p in reversed(_past(data, offsets, 32)):
                    gram = gram << 8 | p
                gram = (gram << 8 | data) + (np.repeat(names.indices.to_numpy(), np.diff(offsets)).astype(np.int64) << 32)
                grams, times = np.unique(gram, return_counts=True)
                yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(grams >> 32)), pa.array(grams & 0xFFFFFFFF),
                                                  pa.array(times)], ["lang", "gram", "times"])

    counted = picked.select("text", "lang").mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(
        F.sum("times").alias("times")).toPandas()
    if not len(counted):
        return LanguageTrees([], np.zeros(256, np.int32), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    languages = sorted(counted["lang"].unique())
    number = counted["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    return build_trees(counted["gram"].to_numpy(), number, counted["times"].to_numpy(), languages)


def identify_language(docs: DataFrame, trees: LanguageTrees, name: str = "language", text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Append a struct of the likeliest language of each whole text and its ``score``, the chance among all languages.

    A text that is null or has no letter is ``und`` with score 0. Equal code lengths go to the first name.
    """
    kind = T.StructType([T.StructField("name", T.StringType()), T.StructField("score", T.DoubleType())])

    def compute(texts: pa.Array) -> pa.Array:
        if not trees.languages:
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))], ["name", "score"])
        lengths = trees.code_lengths(texts)
        best = lengths.argmin(axis=1)
        score = 1 / np.exp(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -700)).sum(axis=1)
        letters = [t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()]
        names = [trees.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))], ["name", "score"])

    return with_text_result(docs, name, kind, compute, text, keep)
