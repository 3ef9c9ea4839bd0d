"""Periodic runs: stretches of a text in which the same words come round again and again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladle.llm.batches import ranges, strings_of, text_buffers, with_text_result
from ladle.llm.words import Words, mixed

# White space parts words; every other byte counts as it is (0 stands for "no letter", so a zero byte is compared as 9).
_SPACES = [9, 10, 11, 12, 13, 32]
_INK = np.array([0 if b in _SPACES else b or 9 for b in range(256)], np.uint8)

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
RESULT = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def _lags(blocks: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How far back the newest earlier equal block of the same text begins; 0 where there is none."""
    key = mixed(blocks ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(key, kind="stable")
    same = (key[order[1:]] == key[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    lags = np.zeros(len(blocks), np.int64)
    lags[order[1:][same]] = (order[1:] - order[:-1])[same]
    return lags


def find_runs(hashes: np.ndarray, text: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """Text, start, length and smallest period of every run, as columns of an array; starts count over all texts.

    A dynamic programme over diagonals: a word that equals the one ``lag`` places before it lengthens the match on the
    diagonal of that lag, and a diagonal that ends with a long enough match gives a run. Which of its earlier
    occurrences a word has to follow is settled by blocks of 1, 2, 4, ... words: a run of period p holds each block
    of p or more words only every p places, so the newest earlier occurrence of the block at a word lies on the run's
    own diagonal. That leaves one active diagonal for each word and block size, however often a word occurs.
    """
    place = np.arange(len(hashes))
    blocks, size, found = hashes, 1, []
    while len(place):
        lags = _lags(blocks, text)
        # A diagonal goes on while the next word of the text has the same lag.
        ends = np.ones(len(place), bool)
        ends[:-1] = (lags[1:] != lags[:-1]) | (text[1:] != text[:-1])
        last = np.flatnonzero(ends)
        first = np.concatenate([[0], last[:-1] + 1])
        period, length = lags[last], last - first + size + lags[last]
        run = (2 * period > size) & (period <= size) & (length >= np.maximum(least, times * period))
        found.append(np.stack([text[last], place[first] - period, length, period], axis=1)[run])

        # A longer period needs blocks of this size that came before at 2 * size places in a row.
        known = np.concatenate([[0], np.cumsum(lags > 0)])
        n = len(place)
        if n < 4 * size:
            break
        full = np.flatnonzero((known[2 * size:] - known[:-2 * size] == 2 * size) & (text[:n + 1 - 2 * size] == text[2 * size - 1:]))
        stay = np.isin(text, np.unique(text[full]))
        whole = np.zeros(n, bool)
        whole[:n - size] = text[size:] == text[:-size]
        longer = np.where(whole, blocks * np.uint64(0x9E3779B97F4A7C15) + np.roll(blocks, -size), np.uint64(0))
        # A block that would reach past its text has no equal.
        longer = np.where(whole, mixed(longer), mixed(place.astype(np.uint64) + np.uint64(1 << 63)))
        place, text, blocks, size = place[stay], text[stay], longer[stay], 2 * size
    runs = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    return runs[np.lexsort((runs[:, 3], runs[:, 1]))]


def _runs_and_rest(texts: pa.Array) -> pa.Array:
    words = Words(texts, _INK)
    runs = find_runs(words.hashes, words.text)
    first = np.concatenate([[0], np.cumsum(words.counts)])
    change = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)

    # Kept words with one space behind each; the last space of a text goes.
    data, _ = text_buffers(texts)
    sizes = words.ends[kept] - words.starts[kept]
    out = np.full(int(sizes.sum()) + len(kept), 32, np.uint8)
    at = np.cumsum(sizes + 1) - sizes - 1
    out[ranges(at, sizes)] = data[ranges(words.starts[kept], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes + 1)])[np.searchsorted(kept, first)]
    rest = strings_of(out, ends[:-1], np.maximum(ends[1:] - 1, ends[:-1]))

    per_text = np.concatenate([[0], np.cumsum(np.bincount(runs[:, 0], minlength=len(texts)))]).astype(np.int32)
    columns = [runs[:, 1] - first[runs[:, 0]], runs[:, 2], runs[:, 3]]
    lists = pa.ListArray.from_arrays(pa.array(per_text), pa.StructArray.from_arrays([pa.array(c) for c in columns], RUN.names))
    return pa.StructArray.from_arrays([lists, rest], RESULT.names)


def periodic_runs(docs: DataFrame, name: str = "repetition", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``name``: every periodic run of the text, and the text with each run cut to its first round.

    Words are what white space parts. ``runs`` lists the longest stretches in which words ``period`` apart are equal, with
    the smallest such period, that hold six words and four rounds or more, by start and then period; starts count
    words from 0. ``collapsed`` joins the other words by one space. Null, empty and blank texts have no runs and
    collapse to an empty text. Rows stay as they are, repeated ones too; a column already called ``name`` is replaced.
    """
    return with_text_result(docs, name, RESULT, _runs_and_rest, text, keep)


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with most rounds, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs, keep=["doc_id"]).select("doc_id", "repetition.*")
    more = F.expr("aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (best, r) -> "
                  "if(best is null or r.length * best.period > best.length * r.period, r, best))")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", more).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
