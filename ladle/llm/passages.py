"""Removal of repeated passages: runs of words that stand in more than one place, wherever they begin and end.

A passage counts if it has at least ``min_words`` words, so it is made of windows of just so many words. The first
place of each window, by document id and then by place in the text, stays; everywhere else the words that it covers go.

Windows are too many to compare them all. The smallest hash among the shorter word runs in a window is its mark, which
equal windows share. Neighbouring windows with the same mark form a unit. Units are joined over the whole corpus: where a
mark has the same unit everywhere, the unit stands for its windows. Where units differ, as they do at the ends of a
passage, their windows are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladle.llm.batches import quoted, slices, text_buffers, with_text_result
from ladle.llm.storage import stored
from ladle.llm.words import Words, mixed, range_hashes


class Windows:
    """All windows of ``size`` words of many texts, and the units that they form."""

    def __init__(self, texts: pa.Array, size: int):
        self.words = words = Words(texts)
        n = max(len(words.starts) - size + 1, 0)
        self.begin = np.flatnonzero(words.text[:n] == words.text[size - 1:])  # the first word of each window
        self.owner = words.text[self.begin]
        self.hashes = range_hashes(words.hashes, self.begin, self.begin + size)
        short = (size + 1) // 2
        runs = np.arange(max(len(words.starts) - short + 1, 0))
        runs = range_hashes(words.hashes, runs, runs + short)
        marks = runs[:n].copy()
        for k in range(1, size - short + 1):
            np.minimum(marks, runs[k:k + n], out=marks)
        marks = marks[self.begin]
        new = np.ones(len(marks), bool)
        new[1:] = (marks[1:] != marks[:-1]) | (self.owner[1:] != self.owner[:-1])
        first = np.flatnonzero(new)
        self.unit = np.cumsum(new) - 1
        self.marks, self.unit_owner = marks[first], self.owner[first]
        last = np.append(first, len(marks))[1:] - 1
        self.units = range_hashes(words.hashes, self.begin[first], self.begin[last] + size)


def _lists(owner: np.ndarray, texts: int, values: np.ndarray) -> pa.ListArray:
    """One list for each text of the values that it owns; owners are in order."""
    ends = np.cumsum(np.bincount(owner, minlength=texts))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values.view(np.int64)))


def _distinct(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the first of each value of an owner, in order."""
    return np.sort(np.unique(mixed(values + mixed(owner.astype(np.uint64))), return_index=True)[1])


def _listed(owner: np.ndarray, values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its owner."""
    counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    there = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    there = mixed(there + mixed(np.repeat(np.arange(len(lists)), counts).astype(np.uint64)))
    return np.isin(mixed(values + mixed(owner.astype(np.uint64))), there)


def _units(texts: pa.Array, size: int) -> pa.Array:
    windows = Windows(texts, size)
    at = _distinct(windows.unit_owner, windows.units)
    lists = [_lists(windows.unit_owner[at], len(texts), x[at]) for x in (windows.marks, windows.units)]
    return pa.StructArray.from_arrays(lists, ["marks", "units"])


def _windows_of(texts: pa.Array, units: pa.Array, size: int) -> pa.Array:
    """The windows in the given units of each text."""
    windows = Windows(texts, size)
    at = np.flatnonzero(_listed(windows.unit_owner, windows.units, units)[windows.unit])
    at = at[_distinct(windows.owner[at], windows.hashes[at])]
    return _lists(windows.owner[at], len(texts), windows.hashes[at])


def _without(texts: pa.Array, known: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Texts without the windows that are ``known`` from elsewhere, alone or by unit, or stood earlier in the same text."""
    windows = Windows(texts, size)
    words = windows.words
    data, offsets = text_buffers(texts)
    gone = np.ones(len(windows.begin), bool)
    gone[_distinct(windows.owner, windows.hashes)] = False
    gone |= _listed(windows.owner, windows.hashes, known)
    gone |= _listed(windows.unit_owner, windows.units, known)[windows.unit]
    depth = np.zeros(len(words.starts) + 1, np.int64)
    depth[windows.begin[gone]] += 1
    depth[windows.begin[gone] + size] -= 1
    removed = np.cumsum(depth[:-1]) > 0
    # A word reaches to the next one of its text; what stands before the first word stays.
    ends = np.minimum(np.append(words.starts[1:], len(data)), offsets[words.text + 1])
    change = np.zeros(len(data) + 1, np.int8)
    np.add.at(change, words.starts[removed], 1)
    np.add.at(change, ends[removed], -1)
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int64)
    data = np.ascontiguousarray(data[keep])
    out = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return out.cast(pa.string()), np.bincount(words.text[removed], minlength=len(texts))


def _known_elsewhere(source: DataFrame, size: int) -> DataFrame:
    """Units and windows (``known``) of each ``id`` that a document with a smaller id has."""
    lists = T.ArrayType(T.LongType())
    found = with_text_result(source, "found", T.StructType([T.StructField("marks", lists), T.StructField("units", lists)]),
                             lambda t: _units(t, size), keep=["id"])
    units = found.select("id", F.explode(F.arrays_zip("found.marks", "found.units")).alias("u")).select(
        "id", F.col("u.marks").alias("mark"), F.col("u.units").alias("unit"))
    repeated = units.groupBy("mark").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                         (F.min("unit") != F.max("unit")).alias("differ")).where("first <> last")
    met = stored(units.join(repeated.select("mark", "first", "differ"), "mark").where("differ or id <> first").select(
        "id", "unit", "differ"), "repeated-units")

    asked = met.where("differ").groupBy("id").agg(F.collect_list("unit").alias("units"))
    schema = T.StructType([source.schema["id"], T.StructField("known", T.LongType())])

    def cut(batches):
        for batch in batches:
            for part in slices(batch, 1):
                made = _windows_of(part.column(1), part.column(2), size)
                yield pa.RecordBatch.from_arrays([part.column(0).take(made.value_parent_indices()), made.flatten()], schema.names)

    windows = stored(source.join(asked, "id").select("id", "text", "units").mapInArrow(cut, schema), "windows")
    again = windows.groupBy("known").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    return met.where("not differ").select("id", F.col("unit").alias("known")).unionByName(
        windows.join(again.select("known", "first"), "known").where("id <> first").select("id", "known"))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = 25,
                             count: str = "removed_words") -> DataFrame:
    """All documents with repeated passages cut out of ``text``, and the number of words removed.

    Passages compare by their lower-case words and may begin and end anywhere, in mid-sentence too. Texts of fewer than
    ``min_words`` words, empty and null ones stay as they are. A column called ``count`` is replaced.
    """
    source = docs.select(quoted(id_column).alias("id"), quoted(text).cast("string").alias("text"))
    elsewhere = _known_elsewhere(source, min_words).groupBy("id").agg(F.collect_list("known").alias("known passages"))
    kept = [c for c in docs.columns if c.lower() != count.lower()]
    joined = docs.select(*[quoted(c) for c in kept]).join(
        elsewhere.withColumnRenamed("id", "id with passages"), quoted(id_column) == F.col("id with passages"), "left").drop("id with passages")
    schema = T.StructType([*joined.schema.fields[:-1], T.StructField(count, T.LongType())])
    at = kept.index(text)

    def cut(batches):
        for batch in batches:
            for part in slices(batch, at):
                texts, removed = _without(part.column(at), part.column(len(kept)), min_words)
                columns = part.columns[:-1]
                if part.column(at).null_count:
                    texts = pa.array([t if ok else None for t, ok in zip(texts.to_pylist(), part.column(at).is_valid().to_pylist())],
                                     pa.string())
                columns[at] = texts
                yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], schema.names)

    return joined.mapInArrow(cut, schema)
