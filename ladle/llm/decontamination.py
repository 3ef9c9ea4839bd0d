"""Benchmark decontamination: find benchmark passages inside documents with one Aho-Corasick scan.

Texts are normalised to lower-case words of ASCII letters, digits and all non-ASCII characters. A benchmark
item occurs where ``window`` of its consecutive words stand in a document in the same order; an item with
fewer words must occur whole. Every such run of words contains one whole *anchor*: a block of about half a
window at fixed steps of the item. Only the anchors go into the automaton, so it stays as large as the
benchmark itself, and each anchor found is extended word by word to the full match.
"""

from __future__ import annotations

import itertools
import re
import uuid

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladle.llm.batches import quoted, with_text_result

# ASCII capitals become small letters, ASCII letters and digits and bytes over 127 stay, the rest is blank.
# One byte stays one byte, so offsets in the normalised text are offsets in the original.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                for b in range(256))

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])


def words(text: str | bytes | None) -> list[bytes]:
    """The normalised words of a text; none for a null."""
    if text is None:
        return []
    return (text.encode() if isinstance(text, str) else text).translate(_NORMAL).split()


class Passages:
    """The automaton over one block of benchmark items, and the extension of its matches."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.items, self.window = items, window
        step = (window + 1) // 2
        anchors: dict[str, list[tuple[int, int, int]]] = {}
        for i, (_, w) in enumerate(items):
            size = window + 1 - step if len(w) >= window else len(w)
            for at in range(0, len(w) - size + 1, step) if len(w) >= window else [0]:
                anchors.setdefault((b" " + b" ".join(w[at:at + size]) + b" ").decode("latin-1"), []).append((i, at, size))
        self.automaton = ahocorasick.Automaton()
        for anchor, places in anchors.items():
            self.automaton.add_word(anchor, places)
        self.automaton.make_automaton()

    def find(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges of a document that benchmark items cover, and the ids of those items."""
        text = b" " + b" ".join(found) + b" "
        matches = list(self.automaton.iter(text.decode("latin-1"))) if len(self.automaton) else []
        if not matches:
            return [], set()
        blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
        runs, ids, reached = set(), set(), {}
        for (_, places), after in zip(matches, np.searchsorted(blanks, [m[0] for m in matches]).tolist()):
            for i, at, size in places:
                begin, (name, item) = after - size, self.items[i]
                if reached.get((i, begin - at), -1) >= after:  # inside a run that is known already
                    continue
                end, back = begin + size, at
                while end < len(found) and (k := end - begin + at) < len(item) and found[end] == item[k]:
                    end += 1
                while begin and back and found[begin - 1] == item[back - 1]:
                    begin, back = begin - 1, back - 1
                reached[i, begin - back] = end
                if end - begin >= min(self.window, len(item)):
                    runs.add((begin, end))
                    if name is not None:
                        ids.add(name)
        return merged(sorted(runs)), ids


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for begin, end in runs:
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def original_spans(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character ranges in the original text of ranges of its normalised words."""
    raw = text.encode()
    at = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_NORMAL))]
    return [{"start": len(raw[:at[a][0]].decode()), "end": len(raw[:at[b - 1][1]].decode())} for a, b in runs]


_automata: dict[str, Passages] = {}


def _passages(key: str, items, window: int) -> Passages:
    """The automaton of a block, built once in each Python worker."""
    if key not in _automata:
        if len(_automata) > 3:
            _automata.clear()
        _automata[key] = Passages(items, window)
    return _automata[key]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, item_id: str = "item_id",
                            name: str = "benchmark_passages", keep: list[str] | None = None,
                            block_bytes: int = 2 << 20) -> DataFrame:
    """Append a struct of what each document shares with the benchmark.

    Its fields: ``n_words`` of the document, ``n_hit`` words inside a passage, the sorted distinct ``items``
    found (ids as text) and the ``spans`` of characters they cover. Null and empty documents have no words and
    no hits; null and empty items never occur; an item without an id marks words but is not named; items with
    one id count once. Documents keep their other columns; one called ``name`` is replaced.

    The automaton goes to every task, so a benchmark of more than ``block_bytes`` is cut into blocks with an
    automaton each, and the documents pass through them one after the other in the same stage.
    """
    items = benchmark.select(quoted(item_id).cast("string").alias("id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    names = [name, *(f"{name} {b}" for b in range(1, blocks))]
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != name.lower()]
    carried = [*kept, *(["text"] if "text" not in kept else [])]
    out = docs
    for b, column in enumerate(names):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b)
        rows = [(r.id, w) for r in block.toLocalIterator() if (w := words(r.text))]
        out = with_text_result(out, column, FOUND, _scan(rows, window),
                               keep=[*(carried if blocks > 1 else kept), *names[:b]])
    if blocks > 1:
        out = out.select(*[quoted(c) for c in kept], _together(names).alias(name))
    return out


def _scan(items: list[tuple[str | None, list[bytes]]], window: int):
    key = uuid.uuid4().hex

    def scan(texts: pa.Array) -> pa.Array:
        passages, out = _passages(key, items, window), []
        for text in texts.cast(pa.large_binary()).to_pylist():
            found = words(text)
            runs, ids = passages.find(found)
            out.append((len(found), sum(b - a for a, b in runs), sorted(ids),
                        original_spans(text.decode(), runs) if runs else []))
        columns = list(zip(*out))
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.string()), spans))],
            [f.name for f in FOUND])

    return scan


def _together(names: list[str]):
    """One result from those of several blocks: spans joined, and the words inside them counted anew."""

    @F.udf(FOUND)
    def join(text, *parts):
        spans = merged(sorted((s.start, s.end) for p in parts for s in p.spans))
        hit = sum(len(words(text[a:b])) for a, b in spans)
        return parts[0].n_words, hit, sorted({*itertools.chain(*(p.items for p in parts))}), spans

    return join(F.col("text"), *[quoted(n) for n in names])


def is_contaminated(found, share: int = 20):
    """True where passages cover at least one word in ``share`` of a document."""
    return (found["n_hit"] > 0) & (found["n_hit"] * share >= found["n_words"])
