"""Token counts of texts under a byte-level BPE vocabulary, without building the tokens.

Most parts that the split pattern makes are themselves one token. Which vocabulary strings encode alone as one
token is worked out beforehand; parts among them count directly, and only the rest goes through merges, once for
each distinct part and Python worker.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ladle.llm.batches import with_text_result
from ladle.llm.merges import MergeTable

# The split pattern of byte-level BPE vocabularies: contractions, then runs of letters, numbers, others and blanks.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PARTS_KEPT = 1_000_000


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in such vocabularies: itself if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file; it travels to the tasks, so only the driver reads the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class TokenCounter:
    """Counts tokens with one vocabulary."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split != split | {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            raise ValueError("this is not a byte-level BPE vocabulary with the usual split pattern")
        letters, ids = byte_letters(), model["vocab"]
        size = max(ids.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.table = MergeTable([(ids[a], ids[b], ids[a + b], r) for r, (a, b) in enumerate(pairs)], size)
        self.byte_ids = np.zeros(256, np.int32)
        for c, b in letters.items():
            self.byte_ids[b] = ids[c]
        # Special strings are cut out of a text before anything else and count as one token each.
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        alone = []
        for s in ids:
            try:
                alone.append(bytes([letters[c] for c in s]).decode())
            except (KeyError, UnicodeDecodeError):  # part of a character: never a whole part of a text
                continue
        self.alone = {s for s, n in zip(alone, self.merged(alone)) if n == 1}
        self.forget()

    def forget(self) -> None:
        self.known = dict.fromkeys(self.alone, 1)

    def merged(self, parts: list[str]) -> list[int]:
        """Tokens of each part after all merges."""
        raw = [p.encode() for p in parts]
        flat = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return self.table.merge(flat, np.array([len(r) for r in raw], np.int64))[1].tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split, extra = [], []
        for text in texts:
            found = self.special.findall(text) if self.special else []
            extra.append(len(found))
            split.append(list(chain.from_iterable(map(_PARTS.findall, self.special.split(text)))) if found
                         else _PARTS.findall(text))
        if len(self.known) > PARTS_KEPT:
            self.forget()
        new = list(set().union(*split) - self.known.keys())
        self.known.update(zip(new, self.merged(new)))
        of = self.known.__getitem__
        return [n + sum(map(of, parts)) for n, parts in zip(extra, split)]


_counters: dict[str, TokenCounter] = {}


def counter(vocabulary: str) -> TokenCounter:
    """The counter of a vocabulary, built once in each Python worker."""
    if vocabulary not in _counters:
        _counters.clear()
        _counters[vocabulary] = TokenCounter(vocabulary)
    return _counters[vocabulary]


def count_tokens(docs: DataFrame, vocabulary: str, name: str = "n_tokens", text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Append the number of tokens of each whole text; null and empty texts have none.

    No begin, end or padding tokens are added and nothing is cut off. An input column called ``name`` is replaced.
    """
    return with_text_result(docs, name, T.LongType(),
                            lambda texts: pa.array(counter(vocabulary).count(texts.fill_null("").to_pylist()), pa.int64()),
                            text, keep)
