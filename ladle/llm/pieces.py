"""SentencePiece BPE encoding and decoding of text columns, with the merges done in numpy.

A text is cut into words: a run of blanks with the characters after it. No piece of such a vocabulary goes
across that cut (this is checked when the model is read), so each distinct word is merged once per Python
worker. The new words of a slice are merged together, in rounds over one flat array of symbols.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ladle.llm.batches import quoted, ranges, with_text_result
from ladle.llm.merges import MergeTable

_BLANK = "▁"  # how the vocabulary writes a blank
_WORD = re.compile(r" +[^ ]*")
WORDS_KEPT = 250_000


def read_model(path: str) -> bytes:
    """The bytes of a SentencePiece model; they travel to the tasks, so only the driver reads the file."""
    with open(path, "rb") as f:
        return f.read()


class PieceCodec:
    """Encoder and decoder over one model."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = library.vocab_size()
        self.end_id = library.eos_id()
        names = [library.id_to_piece(i) for i in range(size)]
        plain = {n: i for i, n in enumerate(names)
                 if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}
        if any(_BLANK in n.lstrip(_BLANK) or n.startswith(_BLANK * 2) and n.strip(_BLANK) for n in plain):
            raise ValueError("a piece of this vocabulary goes across words")
        self.symbols = {n: i for n, i in plain.items() if len(n) == 1}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        order = {s: r for r, s in enumerate(sorted({-library.get_score(i) for i in plain.values()}))}
        self.table = MergeTable([(plain[n[:k]], plain[n[k:]], i, order[-library.get_score(i)]) for n, i in plain.items()
                                 for k in range(1, len(n)) if n[:k] in plain and n[k:] in plain], size)
        # What each id decodes to; control ids decode to nothing.
        surfaces = [b"" if library.is_control(i) else bytes([int(n[3:5], 16)]) if library.is_byte(i)
                    else " ⁇ ".encode() if library.is_unknown(i) else n.replace(_BLANK, " ").encode()
                    for i, n in enumerate(names)]
        self.surface_lengths = np.array([len(s) for s in surfaces], np.int64)
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.lengths = [np.zeros(0, t) for t in (np.int32, np.int64, np.int64)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        split = []
        for text in texts:
            text = text.replace(_BLANK, " ")
            # Key of a word: without its first blank, which each word has (the first one is put in front).
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                split.append([w[1:] for w in _WORD.findall(" " + text)])
            else:
                split.append(text.split(" ") if text else [])
        if len(self.known) > WORDS_KEPT:
            self.forget()
        new = list(set().union(*split) - self.known.keys())
        if new:
            ids, counts = self.merge([_BLANK + w.replace(" ", _BLANK) for w in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.lengths = np.concatenate([self.lengths, counts])
            self.ids = np.concatenate([self.ids, ids])
        of = np.fromiter((self.known[w] for words in split for w in words), np.int64, sum(map(len, split)))
        lengths = self.lengths[of]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum([len(w) for w in split], dtype=np.int64)
        return self.ids[ranges(self.starts[of], lengths)], np.diff(before[ends], prepend=0)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and their number per word."""
        flat: list[int] = []
        sizes = np.empty(len(words), np.int64)
        symbols, byte_ids = self.symbols, self.byte_ids
        for i, word in enumerate(words):
            before = len(flat)
            try:
                flat.extend([symbols[c] for c in word])
            except KeyError:  # characters without a piece fall back to their bytes
                for c in word:
                    flat.extend([symbols[c]] if c in symbols else [byte_ids[b] for b in c.encode()])
            sizes[i] = len(flat) - before
        return self.table.merge(np.array(flat, np.int32), sizes)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts from ids that lie end to end; the blank put in front of each text is taken off."""
        lengths = self.surface_lengths[ids]
        out = self.surfaces[ranges(self.surface_starts[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        begins = ends[:-1]
        full = begins[np.diff(ends) > 0]
        front = full[out[full] == 32]
        keep = np.ones(len(out), bool)
        keep[front] = False
        taken = np.zeros(len(counts), np.int64)
        taken[np.searchsorted(begins, front, side="right") - 1] = 1
        offsets = np.concatenate([[0], np.cumsum(np.diff(ends) - taken)]).astype(np.int64)
        out = out[keep]
        try:
            return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(out)]
                                         ).cast(pa.string())
        except pa.ArrowInvalid:  # ids that stand for broken UTF-8: its bytes become replacement characters
            raw = out.tobytes()
            return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])])


_codecs: dict[bytes, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each Python worker."""
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = PieceCodec(model)
    return _codecs[model]


def _encoded(texts: pa.Array, model: bytes, end_id: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a slice of texts end to end, and the offsets of each text's ids."""
    c = codec(model)
    ids, counts = c.encode(texts.fill_null("").to_pylist())
    ends = np.cumsum(counts)
    if end_id:
        ids, ends = np.insert(ids, ends, c.end_id), ends + np.arange(1, len(ends) + 1)
    return ids.astype(np.int32), np.concatenate([[0], ends]).astype(np.int32)


def encode_pieces(docs: DataFrame, model: bytes, name: str = "piece_ids", end_id: bool = True,
                  text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append the SentencePiece ids of each whole text, with the end id last.

    The ids equal those of the sentencepiece library without sampling. Null and empty texts have the end id
    alone. An input column called ``name`` is replaced.
    """

    def compute(texts: pa.Array) -> pa.Array:
        ids, offsets = _encoded(texts, model, end_id)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))

    return with_text_result(docs, name, T.ArrayType(T.IntegerType()), compute, text, keep)


def encode_and_decode_pieces(docs: DataFrame, model: bytes, name: str = "piece_ids", decoded: str = "decoded_text",
                             text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append the ids of each whole text as ``encode_pieces`` does, and the text that they decode to.

    Both happen in one pass, so a task needs one Python worker and the ids travel once. Null and empty texts
    decode to an empty one. Input columns called ``name`` or ``decoded`` are replaced.
    """
    both = "ids and decoded text"
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in (name.lower(), decoded.lower())]
    kind = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("text", T.StringType())])

    def compute(texts: pa.Array) -> pa.Array:
        ids, offsets = _encoded(texts, model, end_id=True)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                                           codec(model).decode(ids, np.diff(offsets))], ["ids", "text"])

    return with_text_result(docs, both, kind, compute, text, kept).select(
        *[quoted(c) for c in kept], quoted(both)["ids"].alias(name), quoted(both)["text"].alias(decoded))


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "piece_ids", name: str = "decoded_text") -> DataFrame:
    """Append the text that each row's ids stand for; null ids give a null text."""
    kept = [c for c in encoded.columns if c.lower() != name.lower()]
    source = encoded.select(*[quoted(c) for c in kept])
    schema = T.StructType([*source.schema.fields, T.StructField(name, T.StringType())])
    at = kept.index(ids)

    def run(batches):
        for whole in batches:
            for begin in range(0, whole.num_rows, 200):
                batch = whole.slice(begin, 200)
                lists = batch.column(at)
                counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                texts = codec(model).decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
                if lists.null_count:
                    texts = pa.array([t if ok else None for t, ok in zip(texts.to_pylist(), lists.is_valid().to_pylist())],
                                     pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], schema.names)

    return source.mapInArrow(run, schema)
