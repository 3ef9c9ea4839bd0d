"""Arrow batches of texts inside Spark tasks: bounded slices and appended result columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 2 << 20


def quoted(name: str):
    """The column of exactly this name, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets at which each begins (one more than texts).

    A null text has no bytes.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    lengths = batch.column(text).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset + 1:lengths.offset + len(lengths) + 1]
    begin, base = 0, np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset]
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(begin, end - begin)
        base, begin = ends[end - 1], end


def with_text_result(docs: DataFrame, name: str, kind: T.DataType, compute: Callable[[pa.Array], pa.Array],
                     text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append the column ``name`` that ``compute`` makes from each slice of texts.

    ``keep`` names the columns to carry along (all by default). An input column that is already called
    ``name``, in any case, is replaced. Rows stay where they are: nothing is shuffled.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != name.lower()]
    source = docs.select(*[quoted(c) for c in kept], quoted(text).cast("string").alias("text to read"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(name, kind)])
    arrow_kind = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1):
                made = compute(part.column(part.num_columns - 1))
                if isinstance(made, pa.ChunkedArray):
                    made = made.combine_chunks()
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], made.cast(arrow_kind)], schema.names)

    return source.mapInArrow(run, schema)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length - 1`` of every range, end to end."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def strings_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The UTF-8 bytes of every range as an array of strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    picked = np.ascontiguousarray(data[ranges(starts, ends - starts)])
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(picked)]).cast(pa.string())
