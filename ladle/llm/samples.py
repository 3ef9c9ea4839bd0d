"""Samples of a bounded size, the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.batches import quoted


def hashed_sample(rows: DataFrame, size: int, keys: list[str]) -> DataFrame:
    """The ``size`` rows with the smallest hashes of ``keys``, in that order; all rows if there are no more.

    The keys should tell rows apart. A sort with a limit moves up to ``size`` rows of every partition to one place. So
    a larger table is first cut to hashes that about twice as many rows have, and what moves stays the same at every size.
    """
    pick = F.xxhash64(*[quoted(k) for k in keys])
    share = (2 * size + 100) / max(rows.count(), 1)
    near = rows.where(pick < int(share * 2 ** 64) - 2 ** 63) if share < 1 else rows
    return near.orderBy(pick, *[quoted(k) for k in keys]).limit(size)
