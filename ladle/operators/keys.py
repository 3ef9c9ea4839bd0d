"""Key-level deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order_by`` (taken whole).

    Planned as a top-1 window; Spark inserts a partial group limit before the
    shuffle, so only one candidate per key and input partition is exchanged.
    Rows that tie on every ordering column must be identical copies.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows sharing ``keys`` are exact copies.

    Planned as a whole-row ``distinct``: a hash aggregate with map-side
    combining (copies collapse before the shuffle), where a key-only
    deduplication would need a sort-based ``first()`` of every other column.
    """
    return df.distinct()


def _slices(df: DataFrame, key: str, order_cols, bucket):
    """Tag rows with the slice of their key that a task numbers or sums.

    With ``bucket`` (a column that never decreases along the order, e.g. the hour
    of the first order column) a key is cut into its buckets; rows are hashed by
    (key, bucket), one shuffle. Without it, rows are range-partitioned on
    (key, order), which splits even a single instant of a key but samples the
    input first.
    """
    if bucket is not None:
        return df.withColumn("_slice", F.coalesce(bucket.cast("bigint"),
                                                  F.lit(-(2 ** 62)).cast("bigint")))
    return df.repartitionByRange(F.col(key), *order_cols).withColumn("_slice",
                                                                      F.spark_partition_id())


def _join_offsets(rows: DataFrame, offsets: DataFrame, key: str, bucketed: bool) -> DataFrame:
    same_key = (F.col(key) == F.col("_o_key")) if bucketed else F.col(key).eqNullSafe(F.col("_o_key"))
    return rows.join(offsets, (F.col("_slice") == F.col("_o_slice")) & same_key)


HEAVY_ROWS = 1_000_000


def heavy_keys(df: DataFrame, key: str, rows: int = HEAVY_ROWS) -> DataFrame | None:
    """Keys with ``rows`` rows or more, too many to sort in one task; None if there are none.

    There is at most one such key for every ``rows`` rows, so the list is small enough to broadcast.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") >= rows).select(key)
    found = counts.collect()
    return df.sparkSession.createDataFrame(found, counts.schema) if found else None


def number_keys(df: DataFrame, key: str, order_by: Sequence[str], seq_col: str, heavy: DataFrame | None,
                prev: dict[str, str] | None = None, bucket: Column | None = None) -> DataFrame:
    """``row_number()`` per ``key`` in ``order_by`` order, where only ``heavy`` keys are cut into slices.

    All other keys take a plain window: one shuffle, no table of offsets. ``heavy`` comes from :func:`heavy_keys`, possibly over a
    cheaper table with the same keys. ``prev`` and ``bucket`` are those of :func:`number_within_key`.
    """
    window = Window.partitionBy(key).orderBy(*order_by)

    def plain(rows: DataFrame) -> DataFrame:
        before = {dst: F.lag(src).over(window) for src, dst in (prev or {}).items()}
        return rows.withColumns({seq_col: F.row_number().over(window).cast("bigint"), **before})

    if heavy is None:
        return plain(df)
    cut = number_within_key(df.join(F.broadcast(heavy), key, "left_semi"), key, order_by, seq_col, prev, bucket)
    return plain(df.join(F.broadcast(heavy), key, "left_anti")).unionByName(cut)


def number_within_key(df: DataFrame, key: str, order_by: Sequence[str], seq_col: str,
                      prev: dict[str, str] | None = None, bucket: Column | None = None) -> DataFrame:
    """``row_number()`` per ``key`` in ``order_by`` order, without one task per key.

    A plain window sends all rows of a key to one task, so a key holding a large
    share of the data (a corporate account) becomes a straggler. Here each key
    is cut into slices (see :func:`_slices`); each task numbers its slices, and
    a small per-(slice, key) count table gives each slice its offset. ``prev``
    maps columns to output names holding the previous row's value (``lag``),
    carried across slice borders. ``order_by`` names columns sorted ascending,
    NULLs first; rows that tie on all of them must be interchangeable (equal in
    every output column). With ``bucket``, keys must not be NULL.
    """
    prev = prev or {}
    order_cols = [F.col(c) for c in order_by]
    sliced = _slices(df, key, order_cols, bucket)
    local = Window.partitionBy(key, "_slice").orderBy(*order_cols)
    numbered = sliced.withColumn("_rn", F.row_number().over(local))
    for src, dst in prev.items():
        numbered = numbered.withColumn(dst, F.lag(src).over(local))
    last = F.struct(*order_cols)
    counts = numbered.groupBy(key, "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max_by(F.col(src), last).alias(f"_last_{i}") for i, src in enumerate(prev)])
    by_slice = Window.partitionBy(key).orderBy("_slice")
    offsets = counts.select(
        F.col("_slice").alias("_o_slice"), F.col(key).alias("_o_key"),
        F.coalesce(F.sum("_n").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        *[F.lag(f"_last_{i}").over(by_slice).alias(f"_carry_{i}") for i in range(len(prev))])
    j = _join_offsets(numbered, offsets, key, bucket is not None)
    j = j.withColumn(seq_col, (F.col("_rn") + F.col("_offset")).cast("bigint"))
    for i, dst in enumerate(prev.values()):
        j = j.withColumn(dst, F.when(F.col("_rn") == 1, F.col(f"_carry_{i}")).otherwise(F.col(dst)))
    return j.drop("_slice", "_rn", "_o_slice", "_o_key", "_offset",
                  *[f"_carry_{i}" for i in range(len(prev))])


def running_totals(df: DataFrame, key: str, order_by: Sequence[str], totals: dict[str, str], heavy: DataFrame | None,
                   bucket: Column | None = None) -> DataFrame:
    """Running sums per ``key`` in ``order_by`` order (inclusive), where only ``heavy`` keys are cut into slices.

    All other keys take a plain window, as in :func:`number_keys`. The arguments are those of :func:`running_totals_within_key`.
    """
    window = Window.partitionBy(key).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def plain(rows: DataFrame) -> DataFrame:
        return rows.withColumns({out: F.sum(src).over(window) for out, src in totals.items()})

    if heavy is None:
        return plain(df)
    cut = running_totals_within_key(df.join(F.broadcast(heavy), key, "left_semi"), key, order_by, totals, bucket)
    return plain(df.join(F.broadcast(heavy), key, "left_anti")).unionByName(cut)


def running_totals_within_key(df: DataFrame, key: str, order_by: Sequence[str],
                              totals: dict[str, str], bucket: Column | None = None) -> DataFrame:
    """Running sums per ``key`` in ``order_by`` order (inclusive), without one task per key.

    ``totals`` maps output names to numeric columns. Keys are cut into slices
    as in :func:`number_within_key`; each task sums its slices, and per-(slice,
    key) subtotals give each slice its starting offset. Rows that tie on
    ``order_by`` may be summed in either order. With ``bucket``, keys must not
    be NULL.
    """
    order_cols = [F.col(c) for c in order_by]
    sliced = _slices(df, key, order_cols, bucket)
    local = Window.partitionBy(key, "_slice").orderBy(*order_cols) \
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for out, src in totals.items():
        sliced = sliced.withColumn(out, F.sum(F.col(src)).over(local))
    subtotals = sliced.groupBy(key, "_slice").agg(
        *[F.sum(F.col(src)).alias(f"_t_{i}") for i, src in enumerate(totals.values())])
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = subtotals.select(
        F.col("_slice").alias("_o_slice"), F.col(key).alias("_o_key"),
        *[F.coalesce(F.sum(f"_t_{i}").over(earlier), F.lit(0)).alias(f"_off_{i}")
          for i in range(len(totals))])
    j = _join_offsets(sliced, offsets, key, bucket is not None)
    for i, out in enumerate(totals):
        j = j.withColumn(out, F.col(out) + F.col(f"_off_{i}"))
    return j.drop("_slice", "_o_slice", "_o_key", *[f"_off_{i}" for i in range(len(totals))])
