"""Type-2 history (slowly changing dimensions) over master-data extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladle.functions.expressions import OPEN_END, ntz


def version_id(key: str, start: str) -> Column:
    """Surrogate key of a version: a hash of the business key and its start time."""
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), F.col(start).cast("string")))


def _changed(prev_cols: Sequence[Column], cur_cols: Sequence[Column]) -> Column:
    diff = F.lit(False)
    for p, c in zip(prev_cols, cur_cols):
        diff = diff | ~p.eqNullSafe(c)
    return diff


def scd2_history(extracts: DataFrame, key: str, tracked: Sequence[str], attrs: Sequence[str],
                 extracted_col: str = "extracted_at") -> DataFrame:
    """Replay all extracts at once into type-2 history.

    A version opens at a key's first appearance and whenever its tracked values
    differ (NULL-safe) from the key's previous appearance; keys missing from an
    extract change nothing, so the previous appearance always carries the open
    version's tracked values. ``valid_to`` is the next version's start.

    One shuffle on ``key`` feeds both windows. Rows repeated within an extract
    are copies, so a repeat compares equal to its twin and opens nothing.
    """
    rows = extracts
    by_time = Window.partitionBy(key).orderBy(extracted_col)
    prev = [F.lag(F.col(c)).over(by_time) for c in tracked]
    first = F.lag(F.col(extracted_col)).over(by_time).isNull()
    versions = (rows.withColumn("_open", first | _changed(prev, [F.col(c) for c in tracked]))
                    .where("_open")
                    .withColumn("valid_from", F.col(extracted_col))
                    .withColumn("valid_to", F.lead("valid_from").over(
                        Window.partitionBy(key).orderBy("valid_from"))))
    return versions.select(version_id(key, "valid_from").alias("scd_id"), key, *attrs,
                           "valid_from", "valid_to")


def scd2_changes(open_versions: DataFrame, extract: DataFrame, key: str, tracked: Sequence[str], attrs: Sequence[str],
                 run_ts: Column) -> DataFrame:
    """Versions that one extract closes and opens at ``run_ts``, given the versions still open.

    New keys open a version; a NULL-safe change in a tracked column closes the key's open version and opens a
    new one. Closed versions never change again, so they need not be read.
    """
    ext = extract.dropDuplicates([key]).select(key, *attrs)
    known = open_versions.select(F.col(key), *[F.col(c).alias(f"_o_{c}") for c in tracked], F.lit(True).alias("_has_open"))
    changed = _changed([F.col(f"_o_{c}") for c in tracked], [F.col(c) for c in tracked])
    moved = ext.join(known, key, "left").where(F.col("_has_open").isNull() | changed)
    opened = moved.select(key, *attrs, run_ts.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    opened = opened.select(version_id(key, "valid_from").alias("scd_id"), *opened.columns)
    closed = open_versions.join(moved.select(key), key, "left_semi").withColumn("valid_to", run_ts)
    return closed.select(opened.columns).unionByName(opened)


def scd2_apply(history: DataFrame | None, extract: DataFrame, key: str, tracked: Sequence[str],
               attrs: Sequence[str], run_ts: Column) -> DataFrame:
    """History after one extract taken at ``run_ts`` (see :func:`scd2_changes`).

    Applying the same extract again changes nothing.
    """
    if history is None:
        history = scd2_history(extract.withColumn("extracted_at", run_ts).limit(0), key, tracked, attrs)
    changes = scd2_changes(history.where(F.col("valid_to").isNull()), extract, key, tracked, attrs, run_ts)
    return history.join(changes.select("scd_id"), "scd_id", "left_anti").unionByName(changes)


def effective_ranges(history: DataFrame, key: str, origin_col: str, sk_name: str) -> DataFrame:
    """Turn history into dimension rows with ``effective_start`` / ``effective_end``.

    The key's earliest version starts at midnight of ``origin_col`` (a signup or
    join date); later versions start at ``valid_from``. Open versions end at
    9999-12-31, so a key's versions tile time without gaps.
    """
    first = F.min("valid_from").over(Window.partitionBy(key))
    start = F.when(F.col("valid_from") == first, F.col(origin_col).cast("timestamp_ntz")) \
             .otherwise(F.col("valid_from"))
    end = F.coalesce(F.col("valid_to"), ntz(OPEN_END))
    attrs = [c for c in history.columns if c not in ("scd_id", key, "valid_from", "valid_to")]
    return history.select(F.col("scd_id").alias(sk_name), key, *attrs,
                          start.alias("effective_start"), end.alias("effective_end"))
