"""Point-in-time (as-of) lookups of dimension versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_version(events: DataFrame, versions: DataFrame, *, key: str, ts, carry: dict[str, str],
                   flag: str | None = None, half_open: bool = False,
                   fallback_earliest: bool = True, start: str = "effective_start",
                   end: str = "effective_end") -> DataFrame:
    """Left-join each event to the version of its ``key`` valid at time ``ts``.

    ``carry`` maps version columns to output names. Inclusive ranges match
    ``start <= ts <= end`` (a time on a boundary matches two versions);
    ``half_open`` matches ``start <= ts < end`` (at most one). With
    ``fallback_earliest``, an event that matches no version takes the key's
    earliest version; ``flag`` marks events with no matching version.

    The versions of a key must tile time from the earliest start onward (as
    :func:`ladle.operators.history.effective_ranges` builds them), so "no
    match" is exactly "before the earliest start, or no time". That keeps the
    lookup one equi-join on ``key`` with a range residual: no second join, no
    per-event aggregation. Skewed keys are split by adaptive skew-join handling.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    v = versions.select(F.col(key).alias("_pit_key"), F.col(start).alias("_pit_s"),
                        F.col(end).alias("_pit_e"),
                        *[F.col(src).alias(dst) for src, dst in carry.items()])
    inside = (t >= F.col("_pit_s")) & ((t < F.col("_pit_e")) if half_open else (t <= F.col("_pit_e")))
    cond = F.col(key) == F.col("_pit_key")
    if fallback_earliest:
        v = v.withColumn("_pit_first", F.min("_pit_s").over(Window.partitionBy("_pit_key")))
        earliest = (F.col("_pit_s") == F.col("_pit_first")) & (t.isNull() | (t < F.col("_pit_first")))
        cond = cond & (inside | earliest)
    else:
        cond = cond & inside
    out = events.join(v, cond, "left")
    if flag:
        out = out.withColumn(flag, F.coalesce(~inside, F.lit(True)))
    drop = ["_pit_key", "_pit_s", "_pit_e"] + (["_pit_first"] if fallback_earliest else [])
    return out.drop(*drop)


def latest_before(events: DataFrame, past: DataFrame, *, key: str, ts: str, past_ts: str, tie: str,
                  carry: list[str]) -> DataFrame:
    """Add to each event the ``carry`` columns of the newest ``past`` row of its ``key`` at or before ``ts``.

    At equal times the greater ``tie`` wins. Events without a key, a time or an earlier row stay, with
    NULLs. Both sides form one series per key, cut into weeks: each week takes its running newest
    row, and starts from the newest of the weeks before it. So a key with a large share of all rows
    is spread over as many tasks as it has weeks, and no event meets more than one row.
    """
    week = F.floor(F.datediff(F.to_date("_t"), F.lit("1970-01-01")) / 7)
    own = F.struct(*[F.col(c) for c in events.columns])
    newest = F.struct(F.col(past_ts).alias("t"), F.col(tie).alias("tie"), *[F.col(c).alias(c) for c in carry])
    usable = F.col(key).isNotNull() & F.col(ts).isNotNull()
    marks = past.where(F.col(key).isNotNull() & F.col(past_ts).isNotNull()).select(
        F.col(key).alias("_k"), F.col(past_ts).alias("_t"), newest.alias("_mark"))
    asked = events.where(usable).select(F.col(key).alias("_k"), F.col(ts).alias("_t"), own.alias("_event"))
    series = asked.unionByName(marks, allowMissingColumns=True).withColumn("_week", week)
    # The default frame takes in all rows of the same time, so a row at the event's own time counts.
    run = series.withColumn("_near", F.max("_mark").over(Window.partitionBy("_k", "_week").orderBy("_t")))
    weeks = series.groupBy("_k", "_week").agg(F.max("_mark").alias("_mark"))
    start = weeks.select("_k", "_week", F.max("_mark").over(
        Window.partitionBy("_k").orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)).alias("_far"))
    found = run.where(F.col("_event").isNotNull()).join(start, ["_k", "_week"]).withColumn(
        "_found", F.coalesce("_near", "_far"))
    types = {c: past.schema[c].dataType for c in carry}
    rest = events.where(~usable).select("*", *[F.lit(None).cast(t).alias(c) for c, t in types.items()])
    return found.select("_event.*", *[F.col("_found")[c].alias(c) for c in carry]).unionByName(rest)
