"""Daily incremental loads of the order table: high-water marks, lookback and restarts.

Loads are the calendar days of ``ingested_at``. The first load keeps every row;
each later load keeps rows whose ``order_datetime`` is at or after the table's
high-water mark ``M`` minus the lookback, then upserts them by ``order_id``
(latest ``ingested_at`` wins).

``M`` may also fall, when an order lands again with an earlier time and replaces the newest row. So the marks of all
loads are computed together: marks decide which rows are kept, and the kept rows give the marks. A mark depends on
earlier loads only, so repeating this from any first guess settles the marks from the first load on, and marks that no
longer change are those of load after load. Two or three rounds do, whatever the number of loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladle.operators.keys import latest_per_key
from ladle.sources.store import TableStore

REPLAY_COLUMNS = ["order_id", "order_datetime", "order_status", "total_amount", "ingested_at"]
LOAD_DAY = "load_day"
MARKS = "load_day date, mark timestamp_ntz, first boolean"


def landed_by_day(order_transactions: DataFrame) -> DataFrame:
    """Distinct landed order rows tagged with their load day."""
    return order_transactions.distinct().withColumn(LOAD_DAY, F.to_date("ingested_at"))


def _kept(rows: DataFrame, marks: list[tuple], lookback_days: int, ts: str) -> DataFrame:
    """Rows that the loads keep under these marks (one for each load day, so safe to broadcast)."""
    days = F.broadcast(rows.sparkSession.createDataFrame(marks, MARKS))
    late = F.col(ts) < F.col("mark") - F.make_interval(days=F.lit(lookback_days))
    return rows.join(days, LOAD_DAY).where(F.col("first") | (F.col(ts).isNotNull() & ~F.coalesce(late, F.lit(False)))).drop("mark", "first")


def _marks_given(kept: DataFrame, days: list[dt.date], key: str, ts: str) -> dict[dt.date, dt.datetime]:
    """The greatest stored time before each load, if ``kept`` are the rows that the loads store.

    A row counts from the day after its load to the day when the key's next row replaces it. Rows are first summed up by
    those two days, so what is spread over the days is bounded by the calendar.
    """
    stored = kept.groupBy(key, LOAD_DAY).agg(F.max(F.struct("ingested_at", ts)).alias("row"))
    until = F.lead(LOAD_DAY).over(Window.partitionBy(key).orderBy(LOAD_DAY))
    spans = stored.select(LOAD_DAY, until.alias("until"), F.col(f"row.{ts}").alias("time")).groupBy(LOAD_DAY, "until").agg(
        F.max("time").alias("time"))
    last = F.coalesce("until", F.lit(days[-1]))
    standing = spans.where(F.col(LOAD_DAY) < last).select(
        F.explode(F.sequence(F.date_add(LOAD_DAY, 1), last)).alias("day"), "time").groupBy("day").agg(F.max("time").alias("time"))
    return {r.day: r.time for r in standing.collect()}  # one row for each calendar day


def daily_marks(rows: DataFrame, lookback_days: int, key: str = "order_id", ts: str = "order_datetime",
                stored: DataFrame | None = None) -> list[tuple]:
    """Each load day with the high-water mark before it, and whether it is the first load.

    ``stored`` is the table that earlier loads left, whose rows all count.
    """
    rows = rows.select(key, ts, "ingested_at", LOAD_DAY)
    newest = {r[0]: r[1] for r in rows.groupBy(LOAD_DAY).agg(F.max(ts)).collect()}  # one row for each load day
    days = sorted(newest)
    if not days:
        return []
    before = None
    if stored is not None:
        before = stored.select(key, ts, "ingested_at").withColumn(LOAD_DAY, F.lit(days[0] - dt.timedelta(days=1)))
    marks, top = {}, None
    for day in days:  # first guess: times never fall
        marks[day] = top
        top = max(filter(None, (top, newest[day])), default=None)
    while True:
        listed = [(day, marks.get(day), stored is None and day == days[0]) for day in days]
        kept = _kept(rows, listed, lookback_days, ts)
        found = _marks_given(kept if before is None else kept.unionByName(before), days, key, ts)
        if all(found.get(day) == marks.get(day) for day in days):
            return listed
        marks = found


def apply_loads(rows: DataFrame, lookback_days: int, key: str = "order_id", ts: str = "order_datetime", columns=REPLAY_COLUMNS,
                stored: DataFrame | None = None) -> DataFrame:
    """The table that the loads in ``rows`` leave, on top of ``stored``."""
    batch = _kept(rows, daily_marks(rows, lookback_days, key, ts, stored), lookback_days, ts).select(*columns)
    if stored is not None:
        batch = stored.select(*columns).unionByName(batch)
    return latest_per_key(batch, [key], ["ingested_at"]).select(*columns)


def replay(order_transactions: DataFrame, lookback_days: int = 3) -> DataFrame:
    """The order table that daily incremental loads leave."""
    return after_daily_loads(order_transactions, "order_id", "order_datetime", lookback_days, REPLAY_COLUMNS)


def after_daily_loads(landed: DataFrame, key: str, ts: str, lookback_days: int, columns=None) -> DataFrame:
    """The table that daily high-water loads of ``landed`` leave, upserted by ``key``.

    Loads are the calendar days of ``ingested_at``; each later load keeps rows
    with ``ts`` at or after the stored maximum minus ``lookback_days``; the
    latest landing of a key wins. ``columns`` (default: all) must include
    ``key``, ``ts`` and ``ingested_at``.
    """
    return apply_loads(landed_by_day(landed), lookback_days, key, ts, list(columns or landed.columns))


def lookback_loss_audit(order_transactions: DataFrame, truth: DataFrame) -> DataFrame:
    """Orders that daily loads store wrongly without a lookback or with the 3-day lookback."""
    a = replay(order_transactions, 0).select("order_id", F.col("ingested_at").alias("kept_lb0"))
    b = replay(order_transactions, 3).select("order_id", F.col("ingested_at").alias("kept_lb3"))
    t = truth.select("order_id", F.col("ingested_at").alias("latest_ingested_at"))
    j = t.join(a, "order_id", "left").join(b, "order_id", "left")
    def wrong(c: str):
        return ~F.col(c).eqNullSafe(F.col("latest_ingested_at"))

    return j.where(wrong("kept_lb0") | wrong("kept_lb3")) \
            .select("order_id", "latest_ingested_at", "kept_lb0", "kept_lb3")


TARGET = "orders_daily"


def run_daily_loads(spark: SparkSession, store: TableStore, order_transactions: DataFrame,
                    lookback_days: int = 3, max_loads: int | None = None,
                    loads_per_commit: int | None = None) -> DataFrame | None:
    """Apply pending daily loads to the stored target, committing atomically.

    The store's commit mark records the last committed load day and the high-
    water mark, so a restart resumes after the last committed load and a load
    already committed is never applied twice. A stop before a commit leaves the
    previous version in place. Pending loads are committed in groups of
    ``loads_per_commit`` (all at once by default);
    ``max_loads`` stops after that many loads, as a scheduler's stop would.
    """
    rows = landed_by_day(order_transactions)
    last_day, _ = _parse_mark(store.mark(TARGET))
    pending = rows if last_day is None else rows.where(F.col(LOAD_DAY) > F.lit(last_day).cast("date"))
    days = [r[0] for r in pending.select(LOAD_DAY).distinct().orderBy(LOAD_DAY).collect()]
    if max_loads is not None:
        days = days[:max_loads]
    step = loads_per_commit or max(len(days), 1)
    for i in range(0, len(days), step):
        chunk = pending.where(F.col(LOAD_DAY).between(days[i], days[min(i + step, len(days)) - 1]))
        new = apply_loads(chunk, lookback_days, stored=store.read(TARGET))
        path = store.stage(TARGET, new)
        newest = spark.read.parquet(f"{store.root}/{path}").agg(F.max("order_datetime").cast("string")).first()[0]
        store.commit(TARGET, path, new.schema, f"{days[min(i + step, len(days)) - 1]}|{newest or ''}")
    return store.read(TARGET)


def _parse_mark(text: str | None):
    if not text:
        return None, None
    day, _, m = text.partition("|")
    return day, (m or None)
