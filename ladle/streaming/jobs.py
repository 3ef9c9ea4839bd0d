"""Streaming monitors: current orders, order and ticket state, zone windows, funnels, lateness.

Every job reads a raw table as a stream, keeps its cross-batch state in Spark's
state store (deduplication keys) and merges each micro-batch into a stored table
with additive or latest-wins rules, so any batching of the input gives the same
final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.functions.expressions import norm, whole_seconds
from ladle.operators.keys import latest_per_key
from ladle.plans.warehouse import ORDER_COLUMNS
from ladle.session import fresh_dir
from ladle.sources.store import TableStore
from ladle.streaming.runner import read_stream, run_available


class StreamRun:
    """A store and checkpoint folder for one streaming job."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.root = root or fresh_dir(spark, f"stream-{name}")
        self.store = TableStore(spark, f"{self.root}/tables")
        self.checkpoint = f"{self.root}/checkpoint"


def _additive(keys: list[str], sums: list[str], maxes: list[str] = (), mins: list[str] = ()):
    """Merge rule adding counts and keeping extremes per key."""
    def merge(stored: DataFrame | None, batch_agg: DataFrame) -> DataFrame:
        rows = batch_agg if stored is None else stored.unionByName(batch_agg)
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums],
                                       *[F.max(c).alias(c) for c in maxes],
                                       *[F.min(c).alias(c) for c in mins])
    return merge


def order_stream_upsert(spark: SparkSession, landing_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Current orders kept from the stream of landings: newest ``ingested_at`` wins per order.

    Each micro-batch writes only its newest row per order to its own batch
    folder (a replayed batch overwrites the same folder, so it applies once);
    the current table is the newest row per order across batch folders. A
    batch costs its own size, not the table's.
    """
    run = run or StreamRun(spark, "orders")
    cols = ORDER_COLUMNS + ["ingested_at"]
    deltas = f"{run.root}/order_deltas"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch.select(*cols), ["order_id"], ["ingested_at"])
        newest.write.mode("overwrite").parquet(f"{deltas}/batch_id={batch_id}")

    q = (read_stream(spark, landing_dir, "order_transactions").writeStream
         .foreachBatch(write_batch).option("checkpointLocation", run.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current_orders(spark, deltas)


def current_orders(spark: SparkSession, deltas: str) -> DataFrame:
    """The newest row per order across all written batch folders."""
    return latest_per_key(spark.read.parquet(deltas).drop("batch_id"), ["order_id"],
                          ["ingested_at"]).select(*(ORDER_COLUMNS + ["ingested_at"]))


def _latest_event_state(stream: DataFrame, key: str) -> DataFrame:
    """Per-key newest timed event (ties to the greater log id) and event count of a batch."""
    timed = stream.where(F.col("status_datetime").isNotNull()).dropDuplicates(["log_id"])
    return timed


def _event_merge(key: str):
    def merge(stored, batch):
        agg = batch.groupBy(key).agg(
            F.max(F.struct("status_datetime", "log_id", "status")).alias("latest"),
            F.count("*").alias("event_count"))
        rows = agg if stored is None else stored.unionByName(agg)
        return rows.groupBy(key).agg(F.max("latest").alias("latest"),
                                     F.sum("event_count").alias("event_count"))
    return merge


def order_status_stream_current(spark: SparkSession, landing_dir: str,
                                run: StreamRun | None = None) -> DataFrame:
    """Each order's current status from its deduplicated, timed status events."""
    run = run or StreamRun(spark, "order-status")
    stream = _latest_event_state(read_stream(spark, landing_dir, "order_status_logs"), "order_id")
    state = run_available(stream, run.store, "order_state", _event_merge("order_id"), run.checkpoint)
    return state.select("order_id", F.col("latest.status").alias("current_status"),
                        F.col("latest.status_datetime").alias("status_at"),
                        F.col("event_count").cast("bigint").alias("event_count"))


def ticket_backlog_stream(spark: SparkSession, landing_dir: str,
                          run: StreamRun | None = None) -> DataFrame:
    """Tickets per current status, and the earliest time one entered it."""
    run = run or StreamRun(spark, "ticket-backlog")
    stream = _latest_event_state(read_stream(spark, landing_dir, "support_ticket_status_logs"),
                                 "ticket_id")
    state = run_available(stream, run.store, "ticket_state", _event_merge("ticket_id"),
                          run.checkpoint)
    return (state.select(norm(F.col("latest.status")).alias("status"),
                         F.col("latest.status_datetime").alias("since"))
                 .groupBy("status").agg(F.count("*").alias("tickets"),
                                        F.min("since").alias("oldest_since")))


def zone_hour_stream_counts(spark: SparkSession, landing_dir: str,
                            run: StreamRun | None = None) -> DataFrame:
    """Distinct orders and completed orders per zone and hourly window of order time.

    The state store keeps the distinct (zone, window, order) keys seen, once for
    all landings and once for completed ones, with no expiry (late rows of any
    delay still count); each batch adds only first-seen keys to the counts.
    """
    run = run or StreamRun(spark, "zone-hour")
    s = read_stream(spark, landing_dir, "order_transactions").where(
        F.col("order_datetime").isNotNull())
    ws = F.date_trunc("hour", F.col("order_datetime")).cast("timestamp_ntz")
    keyed = s.select("delivery_zone", ws.alias("window_start"), "order_id",
                     (norm("order_status") == "completed").alias("_done"))
    seen_any = keyed.select("delivery_zone", "window_start", "order_id", F.lit("all").alias("kind"))
    seen_done = keyed.where("_done").select("delivery_zone", "window_start", "order_id",
                                            F.lit("completed").alias("kind"))
    firsts = seen_any.unionByName(seen_done).dropDuplicates(
        ["kind", "delivery_zone", "window_start", "order_id"])
    add = _additive(["delivery_zone", "window_start"], ["orders", "completed_orders"])

    def merge(stored, batch):
        agg = batch.groupBy("delivery_zone", "window_start").agg(
            F.count(F.when(F.col("kind") == "all", F.lit(1))).alias("orders"),
            F.count(F.when(F.col("kind") == "completed", F.lit(1))).alias("completed_orders"))
        return add(stored, agg)
    out = run_available(firsts, run.store, "zone_hour_counts", merge, run.checkpoint)
    return out.select("delivery_zone", "window_start", F.col("orders").cast("bigint"),
                      F.col("completed_orders").cast("bigint"))


def campaign_funnel_stream(spark: SparkSession, landing_dir: str,
                           run: StreamRun | None = None) -> DataFrame:
    """Running daily funnel and spend per campaign from deduplicated ad interactions."""
    run = run or StreamRun(spark, "campaign-funnel")
    s = read_stream(spark, landing_dir, "campaign_interactions").dropDuplicates(["interaction_id"])
    add = _additive(["campaign_id", "day"], ["impressions", "clicks", "conversions", "untyped",
                                             "spend"])

    def merge(stored, batch):
        et = norm("event_type")
        agg = batch.groupBy("campaign_id", F.to_date("interaction_datetime").alias("day")).agg(
            F.count(F.when(et == "impression", F.lit(1))).alias("impressions"),
            F.count(F.when(et == "click", F.lit(1))).alias("clicks"),
            F.count(F.when(et == "conversion", F.lit(1))).alias("conversions"),
            F.count(F.when(et.isNull() | ~et.isin("impression", "click", "conversion"), F.lit(1)))
            .alias("untyped"),
            F.coalesce(F.sum("ad_cost"), F.lit(0.0)).alias("spend"))
        return add(stored, agg)
    out = run_available(s, run.store, "campaign_funnel", merge, run.checkpoint)
    return out.select("campaign_id", "day", *[F.col(c).cast("bigint") for c in
                                              ("impressions", "clicks", "conversions", "untyped")],
                      F.col("spend").cast("double"))


LATE = 3 * 24 * 3600 * 1_000_000  # microseconds
VERY_LATE = 14 * 24 * 3600 * 1_000_000


def late_arrival_stream_monitor(spark: SparkSession, landing_dir: str,
                                run: StreamRun | None = None) -> DataFrame:
    """Rows landed, late and very late rows, and worst lag per arrival day."""
    run = run or StreamRun(spark, "late-arrivals")
    s = read_stream(spark, landing_dir, "order_transactions").dropDuplicates(
        ["order_id", "ingested_at"])
    add = _additive(["arrival_day"], ["rows", "late_rows", "very_late_rows"], ["max_lag_seconds"])

    def merge(stored, batch):
        lag = F.timestamp_diff("MICROSECOND", F.col("order_datetime"), F.col("ingested_at"))
        agg = batch.groupBy(F.to_date("ingested_at").alias("arrival_day")).agg(
            F.count("*").alias("rows"),
            F.count(F.when(lag > LATE, F.lit(1))).alias("late_rows"),
            F.count(F.when(lag > VERY_LATE, F.lit(1))).alias("very_late_rows"),
            F.max(whole_seconds("order_datetime", "ingested_at")).alias("max_lag_seconds"))
        return add(stored, agg)
    out = run_available(s, run.store, "late_arrivals", merge, run.checkpoint)
    return out.select("arrival_day", *[F.col(c).cast("bigint") for c in
                                       ("rows", "late_rows", "very_late_rows", "max_lag_seconds")])
