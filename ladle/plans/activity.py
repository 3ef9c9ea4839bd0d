"""Order, ticket, session and customer activity jobs over the landed event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.functions.expressions import hour_bucket, norm, round_to, whole_seconds
from ladle.operators.keys import heavy_keys, number_keys, one_per_key
from ladle.plans.marts import ORDER_STATUSES


def _latest_by_time(value: str, ts: str, tie: str):
    """Value of the row with the greatest non-NULL ``ts`` (ties to the greater ``tie``)."""
    order = F.when(F.col(ts).isNotNull(), F.struct(F.col(ts), F.col(tie)))
    return F.max_by(F.col(value), order)


def order_milestones(status_logs: DataFrame) -> DataFrame:
    """Each order's status events pivoted into milestone times, counts and latest status."""
    ev = one_per_key(status_logs, ["log_id"])
    s = norm("status")
    return ev.groupBy("order_id").agg(
        *[F.max(F.when(s == name, F.col("status_datetime"))).alias(f"{name}_ts")
          for name in ORDER_STATUSES],
        F.count("*").alias("event_count"),
        F.count(F.when(s == "accepted", F.lit(1))).alias("accepted_count"),
        _latest_by_time("status", "status_datetime", "log_id").alias("latest_status"))


def customer_order_sequence(orders: DataFrame) -> DataFrame:
    """Each customer's orders numbered in time with the day gap since the previous one."""
    o = orders.where(F.col("customer_id").isNotNull() & F.col("order_datetime").isNotNull()) \
              .select("order_id", "customer_id", "order_datetime")
    seq = number_keys(o, "customer_id", ["order_datetime", "order_id"], "order_seq", heavy_keys(o, "customer_id"),
                      prev={"order_datetime": "_prev"}, bucket=hour_bucket("order_datetime"))
    return seq.select("order_id", "customer_id", "order_datetime", "order_seq",
                      (F.col("order_seq") == 1).alias("is_first_order"),
                      F.datediff(F.to_date("order_datetime"), F.to_date("_prev"))
                      .alias("days_since_previous"))


def customer_first_last_activity(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per customer: first and last order and app session, with counts."""
    o = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_datetime").alias("first_order_at"), F.max("order_datetime").alias("last_order_at"),
        F.count("*").alias("order_count"))
    s = (one_per_key(sessions, ["session_id"]).where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(F.min("session_start").alias("first_session_at"),
                      F.max("session_start").alias("last_session_at"),
                      F.count("*").alias("session_count")))
    j = o.join(s, "customer_id", "full")
    return j.select("customer_id", "first_order_at", "last_order_at",
                    F.coalesce("order_count", F.lit(0)).alias("order_count"),
                    "first_session_at", "last_session_at",
                    F.coalesce("session_count", F.lit(0)).alias("session_count"))


def ticket_status_durations(ticket_logs: DataFrame) -> DataFrame:
    """Per ticket: opened, first and last resolved, reopen count and minutes to resolution."""
    ev = one_per_key(ticket_logs, ["log_id"])
    s = norm("status")
    ts = F.col("status_datetime")
    timed = ts.isNotNull()
    g = ev.groupBy("ticket_id").agg(
        F.min(F.when(s == "open", ts)).alias("opened_at"),
        F.min(F.when(s == "resolved", ts)).alias("first_resolved_at"),
        F.max(F.when(s == "resolved", ts)).alias("last_resolved_at"),
        F.count(F.when(timed & (s == "reopened"), F.lit(1))).alias("reopen_count"),
        F.count("*").alias("event_count"))
    minutes = F.floor(F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col("first_resolved_at"))
                      / F.lit(60_000_000)).cast("bigint")
    return g.withColumn("minutes_to_first_resolution", minutes)


def session_engagement_daily(sessions: DataFrame) -> DataFrame:
    """Daily app engagement per customer: sessions, seconds spent, bad sessions, devices."""
    s = one_per_key(sessions, ["session_id"]).where(F.col("customer_id").isNotNull())
    good = F.col("session_end") >= F.col("session_start")
    return (s.groupBy("customer_id", F.to_date("session_start").alias("session_date"))
             .agg(F.count("*").alias("sessions"),
                  F.coalesce(F.sum(F.when(good, whole_seconds("session_start", "session_end"))),
                             F.lit(0)).cast("bigint").alias("total_seconds"),
                  F.count(F.when(~F.coalesce(good, F.lit(False)), F.lit(1))).alias("bad_sessions"),
                  F.count_distinct("device_type").alias("devices")))


def driver_utilization_daily(orders: DataFrame) -> DataFrame:
    """Per driver and order day: assigned and completed orders and time spent delivering.

    Trips are completed orders with pickup and delivery in order. ``busy_minutes`` is the time on at
    least one trip, so overlapping trips count once; ``span_minutes`` runs from the day's first
    pickup to its last delivery; ``utilization`` is their ratio (NULL without a span).
    """
    o = orders.where(F.col("driver_id").isNotNull() & F.col("order_datetime").isNotNull()).withColumn(
        "order_date", F.to_date("order_datetime"))
    done = norm("order_status") == "completed"
    trip = done & (F.col("delivery_datetime") >= F.col("pickup_datetime"))
    o = o.withColumn("_from", F.when(trip, F.col("pickup_datetime"))).withColumn(
        "_to", F.when(trip, F.col("delivery_datetime")))
    earlier = Window.partitionBy("driver_id", "order_date").orderBy("_from", "_to", "order_id").rowsBetween(
        Window.unboundedPreceding, -1)
    begin = F.greatest("_from", F.max("_to").over(earlier))
    o = o.withColumn("_busy", F.greatest(F.timestamp_diff("MICROSECOND", begin, F.col("_to")), F.lit(0)))
    g = o.groupBy("driver_id", "order_date").agg(
        F.count_distinct("order_id").alias("assigned_orders"),
        F.count_distinct(F.when(done, F.col("order_id"))).alias("completed_orders"),
        (F.coalesce(F.sum("_busy"), F.lit(0)) / 60_000_000.0).alias("busy_minutes"),
        F.min("_from").alias("first_pickup"), F.max("_to").alias("last_delivery"))
    span = F.timestamp_diff("MICROSECOND", F.col("first_pickup"), F.col("last_delivery")) / 60_000_000.0
    return g.select("driver_id", "order_date", "assigned_orders", "completed_orders",
                    round_to("busy_minutes", 2).alias("busy_minutes"),
                    round_to(span, 2).alias("span_minutes"),
                    round_to(F.col("busy_minutes") / F.nullif(span, F.lit(0.0)), 4)
                    .alias("utilization"))


def restaurant_pickup_wait(orders: DataFrame, status_logs: DataFrame,
                           restaurants: DataFrame) -> DataFrame:
    """Per restaurant and hour slot: minutes from acceptance to pickup against stated prep time.

    Acceptance is the order's latest accepted status event; orders without one
    or without a pickup time are left out. ``late_pickups`` counts waits longer
    than the restaurant's stated ``prep_time_min``. Pickups before the acceptance are no waits; they are
    counted in ``reversed_times`` only.
    """
    accepted = (one_per_key(status_logs, ["log_id"])
                .where(norm("status") == "accepted")
                .groupBy("order_id").agg(F.max("status_datetime").alias("accepted_at")))
    prep = restaurants.groupBy("restaurant_id").agg(F.max("prep_time_min").alias("prep_time_min"))
    wait = F.timestamp_diff("MICROSECOND", F.col("accepted_at"), F.col("pickup_datetime"))
    o = (orders.where(F.col("pickup_datetime").isNotNull())
               .join(accepted, "order_id", "inner")
               .join(prep, "restaurant_id", "left")
               .withColumn("_wait", wait))
    slot = F.concat(F.lpad(F.hour("order_datetime").cast("string"), 2, "0"), F.lit(":00"))
    return (o.groupBy("restaurant_id", slot.alias("hour_slot"))
             .agg(F.count(F.when(F.col("_wait") >= 0, F.lit(1))).alias("orders"),
                  round_to(F.sum(F.when(F.col("_wait") >= 0, F.col("_wait"))) / 60_000_000.0
                           / F.nullif(F.count(F.when(F.col("_wait") >= 0, F.lit(1))), F.lit(0)), 2).alias("avg_wait_minutes"),
                  F.max("prep_time_min").alias("prep_time_min"),
                  F.count(F.when(F.col("_wait") > F.col("prep_time_min").cast("bigint") * 60_000_000, F.lit(1)))
                  .alias("late_pickups"),
                  F.count(F.when(F.col("_wait") < 0, F.lit(1))).alias("reversed_times")))
