"""Approximate aggregates for large scale: mergeable distinct-count sketches and quantiles.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which stay exact
for small groups (they store exact hash coupons until the sketch fills) and have
a bounded relative error beyond that. Sketches are mergeable, so a day-level
table of sketches can be rolled up to any coarser grain without rescanning rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.functions.expressions import hour_slot, month_start, norm

# log2 of the sketch size: 2^14 buckets gives about 0.8% relative standard error.
SKETCH_LG_K = 14
# Relative rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct(col) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))


def approx_distinct_drivers_zone_hour(mod: DataFrame) -> DataFrame:
    """Approximate distinct drivers and orders per zone, day and hour slot."""
    return (mod.withColumn("order_date", F.to_date("order_datetime"))
               .withColumn("hour_slot", hour_slot("order_datetime"))
               .groupBy("delivery_zone", "order_date", "hour_slot")
               .agg(approx_distinct(F.col("driver_id")).alias("approx_driver_count"),
                    approx_distinct(F.col("order_id")).alias("approx_order_count")))


def approx_delivery_time_quantiles(orders: DataFrame) -> DataFrame:
    """Median and 90th percentile delivery minutes per zone from a rank-bounded sketch."""
    done = orders.where((norm("order_status") == "completed") & F.col("order_datetime").isNotNull()
                        & F.col("delivery_datetime").isNotNull())
    minutes = F.timestamp_diff("MICROSECOND", F.col("order_datetime"),
                               F.col("delivery_datetime")) / F.lit(60_000_000.0)
    q = F.percentile_approx(minutes, [0.5, 0.9], QUANTILE_ACCURACY)
    return (done.groupBy("delivery_zone").agg(F.count("*").alias("orders"), q.alias("q"))
                .select("delivery_zone", "orders", F.col("q")[0].alias("p50_minutes"),
                        F.col("q")[1].alias("p90_minutes")))


def approx_campaign_reach(interactions: DataFrame) -> DataFrame:
    """Approximate monthly reach and clickers per campaign over all interactions."""
    clicker = norm("event_type").isin("click", "conversion")
    return (interactions.where(F.col("customer_id").isNotNull())
                        .groupBy("campaign_id", month_start("interaction_datetime").alias("month"))
                        .agg(F.count_distinct("interaction_id").alias("interactions"),
                             approx_distinct(F.col("customer_id")).alias("approx_reach"),
                             F.coalesce(approx_distinct(F.when(clicker, F.col("customer_id"))),
                                        F.lit(0)).alias("approx_clickers")))
