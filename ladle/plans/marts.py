"""Data marts: wide or pre-aggregated relations behind the team reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladle.functions.expressions import (
    MONEY_TOTAL, calendar_days, count_when, hour_slot, hours_crossed, mean_d2,
    hour_bucket, minutes_crossed, month_start, pct,
)
from ladle.operators.keys import number_keys

ORDER_STATUSES = ["created", "accepted", "picked_up", "completed", "failed", "canceled"]

MART_ORDER_CAMPAIGN_COLUMNS = [
    "order_id", "order_datetime", "order_status", "delivery_zone", "total_amount",
    "payment_method", "is_late_delivery", "customer_id", "customer_order_sequence",
    "customer_order_sequence_after_validate", "signup_date", "referral_source", "birth_year",
    "gender", "restaurant_category", "average_rating", "interaction_id", "campaign_id",
    "interaction_datetime", "event_type", "platform", "device_type", "ad_cost",
    "is_new_customer", "customer_pre_signup_order"]


def mart_order_campaign(fact_orders: DataFrame, dim_c: DataFrame, fact_interactions: DataFrame,
                        dim_r: DataFrame, sequences: bool = True, heavy: DataFrame | None = None) -> DataFrame:
    """Orders attributed to campaign interactions, with each customer's order sequence.

    One row per order, customer version, interaction and restaurant row. The
    validated sequence is numbered over fact rows that are not pre-signup before
    the joins; the plain sequence after them. ``heavy`` lists customers with too many orders for one task.
    """
    flag = F.col("customer_pre_signup_order")
    orders = fact_orders.select(
        "order_id", "order_datetime", "order_status", "delivery_zone", "total_amount",
        "payment_method", "is_late_delivery", "customer_id", "customer_sk", "restaurant_id",
        "customer_effective_start", "driver_effective_start", "customer_pre_signup_order")
    seq_name = "customer_order_sequence_after_validate"
    if not sequences:
        return _attribute(orders.drop("customer_effective_start", "driver_effective_start",
                                      "customer_pre_signup_order"), dim_c, fact_interactions, dim_r) \
            .select(*[c for c in MART_ORDER_CAMPAIGN_COLUMNS if "sequence" not in c])
    validated = number_keys(
        orders.where(~flag), "customer_id",
        ["order_datetime", "order_id", "customer_effective_start", "driver_effective_start"],
        seq_name, heavy, bucket=hour_bucket("order_datetime"))
    orders = validated.unionByName(orders.where(flag).withColumn(seq_name, F.lit(None).cast("bigint"))) \
                      .drop("customer_effective_start", "driver_effective_start",
                            "customer_pre_signup_order")
    j = _attribute(orders, dim_c, fact_interactions, dim_r)
    tie_cols = [c for c in MART_ORDER_CAMPAIGN_COLUMNS
                if c not in ("order_datetime", "customer_order_sequence")]
    # ascending order puts NULLs first, as the numbering rule asks
    j = number_keys(j, "customer_id", ["order_datetime", *tie_cols], "customer_order_sequence", heavy,
                    bucket=hour_bucket("order_datetime"))
    return j.select(*MART_ORDER_CAMPAIGN_COLUMNS)


def _attribute(orders: DataFrame, dim_c: DataFrame, fact_interactions: DataFrame,
               dim_r: DataFrame) -> DataFrame:
    """Orders with a customer version, joined to their interactions and restaurant rows."""
    cust = dim_c.select("customer_sk", "signup_date", "referral_source", "birth_year", "gender")
    inter = fact_interactions.select(
        "order_id", "interaction_id", "campaign_id", "interaction_datetime", "event_type",
        "platform", "device_type", "ad_cost", "is_new_customer",
        F.col("customer_pre_signup_order").alias("_i_flag")).where(F.col("order_id").isNotNull())
    rest = dim_r.select("restaurant_id", F.col("category").alias("restaurant_category"),
                        "average_rating")
    return (orders.join(cust, "customer_sk", "inner")
               .join(inter, "order_id", "left")
               .join(rest, "restaurant_id", "left")
               .withColumnRenamed("_i_flag", "customer_pre_signup_order"))


def mart_campaign_monthly(moc: DataFrame) -> DataFrame:
    """Monthly funnel, spend and revenue per campaign and platform from attributed orders."""
    et = F.col("event_type")
    let = F.lower(et)
    return (moc.where(F.col("campaign_id").isNotNull())
               .withColumn("report_month", month_start("interaction_datetime"))
               .groupBy("report_month", "campaign_id", "platform")
               .agg(F.count(et).alias("impressions"),
                    count_when(let.isin("click", "conversion")).alias("clicks"),
                    count_when(let == "conversion").alias("conversions"),
                    F.count_distinct(F.when(et.isin("click", "conversion"), F.col("customer_id")))
                     .alias("unique_clickers"),
                    F.count_distinct(F.when(et == "conversion", F.col("customer_id")))
                     .alias("purchasers"),
                    F.sum("ad_cost").cast(MONEY_TOTAL).alias("ads_spend"),
                    F.sum(F.when(et == "conversion", F.col("total_amount")).otherwise(F.lit(0)))
                     .cast(MONEY_TOTAL).alias("attributed_revenue"),
                    F.sum("total_amount").cast(MONEY_TOTAL).alias("total_revenue")))


def mart_retargeting_gap(moc: DataFrame, dim_camp: DataFrame) -> DataFrame:
    """Nearest orders before and after each customer's first retargeted order, per objective.

    One equi-join of the (objective, customer) anchors to the customer's distinct
    order times, then conditional max / min: linear in the customer's rows
    instead of pairing every earlier with every later order.
    """
    retarget = dim_camp.where(F.col("campaign_type") == "retargeting") \
                       .select("campaign_id", F.col("objective").alias("campaign_objective"))
    anchors = (moc.join(retarget, "campaign_id", "inner")
                  .groupBy("campaign_objective", "customer_id")
                  .agg(F.min("order_datetime").alias("first_conversion")))
    times = moc.select("customer_id", "order_datetime").where(
        F.col("order_datetime").isNotNull()).distinct()
    fc = F.col("first_conversion")
    t = F.col("order_datetime")
    # Inner join first (either side may be split when one customer is hot), then
    # attach the nearest times back to every anchor.
    nearest = (times.join(anchors, "customer_id", "inner")
                    .groupBy("campaign_objective", "customer_id")
                    .agg(F.max(F.when(t < fc, t)).alias("last_order_datetime_before_conversion"),
                         F.min(F.when(t > fc, t)).alias("first_order_datetime_after_conversion")))
    n = nearest.withColumnRenamed("campaign_objective", "_obj").withColumnRenamed("customer_id", "_cust")
    g = anchors.join(n, F.col("campaign_objective").eqNullSafe(F.col("_obj"))
                     & (F.col("customer_id") == F.col("_cust")), "left").drop("_obj", "_cust")
    before, after = F.col("last_order_datetime_before_conversion"), \
        F.col("first_order_datetime_after_conversion")
    return g.select("campaign_objective", "customer_id", "first_conversion",
                    before.alias("last_order_datetime_before_conversion"),
                    after.alias("first_order_datetime_after_conversion"),
                    before.isNotNull().alias("is_order_before_retargeting"),
                    after.isNotNull().alias("is_order_after_retargeting"),
                    calendar_days(before, fc).alias("time_gap_original_and_returning_orders"),
                    calendar_days(fc, after).alias("time_gap_returning_and_repeat_orders"))


def status_pivot(fact_status: DataFrame, statuses=ORDER_STATUSES, exact: bool = True) -> DataFrame:
    """Latest time of each status per order (a conditional-max pivot, one pass)."""
    s = F.col("status") if exact else F.lower(F.trim(F.col("status")))
    return fact_status.groupBy("order_id").agg(
        *[F.max(F.when(s == name, F.col("status_datetime"))).alias(f"{name}_ts")
          for name in statuses])


MART_ORDER_DRIVER_COLUMNS = [
    "order_id", "customer_id", "restaurant_id", "driver_id", "order_datetime", "pickup_datetime",
    "delivery_datetime", "order_status", "delivery_zone", "total_amount", "payment_method",
    "is_late_delivery", "delivery_distance_km", "customer_pre_signup_order",
    "driver_pre_signup_order", "created_ts", "accepted_ts", "picked_up_ts", "completed_ts",
    "failed_ts", "canceled_ts", "csat_score", "vehicle_type", "region", "responsiveness_minute",
    "transport_minute", "delivery_minute"]


def _minutes(a: str, b: str) -> Column:
    return minutes_crossed(a, b).cast("decimal(10,2)")


def mart_order_driver(fact_orders: DataFrame, fact_status: DataFrame, fact_tickets: DataFrame,
                      dim_d: DataFrame) -> DataFrame:
    """Per order: status milestones, stage durations, ticket satisfaction and driver attributes."""
    pivot = status_pivot(fact_status)
    tickets = fact_tickets.select("order_id", "csat_score").where(F.col("order_id").isNotNull())
    drivers = dim_d.select("driver_sk", "vehicle_type", "region")
    j = (fact_orders.join(pivot, "order_id", "left")
                    .join(tickets, "order_id", "left")
                    .join(drivers, "driver_sk", "left"))
    j = j.withColumn("responsiveness_minute", _minutes("created_ts", "accepted_ts")) \
         .withColumn("transport_minute", _minutes("picked_up_ts", "completed_ts")) \
         .withColumn("delivery_minute", _minutes("created_ts", "completed_ts"))
    return j.select(*MART_ORDER_DRIVER_COLUMNS)


def _lstatus(name: str) -> Column:
    return F.lower(F.col("order_status")) == name


def mart_zone_hour(mod: DataFrame, sort: bool = True) -> DataFrame:
    """Supply and demand per delivery zone, day and hour slot."""
    g = (mod.withColumn("order_date", F.to_date("order_datetime"))
            .withColumn("hour_slot", hour_slot("order_datetime"))
            .groupBy("delivery_zone", "order_date", "hour_slot")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 count_when(_lstatus("completed")).alias("complete_order_count"),
                 mean_d2("delivery_minute").alias("avg_delivery_minute"),
                 count_when(_lstatus("canceled")).alias("canceled_order_count"),
                 F.count_distinct("driver_id").alias("driver_count"),
                 F.count_distinct(F.when(_lstatus("canceled"), F.col("driver_id")))
                  .alias("canceled_driver_count"),
                 count_when(F.col("is_late_delivery")).alias("late_order_count")))
    if sort:
        g = g.orderBy(F.asc_nulls_last("delivery_zone"), F.asc_nulls_last("order_date"),
                      F.asc_nulls_last("hour_slot"))
    return g


def mart_incentive_detail(mod: DataFrame, fact_incentive: DataFrame) -> DataFrame:
    """Per incentive program: order performance on incentive days, and payouts."""
    inc = fact_incentive.select("driver_id", "applied_date", "incentive_program")
    matched = (mod.select("driver_id", "order_id", "order_status", "is_late_delivery",
                          "total_amount", "delivery_minute",
                          F.to_date("order_datetime").alias("applied_date"))
                  .join(inc, ["driver_id", "applied_date"], "inner"))
    n_orders = F.count_distinct("order_id")
    perf = matched.groupBy("incentive_program").agg(
        mean_d2("total_amount").alias("avg_total_amount_incentive_period"),
        mean_d2("delivery_minute").alias("avg_delivery_minute_incentive_period"),
        pct(count_when(_lstatus("completed")), n_orders).alias("percent_complete_rate_incentive_period"),
        pct(count_when(_lstatus("canceled")), n_orders).alias("percent_canceled_rate_incentive_period"),
        pct(count_when(F.col("is_late_delivery")), n_orders)
        .alias("percent_late_order_count_incentive_period"))
    pay = fact_incentive.groupBy("incentive_program").agg(
        F.count_distinct("driver_id").alias("driver_count_incentive_period"),
        mean_d2("actual_deliveries").alias("avg_actual_deliveries_per_driver_incentive_period"),
        F.sum("actual_deliveries").cast("bigint").alias("complete_order_count_incentive_period"),
        mean_d2("bonus_amount").alias("avg_bonus_amount"),
        F.sum("bonus_amount").cast(MONEY_TOTAL).alias("bonus_amount"))
    return perf.join(pay, "incentive_program", "inner")


def mart_ticket_detail(fact_tickets: DataFrame) -> DataFrame:
    """Per ticket: open time and day, resolution hours, satisfaction, refund and flags."""
    return fact_tickets.select(
        F.col("opened_datetime").alias("issue_datetime"),
        F.to_date("opened_datetime").alias("issue_date"),
        "ticket_id", "customer_id", "driver_id", "restaurant_id", "issue_type", "issue_sub_type",
        hours_crossed("opened_datetime", "resolved_datetime").alias("resolution_time_hour"),
        "csat_score", "compensation_amount",
        F.coalesce(F.lower(F.col("status")) != "resolved", F.lit(False)).alias("is_unresolved"),
        F.coalesce(F.col("compensation_amount") > 0, F.lit(False)).alias("is_escalated_tickets"))


def mart_restaurant_repeat(fact_orders: DataFrame) -> DataFrame:
    """Share of each restaurant's customers who ordered there more than once.

    Aggregates once by (restaurant, customer), then by restaurant; partial
    aggregation keeps a hot restaurant from landing whole in one task.
    """
    per_customer = fact_orders.groupBy("restaurant_id", "customer_id").agg(F.count("*").alias("n"))
    repeaters = count_when(F.col("customer_id").isNotNull() & (F.col("n") > 1))
    g = per_customer.groupBy("restaurant_id").agg(
        F.count("customer_id").alias("unique_customer"),
        F.nullif(repeaters, F.lit(0)).alias("unique_customer_repeat_order"))
    return g.withColumn("repeat_order_rate",
                        pct("unique_customer_repeat_order", "unique_customer"))

