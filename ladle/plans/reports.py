"""Team reports for marketing, fleet and customer service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.functions.expressions import (
    MONEY_TOTAL, OPEN_END, calendar_days, count_when, d2, mean_d2, ntz, pct, ratio_d2,
)


def _lstatus(name: str):
    return F.lower(F.col("order_status")) == name


def report_campaign_effectiveness(monthly: DataFrame, dim_camp: DataFrame) -> DataFrame:
    """Return on ad spend, unit costs and funnel rates per campaign, month and platform."""
    camp = dim_camp.select("campaign_id", "campaign_name", "campaign_type", "channel", "objective",
                           F.col("budget").alias("total_budget"))
    j = monthly.join(camp, "campaign_id", "inner")
    return j.select(
        "report_month", "campaign_id", "campaign_name", "campaign_type", "platform", "channel",
        "objective", "total_budget", "ads_spend", "attributed_revenue",
        ratio_d2("attributed_revenue", "ads_spend").alias("return_on_ads_spend"),
        ratio_d2("ads_spend", "purchasers").alias("cost_per_acquisition"),
        "impressions", "clicks", "conversions",
        pct("clicks", "impressions").alias("click_through_rate"),
        ratio_d2("ads_spend", "clicks").alias("cost_per_click"),
        pct("conversions", "clicks").alias("conversion_rate"),
        "unique_clickers", "purchasers")


def report_customer_acquisition(moc: DataFrame, fact_sessions: DataFrame,
                                dim_camp: DataFrame) -> DataFrame:
    """New customers, order value, activity span and acquisition cost per campaign and platform.

    Attributed orders are read once and summed up per customer, campaign and platform. Everything else follows from those
    sums: a customer's first and last order over all campaigns, and on how many rows of a campaign the customer stands.
    An order has one customer, so its distinct count adds up.
    """
    sums = moc.groupBy("customer_id", "campaign_id", "platform").agg(
        F.count("*").alias("n"), F.min("order_datetime").alias("first"), F.max("order_datetime").alias("last"),
        count_when(F.col("customer_order_sequence") == 1).alias("new"),
        count_when(F.col("customer_order_sequence_after_validate") == 1).alias("new_valid"),
        F.sum("total_amount").alias("amount"), F.count("total_amount").alias("priced"),
        F.count_distinct("order_id").alias("orders"), F.sum("ad_cost").alias("cost"))
    customer, campaign = Window.partitionBy("customer_id"), Window.partitionBy("customer_id", "campaign_id")
    known = F.col("customer_id").isNotNull()
    again = known & (F.sum("n").over(campaign) > 1) & (F.row_number().over(campaign.orderBy("platform")) == 1)
    sums = sums.withColumns({
        "first_order": F.when(known, F.to_date(F.min("first").over(customer))),
        "last_order": F.when(known, F.to_date(F.max("last").over(customer))),
        "repeats": again}).where(F.col("campaign_id").isNotNull())
    sessions = fact_sessions.groupBy("customer_id").agg(
        F.to_date(F.min("session_start")).alias("first_session"), F.to_date(F.max("session_start")).alias("last_session"))
    rows = (sums.join(sessions, "customer_id", "left")
                .join(dim_camp.select("campaign_id", "channel"), "campaign_id", "left")
                .withColumn("active", calendar_days("first_order", F.greatest("last_order", "last_session")))
                .withColumn("lead", calendar_days(F.least("first_order", "first_session"), "first_order")))

    def mean_over_rows(days: str):
        return ratio_d2(F.sum(F.col(days) * F.col("n")), F.sum(F.when(F.col(days).isNotNull(), F.col("n"))))

    g = rows.groupBy("campaign_id", "channel", "platform").agg(
        F.sum("new").alias("new_customer_count"),
        F.sum("new_valid").alias("first_orders_from_validate_customers_count"),
        ratio_d2(F.sum("amount"), F.sum("priced")).alias("avg_order_value"),
        F.sum("orders").alias("transaction_count"),
        mean_over_rows("active").alias("avg_days_active_after_first_purchase"),
        mean_over_rows("lead").alias("avg_days_from_first_interaction_to_purchase"),
        F.sum("cost").cast(MONEY_TOTAL).alias("ad_cost"),
        count_when(F.col("repeats")).alias("repeaters"))
    repeaters = F.sum("repeaters").over(Window.partitionBy("campaign_id"))
    return g.select("campaign_id", "channel", "platform", "new_customer_count",
                    "first_orders_from_validate_customers_count", "avg_order_value",
                    "transaction_count", "avg_days_active_after_first_purchase",
                    "avg_days_from_first_interaction_to_purchase", "ad_cost",
                    F.nullif(repeaters, F.lit(0)).alias("repeat_customer_count"),
                    ratio_d2("ad_cost", "new_customer_count").alias("cost_of_customer_acquisition"))


def report_retargeting_performance(moc: DataFrame, gap: DataFrame, dim_camp: DataFrame,
                                   dim_c: DataFrame) -> DataFrame:
    """Retargeting return and retention by campaign objective and customer segment."""
    segments = dim_c.select("customer_id", "customer_segment")
    retarget = dim_camp.where(F.col("campaign_type") == "retargeting") \
                       .select("campaign_id", F.col("objective").alias("campaign_objective"))
    conv = F.lower(F.col("event_type")) == "conversion"
    a = (moc.join(retarget, "campaign_id", "inner")
            .join(segments, "customer_id", "left")
            .groupBy("campaign_objective", "customer_segment")
            .agg(F.count_distinct("customer_id").alias("unique_targeted_count"),
                 F.count_distinct(F.when(conv, F.col("customer_id"))).alias("unique_returned_count"),
                 F.sum(F.when(conv, F.col("total_amount"))).cast(MONEY_TOTAL)
                  .alias("total_spend_by_retargeted_customers")))
    b = (gap.join(segments, "customer_id", "left")
            .groupBy("campaign_objective", "customer_segment")
            .agg(mean_d2("time_gap_original_and_returning_orders")
                 .alias("avg_day_gap_original_and_returning_orders"),
                 mean_d2("time_gap_returning_and_repeat_orders")
                 .alias("avg_day_gap_returning_and_repeat_orders"),
                 count_when(F.col("is_order_after_retargeting")).alias("retention_count")))
    return (a.join(b, ["campaign_objective", "customer_segment"], "left")
             .withColumn("percent_retention_rate", pct("retention_count", "unique_targeted_count"))
             .select("campaign_objective", "customer_segment", "unique_targeted_count",
                     "unique_returned_count", "total_spend_by_retargeted_customers",
                     "avg_day_gap_original_and_returning_orders",
                     "avg_day_gap_returning_and_repeat_orders", "retention_count",
                     "percent_retention_rate"))


def report_driver_performance(mod: DataFrame) -> DataFrame:
    """Assignments, completion, speed, lateness and rating per driver, vehicle and zone."""
    g = mod.groupBy("driver_id", "vehicle_type", "delivery_zone").agg(
        F.count("order_status").alias("no_of_assign"),
        count_when(_lstatus("completed")).alias("no_of_complete"),
        mean_d2("responsiveness_minute").alias("responsiveness_minute"),
        mean_d2("transport_minute").alias("transport_minute"),
        count_when(F.col("is_late_delivery")).alias("late_delivery_count"),
        mean_d2("csat_score").alias("rating"),
        F.count("csat_score").alias("customer_issue_count"))
    return g.select("driver_id", "vehicle_type", "delivery_zone", "no_of_assign", "no_of_complete",
                    pct("no_of_complete", "no_of_assign").alias("complete_rate"),
                    "responsiveness_minute", "transport_minute", "late_delivery_count",
                    pct("late_delivery_count", "no_of_assign").alias("late_delivery_rate"),
                    "rating", "customer_issue_count")


def report_zone_heatmap(zone_hour: DataFrame) -> DataFrame:
    """Zone by hour-of-day profile across all days, from the zone-hour mart."""
    weighted = F.sum(F.col("avg_delivery_minute") * F.col("complete_order_count"))
    g = zone_hour.groupBy("delivery_zone", "hour_slot").agg(
        F.sum("order_count").alias("O"),
        F.sum("complete_order_count").alias("C"),
        weighted.alias("_w"),
        F.sum("canceled_order_count").alias("total_reject_order_count"),
        F.sum("driver_count").alias("sum_unique_driver_per_hour_per_day"),
        F.sum("canceled_driver_count").alias("sum_unique_canceled_driver_per_hour_per_day"),
        mean_d2("order_count").alias("avg_order_per_hour_per_day"),
        mean_d2("complete_order_count").alias("avg_complete_order_per_hour_per_day"),
        mean_d2("canceled_order_count").alias("avg_reject_order_per_hour_per_day"),
        mean_d2("driver_count").alias("avg_driver_per_hour_per_day"),
        mean_d2("canceled_driver_count").alias("avg_canceled_driver_per_hour_per_day"),
        F.sum("late_order_count").alias("_late"))
    return g.select(
        "delivery_zone", "hour_slot",
        F.col("O").cast("bigint").alias("total_order_count"),
        F.col("C").cast("bigint").alias("total_complete_order_count"),
        pct("C", "O").alias("percent_complete_rate"),
        ratio_d2("_w", "C").alias("avg_delivery_minute"),
        F.col("total_reject_order_count").cast("bigint").alias("total_reject_order_count"),
        pct("total_reject_order_count", "O").alias("percent_reject_rate"),
        F.col("sum_unique_driver_per_hour_per_day").cast("bigint")
        .alias("sum_unique_driver_per_hour_per_day"),
        F.col("sum_unique_canceled_driver_per_hour_per_day").cast("bigint")
        .alias("sum_unique_canceled_driver_per_hour_per_day"),
        "avg_order_per_hour_per_day", "avg_complete_order_per_hour_per_day",
        "avg_reject_order_per_hour_per_day", "avg_driver_per_hour_per_day",
        "avg_canceled_driver_per_hour_per_day",
        pct("_late", "O").alias("percent_late_delivery_rate"))


def report_incentive_impact(incentive: DataFrame, mod: DataFrame) -> DataFrame:
    """Each incentive program beside the same measures over all orders.

    Orders are summed up once per driver and day; the baselines over all orders and over driver days both come from those sums, as one
    row that a scalar subquery adds. An order has one driver and one time, so its distinct count adds up.
    """
    days = mod.groupBy("driver_id", F.to_date("order_datetime").alias("day")).agg(
        F.sum("total_amount").alias("amount"), F.count("total_amount").alias("priced"),
        F.sum("delivery_minute").alias("minutes"), F.count("delivery_minute").alias("timed"),
        count_when(_lstatus("completed")).alias("done"), count_when(_lstatus("canceled")).alias("canceled"),
        count_when(F.col("is_late_delivery")).alias("late"), F.count_distinct("order_id").alias("orders"))
    base = days.agg(
        ratio_d2(F.sum("amount"), F.sum("priced")).alias("avg_total_amount"),
        ratio_d2(F.sum("minutes"), F.sum("timed")).alias("avg_delivery_minute"),
        pct(F.sum("done"), F.sum("orders")).alias("percent_complete_rate"),
        pct(F.sum("canceled"), F.sum("orders")).alias("percent_canceled_rate"),
        pct(F.sum("late"), F.sum("orders")).alias("percent_late_order_count"),
        F.count_distinct("driver_id").alias("drivers"),
        mean_d2("done").alias("per_driver_day"))
    b = base.select(F.struct(*base.columns)).scalar()
    return incentive.select(
        "incentive_program", "avg_total_amount_incentive_period",
        b.getField("avg_total_amount").alias("avg_total_amount"),
        "bonus_amount", "avg_bonus_amount",
        pct(F.col("driver_count_incentive_period"), b.getField("drivers")).alias("participation_rate"),
        F.col("complete_order_count_incentive_period").alias("completed_deliveries_incentive_period"),
        "avg_delivery_minute_incentive_period",
        b.getField("avg_delivery_minute").alias("avg_delivery_minute"),
        "percent_complete_rate_incentive_period",
        b.getField("percent_complete_rate").alias("percent_complete_rate"),
        "percent_canceled_rate_incentive_period",
        b.getField("percent_canceled_rate").alias("percent_canceled_rate"),
        "percent_late_order_count_incentive_period",
        b.getField("percent_late_order_count").alias("percent_late_order_count"),
        "avg_actual_deliveries_per_driver_incentive_period",
        b.getField("per_driver_day").alias("avg_actual_deliveries_per_driver"))


def report_complaint_summary(tickets: DataFrame) -> DataFrame:
    """Daily complaint volume, resolution, unresolved, escalated and refunds per issue type."""
    g = tickets.groupBy("issue_date", "issue_type").agg(
        F.count_distinct("ticket_id").alias("issue_volume"),
        mean_d2("resolution_time_hour").alias("avg_resolution_time_hour"),
        count_when(F.col("is_unresolved")).alias("unresolved_volume"),
        count_when(F.col("is_escalated_tickets")).alias("escalated_tickets_volume"),
        F.sum("compensation_amount").cast(MONEY_TOTAL).alias("total_refund"),
        mean_d2("compensation_amount").alias("avg_refund_per_ticket"))
    return g.withColumn("percent_escalation_rate",
                        pct("escalated_tickets_volume", "issue_volume"))


# Driver-related complaint sub types reported as separate counts.
DRIVER_SUB_TYPES = ["not_delivered", "late", "cold", "wrong_item", "no_mask", "rude"]


def report_driver_complaints(tickets: DataFrame, fact_orders: DataFrame,
                             dim_d: DataFrame) -> DataFrame:
    """Non-payment complaints per driver by sub type, with rating and complaints per order."""
    sub = F.col("issue_sub_type")
    g = (tickets.where(F.col("issue_type") != "payment")
                .groupBy("driver_id")
                .agg(F.count("*").alias("total_complaints_volume"),
                     *[count_when(sub == s).alias(f"{s}_case") for s in DRIVER_SUB_TYPES],
                     mean_d2("resolution_time_hour").alias("avg_resolution_time_hour"),
                     mean_d2("csat_score").alias("customer_satisfaction_scores")))
    orders = fact_orders.where(F.col("driver_id").isNotNull()).groupBy("driver_id") \
                        .agg(F.count("*").alias("_orders"))
    versions = dim_d.select("driver_id", "driver_rating",
                            F.col("effective_start").alias("driver_effective_start"))
    j = g.join(versions, "driver_id", "left").join(orders, "driver_id", "left")
    return j.select("driver_id", "total_complaints_volume",
                    *[f"{s}_case" for s in DRIVER_SUB_TYPES],
                    "avg_resolution_time_hour", "customer_satisfaction_scores", "driver_rating",
                    "driver_effective_start",
                    ratio_d2("total_complaints_volume", "_orders").alias("complaints_ratio"))


def report_restaurant_complaints(tickets: DataFrame, fact_orders: DataFrame,
                                 repeat: DataFrame) -> DataFrame:
    """Food complaints per restaurant, refunds, complaints per order and reordering after them."""
    food = tickets.where(F.col("issue_type") == "food")
    sub = F.col("issue_sub_type")
    g = food.groupBy("restaurant_id").agg(
        F.count("*").alias("total_complaints_volume"),
        F.count_distinct("customer_id").alias("unique_customer_complaints_count"),
        count_when(sub == "wrong_item").alias("wrong_item_case"),
        count_when(sub == "cold").alias("cold_case"),
        mean_d2("resolution_time_hour").alias("avg_resolution_time_hour"),
        F.sum("compensation_amount").cast(MONEY_TOTAL).alias("total_refund"),
        mean_d2("compensation_amount").alias("avg_refund_per_ticket"))
    first_ticket = (food.where(F.col("restaurant_id").isNotNull() & F.col("customer_id").isNotNull())
                        .groupBy("restaurant_id", "customer_id")
                        .agg(F.min("issue_datetime").alias("_first_ticket")))
    last_order = (fact_orders.where(F.col("restaurant_id").isNotNull()
                                    & F.col("customer_id").isNotNull())
                             .groupBy("restaurant_id", "customer_id")
                             .agg(F.max("order_datetime").alias("_last_order")))
    returned = (first_ticket.join(last_order, ["restaurant_id", "customer_id"], "inner")
                            .where(F.col("_last_order") > F.col("_first_ticket"))
                            .groupBy("restaurant_id").agg(F.count("*").alias("_returned")))
    orders = fact_orders.where(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id") \
                        .agg(F.count("*").alias("_orders"))
    j = (g.join(orders, "restaurant_id", "left")
          .join(returned, "restaurant_id", "left")
          .join(repeat.select("restaurant_id", "repeat_order_rate"), "restaurant_id", "left"))
    return j.select("restaurant_id", "total_complaints_volume", "unique_customer_complaints_count",
                    "wrong_item_case", "cold_case", "avg_resolution_time_hour", "total_refund",
                    "avg_refund_per_ticket",
                    ratio_d2("total_complaints_volume", "_orders").alias("complaints_ratio"),
                    pct("_returned", "unique_customer_complaints_count")
                    .alias("customer_repeat_rate_after_issue"),
                    "repeat_order_rate")


def driver_rating_before_after_complaint(tickets: DataFrame, dim_d: DataFrame) -> DataFrame:
    """Each complained-about driver's rating just before the first complaint and now."""
    comp = (tickets.where(F.col("driver_id").isNotNull() & F.col("issue_datetime").isNotNull()
                          & (F.col("issue_type") != "payment"))
                   .groupBy("driver_id")
                   .agg(F.min("issue_datetime").alias("first_complaint_at"),
                        F.count("*").alias("complaint_count")))
    v = dim_d.select("driver_id", "driver_rating", "effective_start", "effective_end")
    fc = F.col("first_complaint_at")
    j = comp.join(v, "driver_id", "left").groupBy("driver_id", "first_complaint_at",
                                                   "complaint_count").agg(
        F.max(F.when((F.col("effective_start") <= fc) & (fc < F.col("effective_end")),
                     F.col("driver_rating"))).alias("rating_before"),
        F.max(F.when(F.col("effective_end") == ntz(OPEN_END), F.col("driver_rating")))
        .alias("rating_now"))
    return j.withColumn("rating_change", F.col("rating_now") - F.col("rating_before"))
