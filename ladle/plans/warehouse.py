"""History, dimensions and facts of the delivery warehouse.

Each function is a pure transformation from raw or warehouse ``DataFrame``s to a
warehouse ``DataFrame``; storage and incremental loading live in
:mod:`ladle.plans.pipeline`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladle.functions.expressions import cents
from ladle.operators.history import effective_ranges, scd2_history
from ladle.operators.keys import latest_per_key, one_per_key
from ladle.operators.temporal import attach_version

# Tracked (versioned) and carried attribute columns of the two type-2 masters.
CUSTOMER_TRACKED = ["customer_segment", "status", "preferred_device"]
CUSTOMER_ATTRS = ["signup_date", "customer_segment", "status", "referral_source", "birth_year",
                  "gender", "preferred_device"]
DRIVER_TRACKED = ["vehicle_type", "region", "active_status", "driver_rating", "bonus_tier"]
DRIVER_ATTRS = ["join_date", "vehicle_type", "region", "active_status", "driver_rating",
                "bonus_tier"]

ORDER_COLUMNS = ["order_id", "customer_id", "restaurant_id", "driver_id", "order_datetime",
                 "pickup_datetime", "delivery_datetime", "order_status", "delivery_zone",
                 "total_amount", "payment_method", "is_late_delivery", "delivery_distance_km"]


def snapshot_customers(customers_master: DataFrame) -> DataFrame:
    """Type-2 history of customers, replaying every extract in time order."""
    return scd2_history(customers_master, "customer_id", CUSTOMER_TRACKED, CUSTOMER_ATTRS)


def snapshot_drivers(drivers_master: DataFrame) -> DataFrame:
    """Type-2 history of drivers, replaying every extract in time order."""
    return scd2_history(drivers_master, "driver_id", DRIVER_TRACKED, DRIVER_ATTRS)


def dim_customers(snapshot: DataFrame, run_ts: Column) -> DataFrame:
    """Customer versions with ranges backdated to the signup date."""
    return effective_ranges(snapshot, "customer_id", "signup_date", "customer_sk") \
        .withColumn("dwh_load_dt", run_ts)


def dim_drivers(snapshot: DataFrame, run_ts: Column) -> DataFrame:
    """Driver versions with ranges backdated to the join date."""
    return effective_ranges(snapshot, "driver_id", "join_date", "driver_sk") \
        .withColumn("dwh_load_dt", run_ts)


def dim_campaign(campaign_master: DataFrame, run_ts: Column) -> DataFrame:
    """Current campaigns, exact repeats once, columns unchanged."""
    return campaign_master.distinct().withColumn("dwh_load_dt", run_ts)


def dim_restaurants(restaurants_master: DataFrame, run_ts: Column) -> DataFrame:
    """Current restaurants, exact repeats once; conflicting rows of one id all stay."""
    return restaurants_master.distinct().withColumn("dwh_load_dt", run_ts)


def orders_latest_version(order_transactions: DataFrame) -> DataFrame:
    """Each order's latest landing by ``ingested_at``, taken whole."""
    return latest_per_key(order_transactions, ["order_id"], ["ingested_at"]) \
        .select(*ORDER_COLUMNS, "ingested_at")


def _customer_version(df: DataFrame, dim_c: DataFrame, ts) -> DataFrame:
    return attach_version(df, dim_c, key="customer_id", ts=ts,
                          carry={"customer_sk": "customer_sk",
                                 "effective_start": "customer_effective_start"},
                          flag="customer_pre_signup_order")


def _driver_version(df: DataFrame, dim_d: DataFrame, ts) -> DataFrame:
    return attach_version(df, dim_d, key="driver_id", ts=ts,
                          carry={"driver_sk": "driver_sk",
                                 "effective_start": "driver_effective_start"},
                          flag="driver_pre_signup_order")


def fact_order_transactions(orders: DataFrame, dim_c: DataFrame, dim_d: DataFrame,
                            run_ts: Column) -> DataFrame:
    """Current orders with the customer and driver versions valid at order time."""
    f = _driver_version(_customer_version(orders.select(*ORDER_COLUMNS), dim_c, "order_datetime"),
                        dim_d, "order_datetime")
    return f.select("customer_sk", "driver_sk", "customer_effective_start",
                    "driver_effective_start", *ORDER_COLUMNS, "customer_pre_signup_order",
                    "driver_pre_signup_order", run_ts.alias("dwh_load_dt"))


def fact_order_status(order_status_logs: DataFrame, run_ts: Column) -> DataFrame:
    """Order status events, one per log id, columns unchanged."""
    return one_per_key(order_status_logs, ["log_id"]).select(
        "log_id", "order_id", "status", "status_datetime", "updated_by",
        run_ts.alias("dwh_load_dt"))


def fact_ticket_status(ticket_status_logs: DataFrame, run_ts: Column) -> DataFrame:
    """Support ticket status events, one per log id, columns unchanged."""
    return one_per_key(ticket_status_logs, ["log_id"]).select(
        "log_id", "ticket_id", "status", "status_datetime", "agent_id",
        run_ts.alias("dwh_load_dt"))


def fact_campaign_interactions(interactions: DataFrame, dim_c: DataFrame,
                               run_ts: Column) -> DataFrame:
    """Ad interactions with the customer version at interaction time; money in cents."""
    rows = one_per_key(interactions, ["interaction_id"])
    f = _customer_version(rows, dim_c, "interaction_datetime")
    return f.select("customer_sk", "customer_effective_start", "interaction_id", "campaign_id",
                    "customer_id", "interaction_datetime", "event_type", "platform",
                    "device_type", cents("ad_cost").alias("ad_cost"), "order_id",
                    "is_new_customer", cents("revenue").alias("revenue"), "session_id",
                    "customer_pre_signup_order", run_ts.alias("dwh_load_dt"))


def fact_customer_session(sessions: DataFrame, dim_c: DataFrame, run_ts: Column) -> DataFrame:
    """App sessions with the customer version at session start."""
    rows = one_per_key(sessions, ["session_id"])
    f = _customer_version(rows, dim_c, "session_start")
    return f.select("customer_sk", "customer_effective_start", "session_id", "customer_id",
                    "session_start", "session_end", "device_type", "os_version", "app_version",
                    "location", "customer_pre_signup_order", run_ts.alias("dwh_load_dt"))


def fact_driver_incentive(incentives: DataFrame, dim_d: DataFrame, run_ts: Column) -> DataFrame:
    """Incentive results with the driver version valid at midnight of the applied day."""
    rows = one_per_key(incentives, ["log_id"])
    f = _driver_version(rows, dim_d, F.col("applied_date").cast("timestamp_ntz"))
    return f.select("driver_sk", "driver_effective_start", "log_id", "driver_id",
                    "incentive_program", cents("bonus_amount").alias("bonus_amount"),
                    "applied_date", "delivery_target", "actual_deliveries", "bonus_qualified",
                    "region", "driver_pre_signup_order", run_ts.alias("dwh_load_dt"))


TICKET_COLUMNS = ["ticket_id", "order_id", "customer_id", "driver_id", "restaurant_id",
                  "issue_type", "issue_sub_type", "channel", "opened_datetime",
                  "resolved_datetime", "status", "csat_score", "compensation_amount",
                  "resolved_by_agent_id"]


def tickets_latest_version(support_tickets: DataFrame) -> DataFrame:
    """Each ticket's latest landing by ``ingested_at``, taken whole."""
    return latest_per_key(support_tickets, ["ticket_id"], ["ingested_at"])


def fact_support_ticket(tickets: DataFrame, dim_c: DataFrame, dim_d: DataFrame,
                        run_ts: Column) -> DataFrame:
    """Latest ticket landings with customer and driver versions at open time."""
    t = tickets.select(*TICKET_COLUMNS)
    f = _driver_version(_customer_version(t, dim_c, "opened_datetime"), dim_d, "opened_datetime")
    cols = [cents(c).alias(c) if c == "compensation_amount" else F.col(c) for c in TICKET_COLUMNS]
    return f.select("customer_sk", "driver_sk", "customer_effective_start",
                    "driver_effective_start", *cols, "customer_pre_signup_order",
                    "driver_pre_signup_order", run_ts.alias("dwh_load_dt"))


def customer_version_at_order(orders: DataFrame, dim_c: DataFrame) -> DataFrame:
    """Each order with the customer profile valid when placed (half-open ranges, at most one)."""
    f = attach_version(orders.select("order_id", "customer_id", "order_datetime"), dim_c,
                       key="customer_id", ts="order_datetime", half_open=True,
                       fallback_earliest=False,
                       carry={"effective_start": "customer_effective_start",
                              "customer_segment": "customer_segment", "status": "status",
                              "preferred_device": "preferred_device"})
    return f.select("order_id", "customer_id", "order_datetime", "customer_effective_start",
                    "customer_segment", "status", "preferred_device",
                    F.col("customer_effective_start").isNull().alias("is_pre_signup"))
