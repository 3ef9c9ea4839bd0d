"""Entry points: one function per job, each taking ``(spark, landing_dir)``.

``landing_dir`` is a folder holding the eleven raw tables as
``<name>.parquet``. Each function returns a lazy ``DataFrame``; writing it (or
running :func:`ladle.plans.pipeline.daily_warehouse_run`) triggers the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladle.plans.model import Warehouse


def _wh(spark: SparkSession, landing_dir: str) -> Warehouse:
    return Warehouse.from_landing(spark, landing_dir)


# history and dimensions
def snapshot_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type-2 customer history over all master extracts."""
    return _wh(spark, landing_dir)["snapshot_customers"]


def snapshot_drivers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type-2 driver history over all master extracts."""
    return _wh(spark, landing_dir)["snapshot_drivers"]


def dim_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type-2 customer dimension with effective ranges backdated to signup."""
    return _wh(spark, landing_dir)["dim_customers"]


def dim_drivers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type-2 driver dimension with effective ranges backdated to joining."""
    return _wh(spark, landing_dir)["dim_drivers"]


def dim_campaign(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current campaign dimension."""
    return _wh(spark, landing_dir)["dim_campaign"]


def dim_restaurants(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current restaurant dimension."""
    return _wh(spark, landing_dir)["dim_restaurants"]


# facts
def orders_latest_version(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current state of each order from its repeated landings."""
    return _wh(spark, landing_dir)["orders_latest_version"]


def fact_order_transactions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order fact with point-in-time customer and driver versions."""
    return _wh(spark, landing_dir)["fact_order_transactions"]


def fact_order_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order status history fact."""
    return _wh(spark, landing_dir)["fact_order_status"]


def fact_ticket_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Support ticket status history fact."""
    return _wh(spark, landing_dir)["fact_ticket_status"]


def fact_campaign_interactions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Campaign interaction fact with the customer version at interaction time."""
    return _wh(spark, landing_dir)["fact_campaign_interactions"]


def fact_customer_session(spark: SparkSession, landing_dir: str) -> DataFrame:
    """App session fact with the customer version at session start."""
    return _wh(spark, landing_dir)["fact_customer_session"]


def fact_driver_incentive(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Driver incentive fact with the driver version on the applied day."""
    return _wh(spark, landing_dir)["fact_driver_incentive"]


def fact_support_ticket(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Support ticket fact: latest landings with versions at open time."""
    return _wh(spark, landing_dir)["fact_support_ticket"]


def customer_version_at_order(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each order with the customer profile valid when placed (half-open ranges)."""
    return _wh(spark, landing_dir)["customer_version_at_order"]


# marts
def mart_order_campaign(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders attributed to campaign interactions, with order sequences."""
    return _wh(spark, landing_dir)["mart_order_campaign"]


def mart_campaign_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly campaign funnel, spend and revenue."""
    return _wh(spark, landing_dir)["mart_campaign_monthly"]


def mart_retargeting_gap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders around each customer's first retargeted order."""
    return _wh(spark, landing_dir)["mart_retargeting_gap"]


def mart_order_driver(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-order milestones, durations, satisfaction and driver attributes."""
    return _wh(spark, landing_dir)["mart_order_driver"]


def mart_zone_hour(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Supply and demand per zone, day and hour slot, sorted."""
    return _wh(spark, landing_dir)["mart_zone_hour"]


def mart_incentive_detail(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Incentive program performance and payouts."""
    return _wh(spark, landing_dir)["mart_incentive_detail"]


def mart_ticket_detail(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-ticket resolution time and flags."""
    return _wh(spark, landing_dir)["mart_ticket_detail"]


def mart_restaurant_repeat(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of repeat customers per restaurant."""
    return _wh(spark, landing_dir)["mart_restaurant_repeat"]


# reports
def report_campaign_effectiveness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly campaign effectiveness report."""
    return _wh(spark, landing_dir)["report_campaign_effectiveness"]


def report_customer_acquisition(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer acquisition per campaign, channel and platform."""
    return _wh(spark, landing_dir)["report_customer_acquisition"]


def report_retargeting_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Retargeting return and retention by objective and segment."""
    return _wh(spark, landing_dir)["report_retargeting_performance"]


def report_driver_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Driver performance per driver, vehicle and zone."""
    return _wh(spark, landing_dir)["report_driver_performance"]


def report_zone_heatmap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Zone by hour-of-day heatmap."""
    return _wh(spark, landing_dir)["report_zone_heatmap"]


def report_incentive_impact(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Incentive programs against all-order baselines."""
    return _wh(spark, landing_dir)["report_incentive_impact"]


def report_complaint_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily complaint summary per issue type."""
    return _wh(spark, landing_dir)["report_complaint_summary"]


def report_driver_complaints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Driver-related complaints per driver."""
    return _wh(spark, landing_dir)["report_driver_complaints"]


def report_restaurant_complaints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Food complaints and reordering per restaurant."""
    return _wh(spark, landing_dir)["report_restaurant_complaints"]


def driver_rating_before_after_complaint(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Driver rating before the first complaint against the current rating."""
    return _wh(spark, landing_dir)["driver_rating_before_after_complaint"]


# data quality over raw tables
def _raw(spark: SparkSession, landing_dir: str):
    from ladle.sources.raw import RawTables
    return RawTables(spark, landing_dir)


def raw_schema_validation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Declared type, rows and NULL count of every raw column (fails on schema drift)."""
    from ladle.plans import quality
    return quality.raw_schema_validation(_raw(spark, landing_dir))


def null_required_fields(spark: SparkSession, landing_dir: str) -> DataFrame:
    """NULL counts of required raw columns."""
    from ladle.plans import quality
    return quality.null_required_fields(_raw(spark, landing_dir))


def orphan_foreign_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw foreign-key values with no parent row."""
    from ladle.plans import quality
    return quality.orphan_foreign_keys(_raw(spark, landing_dir))


def duplicate_key_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Business keys held by more than one raw row."""
    from ladle.plans import quality
    return quality.duplicate_key_log(_raw(spark, landing_dir))


def business_rule_errors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw records breaking business rules."""
    from ladle.plans import quality
    return quality.business_rule_errors(_raw(spark, landing_dir))


def quarantine_invalid_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed order rows that fail validation, one row per broken rule."""
    from ladle.plans import quality
    return quality.quarantine_invalid_orders(_raw(spark, landing_dir))


def quality_rates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Size, repeats, repeated keys and missing ids per raw table."""
    from ladle.plans import quality
    return quality.quality_rates(_raw(spark, landing_dir))


def freshness_lag(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Newest event and arrival, and late rows, per event table."""
    from ladle.plans import quality
    return quality.freshness_lag(_raw(spark, landing_dir))


def missing_load_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Days with no events inside each event table's covered range."""
    from ladle.plans import quality
    return quality.missing_load_days(_raw(spark, landing_dir))


def warehouse_quality_suite(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Not-null, unique and relationship tests over the warehouse tables."""
    from ladle.plans import quality
    w = _wh(spark, landing_dir)
    return quality.warehouse_quality_suite({t: w[t] for t in quality.WAREHOUSE_TESTS})


def incentive_qualification_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recorded incentive qualification against the delivery-target rule."""
    from ladle.plans import quality
    return quality.incentive_qualification_audit(_raw(spark, landing_dir))


# activity
def order_milestones(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Status events pivoted into one milestone row per order."""
    from ladle.plans import activity
    return activity.order_milestones(_raw(spark, landing_dir)["order_status_logs"])


def customer_order_sequence(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer order numbering and day gaps."""
    from ladle.plans import activity
    return activity.customer_order_sequence(_wh(spark, landing_dir)["orders_latest_version"])


def customer_first_last_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First and last order and session per customer."""
    from ladle.plans import activity
    w = _wh(spark, landing_dir)
    return activity.customer_first_last_activity(w["orders_latest_version"],
                                                 w.raw["customer_app_sessions"])


def ticket_status_durations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ticket open, resolution and reopen times from status history."""
    from ladle.plans import activity
    return activity.ticket_status_durations(_raw(spark, landing_dir)["support_ticket_status_logs"])


def session_engagement_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily sessions, time spent and devices per customer."""
    from ladle.plans import activity
    return activity.session_engagement_daily(_raw(spark, landing_dir)["customer_app_sessions"])


# approximate aggregates
def approx_distinct_drivers_zone_hour(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sketch-based distinct drivers and orders per zone, day and hour."""
    from ladle.plans import approx
    return approx.approx_distinct_drivers_zone_hour(_wh(spark, landing_dir)["mart_order_driver"])


def approx_delivery_time_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile delivery minutes per zone."""
    from ladle.plans import approx
    return approx.approx_delivery_time_quantiles(_wh(spark, landing_dir)["orders_latest_version"])


def approx_campaign_reach(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sketch-based monthly reach and clickers per campaign."""
    from ladle.plans import approx
    return approx.approx_campaign_reach(_raw(spark, landing_dir)["campaign_interactions"])


# incremental replays
def incremental_fact_replay(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order table left by daily incremental loads with a 3-day lookback, stored with its mark every 120 loads."""
    from ladle.plans import replay
    from ladle.session import fresh_dir
    from ladle.sources.store import TableStore
    store = TableStore(spark, fresh_dir(spark, "order-loads"))
    return replay.run_daily_loads(spark, store, _raw(spark, landing_dir)["order_transactions"], loads_per_commit=120)


def lookback_loss_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders daily loads store wrongly with no lookback or with 3 days."""
    from ladle.plans import replay
    w = _wh(spark, landing_dir)
    return replay.lookback_loss_audit(w.raw["order_transactions"], w["orders_latest_version"])


def restart_idempotent_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily order loads committed atomically to a store that survives restarts.

    Runs every pending load into a fresh store under the checkpoint folder and
    returns the stored table.
    """
    from ladle.plans import replay
    from ladle.session import fresh_dir
    from ladle.sources.store import TableStore
    store = TableStore(spark, fresh_dir(spark, "daily-orders"))
    return replay.run_daily_loads(spark, store, _raw(spark, landing_dir)["order_transactions"])


# streaming
def order_stream_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current orders maintained from the stream of order landings."""
    from ladle.streaming import jobs as s
    return s.order_stream_upsert(spark, landing_dir)


def order_status_stream_current(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each order's current status from the status event stream."""
    from ladle.streaming import jobs as s
    return s.order_status_stream_current(spark, landing_dir)


def zone_hour_stream_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders per zone and hourly window from the order stream."""
    from ladle.streaming import jobs as s
    return s.zone_hour_stream_counts(spark, landing_dir)


def campaign_funnel_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily funnel and spend per campaign from the interaction stream."""
    from ladle.streaming import jobs as s
    return s.campaign_funnel_stream(spark, landing_dir)


def ticket_backlog_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Live support backlog per status from the ticket status stream."""
    from ladle.streaming import jobs as s
    return s.ticket_backlog_stream(spark, landing_dir)


def late_arrival_stream_monitor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Late landings per arrival day from the order stream."""
    from ladle.streaming import jobs as s
    return s.late_arrival_stream_monitor(spark, landing_dir)


# scheduled run
def daily_warehouse_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One full warehouse run into a fresh store under the checkpoint folder; per-table counts."""
    from ladle.plans import pipeline
    from ladle.session import fresh_dir
    return pipeline.daily_warehouse_run(spark, landing_dir, fresh_dir(spark, "warehouse"))


# predictive models
def late_delivery_risk_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Late-delivery risk of held-out (later) orders from a model trained on earlier ones."""
    from ladle.plans import models
    return models.late_delivery_risk_model(_wh(spark, landing_dir))


def conversion_propensity_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Conversion propensity of held-out interactions from a model trained on earlier ones."""
    from ladle.plans import models
    return models.conversion_propensity_model(_wh(spark, landing_dir))


def mart_order_driver_incremental(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order-driver mart as incremental warehouse runs keep it, equal to a full build."""
    from ladle.plans import upkeep
    return upkeep.mart_order_driver_incremental(spark, landing_dir)


def campaign_monthly_incremental(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly campaign mart as incremental warehouse runs keep it, equal to a full build."""
    from ladle.plans import upkeep
    return upkeep.campaign_monthly_incremental(spark, landing_dir)


def driver_utilization_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per driver and day: orders, completions and share of the active span spent delivering."""
    from ladle.plans import activity
    return activity.driver_utilization_daily(_wh(spark, landing_dir)["orders_latest_version"])


def restaurant_pickup_wait(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per restaurant and hour slot: acceptance-to-pickup minutes against stated prep time."""
    from ladle.plans import activity
    w = _wh(spark, landing_dir)
    return activity.restaurant_pickup_wait(w["orders_latest_version"], w.raw["order_status_logs"],
                                           w.raw["restaurants_master"])


# growth and placement
def campaign_last_touch_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly revenue of orders credited to the customer's last campaign touch, beside ad spend."""
    from ladle.plans import growth
    w = _wh(spark, landing_dir)
    return growth.campaign_last_touch_monthly(w["orders_latest_version"], w.raw["campaign_interactions"])


def retargeting_return_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per retargeting campaign: customers won back, kept, and their spend."""
    from ladle.plans import growth
    w = _wh(spark, landing_dir)
    return growth.retargeting_return_rate(w.raw["campaign_master"], w.raw["campaign_interactions"], w["orders_latest_version"])


def customer_retention_cohorts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers by month of first order, followed through the months after."""
    from ladle.plans import growth
    return growth.customer_retention_cohorts(_wh(spark, landing_dir)["orders_latest_version"])


def zone_supply_gap_hourly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders waiting for acceptance against active drivers, per zone and hour of day."""
    from ladle.plans import placement
    w = _wh(spark, landing_dir)
    return placement.zone_supply_gap_hourly(w["orders_latest_version"], w.raw["order_status_logs"])


def zone_demand_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Expected orders per zone and hour for the last known week and the coming one."""
    from ladle.plans import placement
    return placement.zone_demand_forecast(_wh(spark, landing_dir)["orders_latest_version"])


def open_order_eta(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated delivery minutes of orders still under way."""
    from ladle.plans import placement
    w = _wh(spark, landing_dir)
    return placement.open_order_eta(w.raw["order_transactions"], w["orders_latest_version"])


def incentive_driver_lift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Drivers' days on each incentive program against their days without any."""
    from ladle.plans import placement
    w = _wh(spark, landing_dir)
    return placement.incentive_driver_lift(w.raw["driver_incentive_logs"], w["orders_latest_version"])


def abnormal_daily_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily volume and repeats of landed event tables; abnormal days also go to a ``metric_alerts`` table."""
    from ladle.plans import quality
    from ladle.session import fresh_dir
    from ladle.sources.store import TableStore
    store = TableStore(spark, fresh_dir(spark, "daily-metrics"))
    metrics = store.write("daily_metrics", quality.abnormal_daily_metrics(_raw(spark, landing_dir)))
    store.write("metric_alerts", metrics.where("abnormal"))
    return metrics
