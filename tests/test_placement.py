"""Forecasts and delivery estimates beat their plain baselines and use no later data."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from ladle import jobs
from ladle.plans.placement import open_order_eta, zone_demand_forecast
from ladle.sources.raw import RAW_SCHEMAS


def test_forecast_beats_last_week(spark, small):
    df = jobs.zone_demand_forecast(spark, small).collect()
    zones = {r.delivery_zone for r in df}
    assert len(df) == len(zones) * 14 * 24 == len({(r.delivery_zone, r.order_date, r.hour_slot) for r in df})
    known = [r for r in df if r.actual_orders is not None]
    assert len(known) == len(df) // 2 and all(r.forecast_orders >= 0 for r in df)
    first = min(r.order_date for r in df)
    orders = jobs.orders_latest_version(spark, small).where("delivery_zone is not null").groupBy(
        "delivery_zone", F.date_add(F.to_date("order_datetime"), 7).alias("d"), F.date_format("order_datetime", "HH:00").alias("h")).count()
    week_ago = {(r.delivery_zone, r.d, r.h): r["count"] for r in orders.where(F.col("d") >= F.lit(first)).collect()}
    error = sum((r.forecast_orders - r.actual_orders) ** 2 for r in known)
    plain = sum((week_ago.get((r.delivery_zone, r.order_date, r.hour_slot), 0) - r.actual_orders) ** 2 for r in known)
    assert error < plain


def test_forecast_of_a_steady_slot(spark):
    # One order each Monday at nine for three weeks: the third Monday and the next one are both expected to have one.
    rows = [("north", f"2024-01-{d:02d} 09:30:00") for d in (1, 8, 15)]
    orders = spark.createDataFrame(rows, "delivery_zone string, t string").select(
        "delivery_zone", F.col("t").cast("timestamp_ntz").alias("order_datetime"))
    found = {(str(r.order_date), r.hour_slot): (r.forecast_orders, r.actual_orders)
             for r in zone_demand_forecast(orders).collect() if r.forecast_orders}
    assert found == {("2024-01-15", "09:00"): (1.0, 1), ("2024-01-22", "09:00"): (1.0, None)}


def test_estimates_beat_the_median(spark, data_root):
    df = jobs.open_order_eta(spark, f"{data_root}/sf0.1").collect()
    known = [(r.predicted_minutes, r.actual_minutes) for r in df if None not in (r.predicted_minutes, r.actual_minutes)]
    assert len(known) > 300 and all(p > 0 for p, _ in known)
    middle = median(r.actual_minutes for r in df if r.actual_minutes is not None)
    assert sum(abs(p - a) for p, a in known) < 0.9 * sum(abs(middle - a) for _, a in known)


def test_estimates_use_earlier_months_only(spark):
    def order(i, arrived, minutes=None, distance=2.0):
        start = "2024-01-05 10:00:00"
        return (i, start, None if minutes is None else f"2024-01-05 10:{minutes}:00", None if minutes is None else "completed", distance, arrived)
    rows = [order(1, "2024-01-06 00:00:00", 20), order(2, "2024-01-07 00:00:00"), order(3, "2024-02-07 00:00:00"),
            order(4, "2024-02-01 00:00:00", 50), order(5, "2024-03-01 00:00:00", distance=None)]
    df = spark.createDataFrame(rows, "order_id long, order_datetime string, delivery_datetime string, order_status string, "
                                     "delivery_distance_km double, ingested_at string")
    types = {f.name: f.dataType for f in RAW_SCHEMAS["order_transactions"]}
    df = df.select(*[F.col(c).cast(types[c]).alias(c) for c in df.columns])
    found = {r.order_id: r.predicted_minutes for r in open_order_eta(df, df).collect()}
    assert found == {2: None, 3: 20.0, 5: 35.0}
