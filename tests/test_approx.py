"""Sketch-based aggregates stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ladle import jobs
from ladle.functions.expressions import norm


def within(approx: int, exact: int, rel: float, exact_upto: int) -> bool:
    if exact <= exact_upto:
        return approx == exact
    return abs(approx - exact) <= round(rel * exact)


def test_distinct_drivers_zone_hour(spark, small):
    exact = {(r.delivery_zone, r.order_date, r.hour_slot): r for r in jobs.mart_zone_hour(spark, small).collect()}
    got = jobs.approx_distinct_drivers_zone_hour(spark, small).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.delivery_zone, r.order_date, r.hour_slot)]
        assert within(r.approx_driver_count, e.driver_count, 0.05, 20)
        assert within(r.approx_order_count, e.order_count, 0.05, 20)


def test_campaign_reach(spark, small):
    i = spark.read.parquet(f"{small}/campaign_interactions.parquet").where(F.col("customer_id").isNotNull())
    clicker = norm("event_type").isin("click", "conversion")
    exact = {(r[0], r[1]): r for r in i.groupBy(
        "campaign_id", F.trunc(F.to_date("interaction_datetime"), "month")).agg(
        F.count_distinct("customer_id"), F.count_distinct(F.when(clicker, F.col("customer_id")))).collect()}
    for r in jobs.approx_campaign_reach(spark, small).collect():
        e = exact[(r.campaign_id, r.month)]
        assert within(r.approx_reach, e[2], 0.03, 50)
        assert within(r.approx_clickers, e[3], 0.03, 50)


def test_delivery_time_quantiles_rank_error(spark, tiny):
    o = jobs.orders_latest_version(spark, tiny).where(
        (norm("order_status") == "completed") & F.col("order_datetime").isNotNull()
        & F.col("delivery_datetime").isNotNull())
    minutes = F.timestamp_diff("MICROSECOND", "order_datetime", "delivery_datetime") / 60_000_000.0
    values = {}
    for r in o.select("delivery_zone", minutes.alias("m")).collect():
        values.setdefault(r.delivery_zone, []).append(r.m)
    for r in jobs.approx_delivery_time_quantiles(spark, tiny).collect():
        vs = sorted(values[r.delivery_zone])
        assert r.orders == len(vs)
        slack = max(1, math.floor(0.01 * len(vs)))
        for q, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(q * len(vs))
            ranks = [i + 1 for i, x in enumerate(vs) if abs(x - v) < 1e-9]
            assert any(abs(k - target) <= slack for k in ranks)
