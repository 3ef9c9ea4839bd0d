"""Streaming jobs end in the same state as their batch counterparts; restarts apply nothing twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ladle import jobs
from ladle.functions.expressions import norm, whole_seconds
from ladle.sources.raw import RawTables
from ladle.streaming import jobs as sj

from conftest import rows


@pytest.fixture(scope="module")
def raw(spark, odd):
    return RawTables(spark, odd)


def test_order_stream_upsert_equals_latest_version(spark, odd):
    run = sj.StreamRun(spark, "t-orders")
    got = sj.order_stream_upsert(spark, odd, run)
    assert rows(got) == rows(jobs.orders_latest_version(spark, odd))
    # a restart over the same input and checkpoint applies nothing twice
    again = sj.order_stream_upsert(spark, odd, run)
    assert rows(again) == rows(got)


def test_order_status_stream_matches_batch(spark, odd, raw):
    ev = raw["order_status_logs"].where(F.col("status_datetime").isNotNull()).dropDuplicates(["log_id"])
    batch = ev.groupBy("order_id").agg(
        F.max(F.struct("status_datetime", "log_id", "status")).alias("m"),
        F.count("*").alias("n")).select(
        "order_id", F.col("m.status"), F.col("m.status_datetime"), F.col("n"))
    assert rows(sj.order_status_stream_current(spark, odd)) == rows(batch)


def test_zone_hour_stream_matches_batch(spark, odd, raw):
    o = raw["order_transactions"].where(F.col("order_datetime").isNotNull())
    ws = F.date_trunc("hour", "order_datetime").cast("timestamp_ntz")
    batch = o.groupBy("delivery_zone", ws.alias("w")).agg(
        F.count_distinct("order_id"),
        F.count_distinct(F.when(norm("order_status") == "completed", F.col("order_id"))))
    assert rows(sj.zone_hour_stream_counts(spark, odd)) == rows(batch)


def test_campaign_funnel_stream_matches_batch(spark, odd, raw):
    i = raw["campaign_interactions"].dropDuplicates(["interaction_id"])
    et = norm("event_type")
    batch = i.groupBy("campaign_id", F.to_date("interaction_datetime")).agg(
        F.count(F.when(et == "impression", 1)), F.count(F.when(et == "click", 1)),
        F.count(F.when(et == "conversion", 1)),
        F.count(F.when(et.isNull() | ~et.isin("impression", "click", "conversion"), 1)),
        F.coalesce(F.sum("ad_cost"), F.lit(0.0)))
    got = sj.campaign_funnel_stream(spark, odd)
    a, b = rows(got), rows(batch)
    assert [r[:6] for r in a] == [r[:6] for r in b]
    assert all(abs(x[6] - y[6]) < 1e-6 for x, y in zip(a, b))


def test_ticket_backlog_stream_matches_batch(spark, odd, raw):
    ev = raw["support_ticket_status_logs"].where(F.col("status_datetime").isNotNull()) \
        .dropDuplicates(["log_id"])
    cur = ev.groupBy("ticket_id").agg(F.max(F.struct("status_datetime", "log_id", "status")).alias("m"))
    batch = cur.groupBy(norm(F.col("m.status")).alias("s")).agg(
        F.count("*"), F.min("m.status_datetime"))
    assert rows(sj.ticket_backlog_stream(spark, odd)) == rows(batch)


def test_late_arrival_stream_matches_batch(spark, odd, raw):
    o = raw["order_transactions"].dropDuplicates(["order_id", "ingested_at"])
    later = lambda days: F.count(F.when(F.col("ingested_at") > F.col("order_datetime") + F.expr(f"INTERVAL {days} DAYS"), 1))
    batch = o.groupBy(F.to_date("ingested_at")).agg(
        F.count("*"), later(3), later(14), F.max(whole_seconds("order_datetime", "ingested_at")))
    assert rows(sj.late_arrival_stream_monitor(spark, odd)) == rows(batch)


def test_half_a_second_over_three_days_is_late(spark, odd, tmp_path):
    orders = RawTables(spark, odd)["order_transactions"].where("ingested_at IS NOT NULL")
    orders.withColumn("order_datetime", F.col("ingested_at") - F.expr("INTERVAL '3 00:00:00.5' DAY TO SECOND")) \
        .write.parquet(str(tmp_path / "order_transactions.parquet"))
    found = sj.late_arrival_stream_monitor(spark, str(tmp_path)).collect()
    assert found and all(r.late_rows == r["rows"] and r.very_late_rows == 0 for r in found)


def test_order_stream_resumes_after_stop(spark, odd, tmp_path):
    """Files landing after a stop are picked up from the checkpoint; nothing is lost or doubled."""
    orders = RawTables(spark, odd)["order_transactions"]
    landing = tmp_path / "landing"
    folder = str(landing / "order_transactions.parquet")
    first = orders.where(F.col("ingested_at") < F.lit("2024-07-01").cast("timestamp_ntz"))
    second = orders.where(F.col("ingested_at") >= F.lit("2024-07-01").cast("timestamp_ntz"))
    first.repartition(3).write.parquet(folder)
    run = sj.StreamRun(spark, "t-resume")
    sj.order_stream_upsert(spark, str(landing), run)
    second.repartition(2).write.mode("append").parquet(folder)
    got = sj.order_stream_upsert(spark, str(landing), run)
    assert rows(got) == rows(jobs.orders_latest_version(spark, odd))
