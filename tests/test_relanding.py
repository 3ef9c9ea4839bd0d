"""Scheduled runs over re-landed orders and tickets end with what a full build gives."""

from __future__ import annotations

import shutil
from pathlib import Path

from pyspark.sql import functions as F

from ladle.plans.pipeline import DailyRun
from conftest import rows

TABLES = ["fact_order_transactions", "mart_order_campaign", "mart_campaign_monthly", "mart_order_driver"]


def _run(spark, landing, store, when, stop_after_facts=False):
    run = DailyRun(spark, landing, store, when)
    run.snapshots()
    run.dimensions()
    run.facts()
    if not stop_after_facts:
        run.marts()
    return run


def test_moved_orders_and_tickets(spark, tiny, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    _run(spark, tiny, store, "2025-01-01 00:00:00")

    # Made-up landings for the test: an order changes customer, one moves to the last month, a ticket loses its order.
    orders = spark.read.parquet(f"{tiny}/order_transactions.parquet")
    tickets = spark.read.parquet(f"{tiny}/support_tickets.parquet")
    late = F.lit("2025-04-01 12:00:00").cast("timestamp_ntz")
    newest = orders.where("order_datetime is not null and customer_id is not null").orderBy(F.desc("order_datetime"), "order_id")
    moved = newest.limit(1).withColumn("customer_id", F.col("customer_id") + 1).withColumn("ingested_at", late)
    first = orders.where("order_datetime is not null").orderBy("order_datetime", "order_id").limit(1).withColumn(
        "order_datetime", F.lit("2024-12-31 23:00:00").cast("timestamp_ntz")).withColumn("ingested_at", late)
    lost = tickets.where("order_id is not null and csat_score is not null").orderBy(
        F.desc("opened_datetime"), "ticket_id").limit(1).withColumn("order_id", F.lit(None).cast("long")).withColumn("ingested_at", late)
    orders.unionByName(moved).unionByName(first).write.parquet(f"{landing}/order_transactions.parquet")
    tickets.unionByName(lost).write.parquet(f"{landing}/support_tickets.parquet")
    for table in Path(tiny).glob("*.parquet"):
        if not Path(landing, table.name).exists():
            shutil.copyfile(table, Path(landing, table.name))

    _run(spark, landing, store, "2025-01-02 00:00:00", stop_after_facts=True)  # stops before the marts
    again = _run(spark, landing, store, "2025-01-03 00:00:00")
    full = _run(spark, landing, str(tmp_path / "full"), "2025-01-03 00:00:00")
    for name in TABLES:
        stamps = [c for c in full.wh[name].columns if "load" in c]
        columns = [c for c in full.wh[name].columns if c not in stamps]
        assert rows(again.wh[name].select(columns)) == rows(full.wh[name].select(columns)), name
