"""Order marts kept current over many runs, each of which sees only what has landed by then."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ladle.plans.pipeline import DailyRun
from ladle.plans.recovery import landed_before
from ladle.session import fresh_dir
from ladle.sources.raw import RawTables


def run_days(spark: SparkSession, folder: str) -> list[str]:
    """The midnights after the extracts of customers and drivers but the first, and one after all that has landed."""
    raw = RawTables(spark, folder)
    times = raw["customers_master"].select("extracted_at").unionByName(raw["drivers_master"].select("extracted_at")).distinct()
    days = sorted({r[0].date() + dt.timedelta(days=1) for r in times.collect()})  # a handful of extracts a year
    return [f"{day} 00:00:00" for day in days[1:]] + ["9999-12-31 00:00:00"]


def kept_current(spark: SparkSession, folder: str, store: str, mart: str, days: Sequence[str] | None = None) -> DataFrame:
    """``mart`` as runs on the given days leave it in ``store``, and what it needs of the warehouse with it.

    Each run loads what landed since the one before, looks versions up again where they changed, and replaces only
    the mart's rows that those changes touch. More runs give the same rows.
    """
    for day in days or run_days(spark, folder):
        run = DailyRun(spark, folder, store, raw=landed_before(spark, folder, day))
        run.snapshots()
        run.dimensions()
        if mart == "mart_order_driver":
            run.facts(["fact_order_transactions", "fact_order_status", "fact_support_ticket"])
            run.mart_order_driver()
        else:
            run.facts(["fact_order_transactions", "fact_campaign_interactions"])
            run.mart_order_campaign()
            run.mart_campaign_monthly()
    return run.wh[mart]


def mart_order_driver_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The order-driver mart after incremental runs over everything that landed."""
    return kept_current(spark, folder, fresh_dir(spark, "order-driver"), "mart_order_driver")


def campaign_monthly_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly campaign mart after incremental runs over everything that landed."""
    return kept_current(spark, folder, fresh_dir(spark, "campaign-months"), "mart_campaign_monthly")
