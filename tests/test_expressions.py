"""Rounding, ratio and time-boundary expressions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ladle.functions.expressions import (
    calendar_days, cents, d2, hour_slot, hours_crossed, mean_d2, minutes_crossed, month_start, pct,
    ratio_d2, whole_seconds,
)


def test_rounding_and_ratios(spark):
    df = spark.createDataFrame([(23, 40, 1.005, 2.675), (1, 0, None, -0.125), (None, 3, 0.5, 0.0)],
                               "a int, b int, x double, m double")
    got = df.select(pct("a", "b").alias("p"), ratio_d2("a", "b").alias("r"), d2("x").alias("d"),
                    cents("m").alias("c")).collect()
    # 23/40*100 = 57.5 exactly; halves round away from zero
    assert got[0].p == Decimal("57.50") and got[0].r == Decimal("0.57")
    assert got[1].p is None and got[1].r is None
    assert got[2].p is None and got[2].d == Decimal("0.50")
    assert got[0].c == Decimal("2.68") and got[1].c == Decimal("-0.13")


def test_mean_d2_skips_nulls_and_empty_groups(spark):
    df = spark.createDataFrame([(1, Decimal("1.00")), (1, Decimal("2.00")), (1, None), (2, None)],
                               "g int, v decimal(10,2)")
    got = dict(df.groupBy("g").agg(mean_d2("v").alias("m")).collect())
    assert got == {1: Decimal("1.50"), 2: None}


def test_time_boundaries(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2024, 1, 1, 10, 59, 59), t(2024, 1, 1, 11, 0, 1)),
                                (t(2024, 1, 1, 23, 30), t(2024, 1, 2, 0, 10)),
                                (t(2024, 3, 5, 9, 15), None)],
                               "a timestamp_ntz, b timestamp_ntz")
    got = df.select(minutes_crossed("a", "b").alias("m"), hours_crossed("a", "b").alias("h"),
                    calendar_days("a", "b").alias("d"), whole_seconds("a", "b").alias("s"),
                    hour_slot("a").alias("slot"), month_start("a").alias("mon")).collect()
    assert (got[0].m, got[0].h, got[0].d, got[0].s) == (1, 1, 0, 2)
    assert (got[1].m, got[1].h, got[1].d) == (40, 1, 1)
    assert got[2].m is None and got[2].h is None and got[2].slot == "09:00"
    assert got[2].mon == dt.date(2024, 3, 1)


def test_expressions_stay_in_jvm(spark):
    df = spark.range(3).select(F.col("id").cast("double").alias("x"))
    plan = df.select(d2("x"), pct("x", "x")).select("*")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
