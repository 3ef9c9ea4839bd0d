"""Quality checks catch planted faults and pass on clean rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ladle import jobs
from ladle.plans import quality
from ladle.sources.raw import RAW_SCHEMAS, RawTables, SchemaMismatch, conform


def test_schema_enforcement(spark):
    good = spark.createDataFrame([(1, 2)], "campaign_id int, extra int")
    with pytest.raises(SchemaMismatch):
        conform(good, RAW_SCHEMAS["campaign_master"], "campaign_master")
    bad = spark.createDataFrame([("x",)], "order_id string")
    with pytest.raises(SchemaMismatch):
        conform(bad, RAW_SCHEMAS["order_status_logs"], "order_status_logs")


def test_quarantine_partitions_distinct_rows(spark, odd):
    raw = RawTables(spark, odd)
    flagged = quality.quarantine_rules(raw["order_transactions"], raw["restaurants_master"])
    clean = quality.clean_orders(raw)
    bad_rows = flagged.where(F.size("broken_rules") > 0).count()
    assert clean.count() + bad_rows == raw["order_transactions"].distinct().count()
    q = jobs.quarantine_invalid_orders(spark, odd)
    assert q.select("order_id", "ingested_at").distinct().count() == bad_rows


def test_planted_faults_are_caught(spark, tiny, tmp_path):
    raw = RawTables(spark, tiny)
    o = raw["order_transactions"]
    # Made-up faulty rows: a negative amount, an unknown status and a reversed delivery.
    t = dt.datetime(2024, 5, 1, 12)
    fake = spark.createDataFrame(
        [(99, 1, 2, 3, t, t, t - dt.timedelta(hours=1), "lost", "z", Decimal("-5.00"), "card", False, 1.0, t)],
        o.schema)
    raw.override("order_transactions", o.unionByName(fake))
    errs = {(r.source_table, r.record_key, r.rule) for r in quality.business_rule_errors(raw).collect()}
    assert {("order_transactions", 99, "negative_amount"), ("order_transactions", 99, "invalid_status"),
            ("order_transactions", 99, "end_before_start")} <= errs
    rules = {r.rule for r in quality.quarantine_invalid_orders(raw).where("order_id = 99").collect()}
    assert rules == {"negative_amount", "bad_sequence", "invalid_status", "unknown_restaurant"}


def test_warehouse_suite_has_73_tests(spark, tiny):
    suite = jobs.warehouse_quality_suite(spark, tiny).collect()
    assert len(suite) == 73
    assert {r.test for r in suite} == {"not_null", "unique", "relationships"}


def test_missing_days_and_freshness(spark, odd):
    gaps = jobs.missing_load_days(spark, odd)
    raw = RawTables(spark, odd)
    days = {r[0] for r in raw["order_transactions"].select(F.to_date("order_datetime")).distinct()
            .collect() if r[0] is not None}
    missing = {r.missing_date for r in gaps.where("source_table = 'order_transactions'").collect()}
    assert not (missing & days)
    lo, hi = min(days), max(days)
    assert len(missing) + len(days) == (hi - lo).days + 1
    f = {r.source_table: r for r in jobs.freshness_lag(spark, odd).collect()}
    assert set(f) == set(quality.EVENT_TIME_COLUMNS) and all(0 <= r.late_rate <= 1 for r in f.values())


def test_quality_logs_are_per_run_and_idempotent(spark, tiny):
    from ladle.session import fresh_dir
    raw = RawTables(spark, tiny)
    root = fresh_dir(spark, "logs-test")
    quality.write_quality_logs(raw, root, "r1", "2025-01-01 00:00:00")
    quality.write_quality_logs(raw, root, "r2", "2025-01-02 00:00:00")
    quality.write_quality_logs(raw, root, "r2", "2025-01-02 00:00:00")
    dup = spark.read.parquet(f"{root}/duplicate_key_log")
    per_run = {r.run_id: r["count"] for r in dup.groupBy("run_id").count().collect()}
    assert per_run["r1"] == per_run["r2"] == quality.duplicate_key_log(raw).count()
    staged = spark.read.parquet(f"{root}/staging_orders").where("run_id = 'r1'").count()
    bad = spark.read.parquet(f"{root}/quarantine_orders").where("run_id = 'r1'") \
        .select("order_id", "ingested_at").distinct().count()
    assert staged + bad == raw["order_transactions"].distinct().count()


def test_later_logs_hold_new_rows_only(spark, tiny, tmp_path):
    raw, new = RawTables(spark, tiny), RawTables(spark, tiny)
    cut = "2024-10-01 00:00:00"
    landed = raw["order_transactions"]
    new.override("order_transactions", landed.where(f"ingested_at > timestamp_ntz'{cut}'"))
    quality.write_quality_logs(raw, str(tmp_path), "later", cut, new)
    split = [spark.read.parquet(f"{tmp_path}/{log}") for log in ("staging_orders", "quarantine_orders")]
    found = split[0].select("order_id", "ingested_at").unionByName(split[1].select("order_id", "ingested_at")).distinct()
    assert found.count() == new["order_transactions"].select("order_id", "ingested_at").distinct().count()
    assert found.where(f"ingested_at <= timestamp_ntz'{cut}'").isEmpty()
    repeated = spark.read.parquet(f"{tmp_path}/duplicate_key_log").where("source_table = 'order_transactions'")
    want = landed.join(new["order_transactions"].select("order_id").distinct(), "order_id", "left_semi").groupBy("order_id").count()
    assert repeated.count() == want.where("count > 1").count()


def test_repeated_keys_shuffle_no_whole_rows(spark, tiny):
    plan = jobs.duplicate_key_log(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    shuffles = [ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln]
    assert shuffles and not any("status_datetime" in ln for ln in shuffles)


def test_versions_that_differ_in_a_missing_value_count(spark, tiny):
    """Made-up landings of one order: the same number stands once as customer and once as restaurant."""
    raw = RawTables(spark, tiny)
    landed = raw["order_transactions"].limit(1).withColumn("order_id", F.lit(-1).cast("bigint"))
    five, none = F.lit(5).cast("bigint"), F.lit(None).cast("bigint")
    one = landed.withColumns({"customer_id": five, "restaurant_id": none})
    other = landed.withColumns({"customer_id": none, "restaurant_id": five})
    raw.override("order_transactions", one.unionByName(other).unionByName(one))
    found = quality.duplicate_key_log(raw).where("source_table = 'order_transactions'").collect()
    assert [(r.business_key, r.duplicate_count, r.distinct_versions) for r in found] == [(-1, 3, 2)]
