"""A scheduled run writes every table; a rerun over the same input changes no rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from ladle import jobs
from ladle.plans.pipeline import DailyRun
from ladle.session import fresh_dir

from conftest import rows


def test_two_runs_equal_full_builds(spark, tiny):
    root = fresh_dir(spark, "pipeline-test")
    first = DailyRun(spark, tiny, root, run_ts="2025-01-01 00:00:00")
    a = {r.table_name: r.row_count for r in first.run().collect()}
    assert len(a) == 31
    second = DailyRun(spark, tiny, root, run_ts="2025-01-02 00:00:00")
    b = {r.table_name: r.row_count for r in second.run().collect()}
    assert a == b
    for name, n in a.items():
        if name != "warehouse_quality_suite":
            assert getattr(jobs, name)(spark, tiny).count() == n, name
    # the rerun found no changed dimension or fact rows: their load stamps are the first run's
    for name in ("dim_customers", "fact_order_transactions", "fact_support_ticket",
                 "fact_campaign_interactions"):
        stamps = {r[0] for r in second.wh[name].select(F.col("dwh_load_dt").cast("string"))
                  .distinct().collect()}
        assert stamps == {"2025-01-01 00:00:00"}, name
    # marts maintained incrementally equal their full rebuild over the stored facts
    for name in ("mart_order_driver", "mart_order_campaign"):
        stored = second.wh[name]
        full = getattr(jobs, name)(spark, tiny)
        assert rows(stored.select(*full.columns)) == rows(full), name


def test_published_views_answer_sql(spark, tiny):
    from ladle.plans.model import Warehouse
    w = Warehouse.from_landing(spark, tiny)
    w.publish_views(["mart_zone_hour", "report_zone_heatmap"])
    total = spark.sql("SELECT sum(total_order_count) AS n FROM report_zone_heatmap").first().n
    assert total == spark.sql("SELECT sum(order_count) AS n FROM mart_zone_hour").first().n


def test_a_changed_row_rewrites_one_part(spark, tiny, tmp_path):
    import datetime as dt

    from ladle.sources.raw import RawTables

    root = fresh_dir(spark, "parts-test")
    first = DailyRun(spark, tiny, root, run_ts="2025-02-01 00:00:00")
    first.snapshots()
    first.dimensions()
    first.facts()
    before = first.store.parts("fact_order_transactions")
    # A made-up re-landing of the newest order with a corrected price, one day later.
    raw = RawTables(spark, tiny)
    latest = jobs.orders_latest_version(spark, tiny).orderBy(F.col("order_datetime").desc_nulls_last()).limit(1)
    row = latest.first()
    relanded = latest.withColumn("total_amount", (F.col("total_amount") + 1).cast("decimal(10,2)")).withColumn(
        "ingested_at", F.lit((row.ingested_at + dt.timedelta(days=1)).isoformat(sep=" ")).cast("timestamp_ntz"))
    landed = raw["order_transactions"]
    raw.override("order_transactions", landed.unionByName(relanded.select(landed.columns)))
    second = DailyRun(spark, tiny, root, run_ts="2025-02-02 00:00:00", raw=raw)
    second.snapshots()
    second.dimensions()
    second.facts()
    after = second.store.parts("fact_order_transactions")
    assert [p[:7] for p in after if after[p] != before.get(p)] == [str(row.order_datetime)[:7]]
    stored = second.wh["fact_order_transactions"].where(F.col("order_id") == row.order_id)
    assert {r.total_amount for r in stored.collect()} == {row.total_amount + 1}
    assert stored.sparkSession.read.parquet(f"{root}/{before[next(iter(before))]}").count() > 0  # earlier readers keep their files


def test_only_events_that_may_meet_another_version_are_looked_up_again(spark, tiny):
    """Made-up versions: customer 1 gets a second one, 2 is new, 3 changes in an attribute only, 4 starts earlier than known."""
    run = DailyRun(spark, tiny, fresh_dir(spark, "moved-test"))
    schema = "customer_id bigint, customer_sk string, status string, effective_start string, effective_end string"

    def versions(*rows_):
        df = spark.createDataFrame(list(rows_), schema)
        return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("effective_start", "effective_end")})

    end, part = "9999-12-31", F.lit("all")
    run.store.write("dim_customers", versions((1, "a", "x", "2024-01-01", end), (3, "c", "x", "2024-01-01", end),
                                              (4, "d", "x", "2024-03-01", end)), part=part)
    run.store.write("fact", spark.range(1), inputs=["dim_customers"])
    run.store.replace("dim_customers", versions(
        (1, "a", "x", "2024-01-01", "2024-06-01"), (1, "b", "y", "2024-06-01", end), (2, "e", "x", "2024-05-01", end),
        (3, "c", "y", "2024-01-01", end), (4, "d", "x", "2024-02-01", end)), ["customer_id"], part)
    moved = run._moved("fact", "dim_customers", "customer_id").select("changed", F.col("since").cast("date").cast("string"), "always")
    assert rows(moved) == [(1, "2024-06-01", False), (2, "2024-05-01", True), (4, "2024-02-01", True)]
