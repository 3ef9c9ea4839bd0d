"""Skew-safe numbering equals a plain window, also when one key holds most rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from ladle.operators.keys import heavy_keys, latest_per_key, number_keys, number_within_key, running_totals, running_totals_within_key


def test_number_within_key_matches_window(spark):
    base = dt.datetime(2024, 1, 1)
    # Made-up orders: key 1 holds most rows, a NULL key and ties on time broken by id.
    data = [(1, base + dt.timedelta(minutes=i // 2), i) for i in range(3000)]
    data += [(k, base + dt.timedelta(days=k), 10_000 + k) for k in range(2, 60)]
    data += [(None, base, 20_000), (None, base, 20_001)]
    df = spark.createDataFrame(data, "k bigint, t timestamp_ntz, id bigint").repartition(7)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hot = df.repartitionByRange("k", "t", "id").where("k = 1")
        assert hot.select(F.spark_partition_id()).distinct().count() > 1
        ranged = number_within_key(df, "k", ["t", "id"], "seq", prev={"t": "prev_t"})
        slices = ranged.select(F.spark_partition_id()).distinct().count()
        got = {r.id: (r.seq, r.prev_t) for r in ranged.collect()}
        nonnull = df.where("k IS NOT NULL")
        bucketed = number_within_key(nonnull, "k", ["t", "id"], "seq", prev={"t": "prev_t"},
                                     bucket=F.floor(F.unix_micros(F.col("t").cast("timestamp")) / 60e6 / 7))
        by_bucket = {r.id: (r.seq, r.prev_t) for r in bucketed.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {r.id: (r.seq, r.prev_t) for r in df.select(
        "id", F.row_number().over(w).alias("seq"), F.lag("t").over(w).alias("prev_t")).collect()}
    assert got == want
    assert by_bucket == {i: v for i, v in want.items() if i < 20_000}
    assert slices > 1


def test_only_heavy_keys_are_cut(spark):
    base = dt.datetime(2024, 1, 1)
    data = [(1 if i % 3 else i % 50, base + dt.timedelta(minutes=i // 2), i) for i in range(2000)]  # made up: key 1 holds two thirds
    df = spark.createDataFrame(data, "k bigint, t timestamp_ntz, id bigint")
    assert heavy_keys(df, "k", 5000) is None
    heavy = heavy_keys(df, "k", 1000)
    assert [r.k for r in heavy.collect()] == [1]
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {r.id: (r.seq, r.before) for r in df.select("id", F.row_number().over(w).alias("seq"), F.lag("t").over(w).alias("before")).collect()}
    for some in (None, heavy):
        got = number_keys(df, "k", ["t", "id"], "seq", some, {"t": "before"}, F.floor(F.col("id") / 100))
        assert {r.id: (r.seq, r.before) for r in got.collect()} == want


def test_latest_per_key_takes_whole_row(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (2, 5, "c")], "k int, v int, s string")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], ["v"]).collect()) == \
        [(1, 2, None), (2, 5, "c")]


def test_running_totals_match_window(spark):
    # Made-up events: key 7 holds most rows; values and ties on the order column.
    data = [(7, i // 3, i % 4, i) for i in range(2000)] + [(k, 1, 1, 5000 + k) for k in range(20)]
    df = spark.createDataFrame(data, "k int, t int, v int, id int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {r.id: r.c for r in running_totals_within_key(df, "k", ["t", "id"], {"c": "v"}).collect()}
        by_bucket = {r.id: r.c for r in running_totals_within_key(
            df, "k", ["t", "id"], {"c": "v"}, bucket=F.floor(F.col("t") / 50)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = {r.id: r.c for r in df.select("id", F.sum("v").over(w).alias("c")).collect()}
    assert got == want and by_bucket == want
    for heavy in (None, heavy_keys(df, "k", 1000)):
        assert {r.id: r.c for r in running_totals(df, "k", ["t", "id"], {"c": "v"}, heavy, F.floor(F.col("t") / 50)).collect()} == want
