"""A stored table takes new rows without rewriting those it holds, and lists only rows that changed."""

from __future__ import annotations

from pyspark.sql import functions as F

from ladle.session import fresh_dir
from ladle.sources.store import MOST_FOLDERS, TableStore

from conftest import rows

SCHEMA = "id int, line int, month string, amount int"


def test_new_rows_leave_stored_files_alone(spark):
    store, part = TableStore(spark, fresh_dir(spark, "store-test")), F.col("month")
    store.write("t", spark.createDataFrame([(1, 1, "01", 5), (2, 1, "01", 6), (None, 1, "02", 7)], SCHEMA), part=part)
    before = store.parts("t")
    store.replace("t", spark.createDataFrame([(3, 1, "01", 8), (2, 1, "01", 6)], SCHEMA), ["id"], part)
    after = store.parts("t")
    assert after["02"] == before["02"] and after["01"].startswith(before["01"] + ",")
    store.replace("t", spark.createDataFrame([(1, 1, "02", 5), (None, 1, "02", 9)], SCHEMA), ["id"], part)
    assert rows(store.read("t")) == rows(spark.createDataFrame(
        [(1, 1, "02", 5), (2, 1, "01", 6), (3, 1, "01", 8), (None, 1, "02", 9)], SCHEMA))


def test_only_units_that_differ_are_changed(spark):
    store, part = TableStore(spark, fresh_dir(spark, "store-test")), F.col("month")
    store.write("t", spark.createDataFrame([(1, 1, "01", 5), (1, 1, "01", 5), (1, 2, "01", 6), (1, 3, "02", 7)], SCHEMA), part=part)
    store.write("reader", spark.range(1), inputs=["t"])
    ids = spark.createDataFrame([(1,)], "id int")
    # One of two equal rows goes, line 2 stays, line 3 gets another amount.
    store.replace("t", spark.createDataFrame([(1, 1, "01", 5), (1, 2, "01", 6), (1, 3, "02", 8)], SCHEMA), ["id"], part, ids,
                  unit=["id", "line"])
    changed = store.changes("t", "reader").groupBy("line", "change").count()
    assert rows(changed) == [(1, -1, 2), (1, 1, 1), (3, -1, 1), (3, 1, 1)]
    assert rows(store.read("t").select("line", "amount")) == [(1, 5), (2, 6), (3, 8)]


def test_a_part_of_many_loads_is_gathered(spark):
    store, part = TableStore(spark, fresh_dir(spark, "store-test")), F.col("month")
    for i in range(MOST_FOLDERS + 1):
        store.replace("t", spark.createDataFrame([(i, 1, "01", i)], SCHEMA), ["id"], part)
    assert "," not in store.parts("t")["01"]
    assert store.read("t").count() == MOST_FOLDERS + 1
