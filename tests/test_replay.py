"""Daily incremental order loads: bulk plan against a brute-force load-by-load replay."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ladle.plans import replay
from ladle.session import fresh_dir
from ladle.sources.raw import RawTables
from ladle.sources.store import TableStore

from conftest import rows as in_order


def brute_replay(rows, lookback_days):
    """Plain-Python daily loads: high-water mark, lookback, latest landing wins."""
    rows = sorted(set(rows), key=lambda r: r[4])
    days = sorted({r[4].date() for r in rows})
    table = {}
    for i, d in enumerate(days):
        load = [r for r in rows if r[4].date() == d]
        if i > 0:
            times = [v[1] for v in table.values() if v[1] is not None]
            m = max(times) if times else dt.datetime(1900, 1, 1)
            lo = m - dt.timedelta(days=lookback_days)
            load = [r for r in load if r[1] is not None and r[1] >= lo]
        for r in sorted(load, key=lambda r: r[4]):
            table[r[0]] = r
    return sorted(table.values(), key=lambda r: r[0])


def order_rows(spark, folder):
    df = RawTables(spark, folder)["order_transactions"].select(*replay.REPLAY_COLUMNS)
    return df, [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("lookback", [0, 3])
def test_bulk_replay_matches_load_by_load(spark, odd, lookback):
    df, rows = order_rows(spark, odd)
    got = sorted((tuple(r) for r in replay.replay(df, lookback).collect()), key=lambda r: r[0])
    assert got == brute_replay(rows, lookback)


def test_marks_may_fall(spark):
    t = dt.datetime
    # Made-up landings over five days; order 2 lands again with an earlier order time.
    rows = [
        (1, t(2024, 1, 1, 10), "completed", None, t(2024, 1, 1, 12)),
        (2, t(2024, 1, 1, 11), None, None, t(2024, 1, 1, 13)),
        (3, None, "canceled", None, t(2024, 1, 1, 14)),
        (2, t(2024, 1, 1, 9), "completed", None, t(2024, 1, 2, 8)),
        (4, t(2024, 1, 2, 20), "completed", None, t(2024, 1, 3, 1)),
        (5, t(2023, 12, 20), "failed", None, t(2024, 1, 4, 2)),
        (6, None, "completed", None, t(2024, 1, 4, 3)),
        (1, t(2024, 1, 1, 10), "canceled", None, t(2024, 1, 6, 3)),
        (4, t(2024, 1, 2, 20), "completed", None, t(2024, 1, 6, 4)),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, order_datetime timestamp_ntz, "
                               "order_status string, total_amount decimal(10,2), "
                               "ingested_at timestamp_ntz")
    for lookback in (0, 3):
        got = replay.replay(df, lookback)
        assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == \
            brute_replay(rows, lookback)


@pytest.mark.parametrize("seed", range(4))
def test_any_landings_match_load_by_load(spark, seed):
    """Invented orders that land again and again, with times that jump back and forth and sometimes lack."""
    rng, start = random.Random(seed), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        landed = start + dt.timedelta(days=rng.randrange(40), seconds=i)
        time = None if rng.random() < 0.05 else landed + dt.timedelta(days=rng.choice([0, 0, -1, -2, -5, -20, 3]))
        rows.append((rng.randrange(60), time, rng.choice(["completed", None]), None, landed))
    df = spark.createDataFrame(rows, "order_id bigint, order_datetime timestamp_ntz, order_status string, total_amount decimal(10,2), "
                                     "ingested_at timestamp_ntz")
    want = brute_replay(rows, 3)
    assert sorted((tuple(r) for r in replay.replay(df, 3).collect()), key=lambda r: r[0]) == want
    store = TableStore(spark, fresh_dir(spark, "landings-test"))
    in_steps = replay.run_daily_loads(spark, store, df, loads_per_commit=15)
    assert sorted((tuple(r) for r in in_steps.collect()), key=lambda r: r[0]) == want


def test_restart_resumes_and_skips_committed_loads(spark, tiny):
    df, rows = order_rows(spark, tiny)
    expected = brute_replay(rows, 3)
    root = fresh_dir(spark, "restart-test")
    # first run stops after 4 loads, committing one load at a time, then 60 more at once
    replay.run_daily_loads(spark, TableStore(spark, root), df, max_loads=4, loads_per_commit=1)
    replay.run_daily_loads(spark, TableStore(spark, root), df, max_loads=60)
    # a stop during a write: a staged folder that is never committed
    store = TableStore(spark, root)
    store.stage(replay.TARGET, spark.createDataFrame([], df.schema))
    # restart from a new process view of the store: resumes after the last committed load
    store = TableStore(spark, root)
    first_pending = store.mark(replay.TARGET).split("|")[0]
    assert first_pending
    final = replay.run_daily_loads(spark, store, df, loads_per_commit=200)
    assert sorted((tuple(r) for r in final.collect()), key=lambda r: r[0]) == expected
    # a rerun finds nothing pending and leaves the table unchanged
    version = TableStore(spark, root).version(replay.TARGET)
    again = replay.run_daily_loads(spark, TableStore(spark, root), df)
    assert TableStore(spark, root).version(replay.TARGET) == version
    assert sorted((tuple(r) for r in again.collect()), key=lambda r: r[0]) == expected


def test_lookback_audit_lists_only_wrong_orders(spark, tiny):
    from ladle import jobs
    audit = jobs.lookback_loss_audit(spark, tiny).collect()
    for r in audit:
        assert r.kept_lb0 != r.latest_ingested_at or r.kept_lb3 != r.latest_ingested_at


def brute_keyed(rows, key_i, ts_i, ing_i, lookback_days):
    """Plain-Python daily loads for any key and time column."""
    rows = sorted(set(rows), key=lambda r: r[ing_i])
    days = sorted({r[ing_i].date() for r in rows})
    table = {}
    for i, d in enumerate(days):
        load = [r for r in rows if r[ing_i].date() == d]
        if i > 0:
            times = [v[ts_i] for v in table.values() if v[ts_i] is not None]
            m = max(times) if times else dt.datetime(1900, 1, 1)
            load = [r for r in load if r[ts_i] is not None and r[ts_i] >= m - dt.timedelta(days=lookback_days)]
        for r in sorted(load, key=lambda r: r[ing_i]):
            table[r[key_i]] = r
    return sorted(table.values(), key=lambda r: r[key_i])


@pytest.mark.parametrize("table,key,ts,lookback", [
    ("support_tickets", "ticket_id", "opened_datetime", 3),
    ("order_status_logs", "log_id", "status_datetime", 0),
])
def test_daily_loads_of_other_facts(spark, odd, table, key, ts, lookback):
    df = RawTables(spark, odd)[table]
    cols = df.columns
    got = replay.after_daily_loads(df, key, ts, lookback)
    want = brute_keyed([tuple(r) for r in df.collect()], cols.index(key), cols.index(ts),
                       cols.index("ingested_at"), lookback)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[cols.index(key)]) == want


def test_marts_kept_current_equal_full_builds(spark, tiny):
    from ladle import jobs
    for name in ("mart_order_driver", "mart_campaign_monthly"):
        full = getattr(jobs, name)(spark, tiny)
        kept = getattr(jobs, "mart_order_driver_incremental" if name == "mart_order_driver" else "campaign_monthly_incremental")(spark, tiny)
        assert kept.columns == full.columns
        assert in_order(kept) == in_order(full)


def test_lookback_audit_matches_brute_force(spark, odd):
    from ladle import jobs
    df, rows = order_rows(spark, odd)
    truth = {r[0]: r[4] for r in sorted(set(rows), key=lambda r: r[4])}
    lb0 = {r[0]: r[4] for r in brute_replay(rows, 0)}
    lb3 = {r[0]: r[4] for r in brute_replay(rows, 3)}
    want = sorted((k, t, lb0.get(k), lb3.get(k)) for k, t in truth.items()
                  if lb0.get(k) != t or lb3.get(k) != t)
    got = sorted(tuple(r) for r in jobs.lookback_loss_audit(spark, odd).collect())
    assert got == want
