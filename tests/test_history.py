"""Type-2 history: bulk replay against a brute-force replay, incremental runs, idempotence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ladle.functions.expressions import ntz
from ladle.operators.history import effective_ranges, scd2_apply, scd2_history

T1, T2, T3 = dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1, 3, 0, 0, 500000), dt.datetime(2024, 10, 1, 1, 30)
SCHEMA = "k bigint, since date, a string, b string, note string, extracted_at timestamp_ntz"
D = dt.date(2024, 1, 15)

# Made-up master extracts covering: untracked change, NULL appearing and disappearing,
# a key missing from one extract then returning unchanged or changed, exact repeats,
# and a key first seen in the last extract.
EXTRACTS = [
    (1, D, "x", "p", "n1", T1), (1, D, "x", "p", "n2", T2), (1, D, "y", "p", "n2", T3),
    (2, D, "x", None, "n", T1), (2, D, "x", None, "n", T1), (2, D, "x", "q", "n", T2),
    (2, D, "x", None, "n", T3),
    (3, D, "z", "r", "n", T1), (3, D, "z", "r", "n", T3),
    (4, D, "w", "s", "n", T1), (4, D, "v", "s", "n", T3),
    (5, D, "Q", " s", "n", T3),
    (6, D, "x", "p", "n", T2), (6, D, "X", "p", "n", T3),
]


def brute_force(rows):
    """Replay extracts one by one in plain Python."""
    open_v, versions = {}, []
    for ts in sorted({r[5] for r in rows}):
        seen = {}
        for r in rows:
            if r[5] == ts:
                seen[r[0]] = r
        for k, r in seen.items():
            cur = open_v.get(k)
            if cur is None or (cur[2], cur[3]) != (r[2], r[3]):
                if cur is not None:
                    cur[-1] = ts
                v = [k, r[1], r[2], r[3], r[4], ts, None]
                versions.append(v)
                open_v[k] = v
    return sorted((tuple(v) for v in versions), key=str)


def collect(df):
    return sorted((tuple(r) for r in df.select("k", "since", "a", "b", "note", "valid_from",
                                               "valid_to").collect()), key=str)


@pytest.fixture(scope="module")
def extracts(spark):
    return spark.createDataFrame(EXTRACTS, SCHEMA)


def test_bulk_history_matches_replay(extracts):
    hist = scd2_history(extracts, "k", ["a", "b"], ["since", "a", "b", "note"])
    assert collect(hist) == brute_force(EXTRACTS)
    assert hist.select("scd_id").distinct().count() == hist.count()


def test_incremental_runs_match_bulk_and_rerun_changes_nothing(extracts):
    hist = None
    for ts in (T1, T2, T3):
        batch = extracts.where(F.col("extracted_at") == F.lit(ts).cast("timestamp_ntz"))
        stamp = ntz(ts.strftime("%Y-%m-%d %H:%M:%S.%f"))
        hist = scd2_apply(hist, batch, "k", ["a", "b"], ["since", "a", "b", "note"], stamp)
        hist = hist.cache()
    assert collect(hist) == brute_force(EXTRACTS)
    bulk = scd2_history(extracts, "k", ["a", "b"], ["since", "a", "b", "note"])
    assert sorted(r.scd_id for r in hist.collect()) == sorted(r.scd_id for r in bulk.collect())
    again = scd2_apply(hist, extracts.where(F.col("extracted_at") == F.lit(T3).cast("timestamp_ntz")),
                       "k", ["a", "b"], ["since", "a", "b", "note"], ntz("2024-10-01 01:30:00"))
    assert collect(again) == collect(hist)


def test_effective_ranges_tile_time(extracts):
    dim = effective_ranges(scd2_history(extracts, "k", ["a", "b"], ["since", "a", "b", "note"]),
                           "k", "since", "sk")
    by_key = {}
    for r in dim.collect():
        by_key.setdefault(r.k, []).append((r.effective_start, r.effective_end))
    for spans in by_key.values():
        spans.sort()
        assert spans[0][0] == dt.datetime(2024, 1, 15)
        assert spans[-1][1] == dt.datetime(9999, 12, 31)
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 == s2
