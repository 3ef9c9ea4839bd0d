"""Point-in-time version lookup against a brute-force scan of the versions."""

from __future__ import annotations

import datetime as dt

from ladle.operators.temporal import attach_version

t = dt.datetime
# Made-up versions and events for the test.
VERSIONS = [  # key, sk, start, end
    (1, "a1", t(2024, 1, 1), t(2024, 5, 1)), (1, "a2", t(2024, 5, 1), t(9999, 12, 31)),
    (2, "b1", t(2024, 3, 1), t(9999, 12, 31)),
]
EVENTS = [  # id, key, ts
    (10, 1, t(2024, 2, 1)), (11, 1, t(2024, 5, 1)), (12, 1, t(2023, 12, 1)), (13, 1, None),
    (14, 2, t(2024, 2, 28)), (15, 3, t(2024, 6, 1)), (16, None, t(2024, 6, 1)),
    (17, 2, t(2024, 3, 1)),
]


def brute(half_open: bool, fallback: bool):
    out = []
    for eid, k, ts in EVENTS:
        vs = [v for v in VERSIONS if v[0] == k]
        hit = [v for v in vs if ts is not None and v[2] <= ts and (ts < v[3] if half_open else ts <= v[3])]
        if hit:
            out += [(eid, v[1], False) for v in hit]
        elif fallback and vs:
            out.append((eid, min(vs, key=lambda v: v[2])[1], True))
        else:
            out.append((eid, None, True))
    return sorted(out, key=str)


def run(spark, half_open, fallback):
    ev = spark.createDataFrame(EVENTS, "id int, key bigint, ts timestamp_ntz")
    ve = spark.createDataFrame(VERSIONS, "key bigint, sk string, s timestamp_ntz, e timestamp_ntz")
    got = attach_version(ev, ve, key="key", ts="ts", carry={"sk": "sk"}, flag="miss",
                         half_open=half_open, fallback_earliest=fallback, start="s", end="e")
    return sorted(((r.id, r.sk, r.miss) for r in got.collect()), key=str)


def test_inclusive_with_fallback(spark):
    assert run(spark, False, True) == brute(False, True)


def test_half_open_without_fallback(spark):
    assert run(spark, True, False) == brute(True, False)
