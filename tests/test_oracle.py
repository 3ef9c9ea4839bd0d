"""Each job with a DuckDB statement returns the same rows as that statement, load times aside."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from ladle import jobs
from ladle.plans.oracle import oracle_queries
from ladle.sources.raw import RAW_TABLES

STATEMENTS = oracle_queries()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, path)
    expected, cols = duck_rows(path, STATEMENTS[name])
    assert cols == df.columns
    kept = [i for i, c in enumerate(cols) if c != "dwh_load_dt"]
    got = _sorted([r[i] for i in kept] for r in df.collect())
    want = _sorted([r[i] for i in kept] for r in expected)
    assert len(got) == len(want)
    diffs = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diffs, diffs[:3]
