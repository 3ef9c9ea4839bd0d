"""Shared fixtures: one local Spark session and the sample landing folders."""

from __future__ import annotations

import os

import pytest

from ladle.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[8]", app_name="ladle-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def rows(df, order=None):
    """Collected rows as sorted tuples (NULL-safe ordering)."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))
