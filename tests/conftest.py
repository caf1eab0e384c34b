from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

EXPORT_TABLES = ("ticket_rows", "line_rows", "item_tallies", "expense_rows")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillpark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def tmp_folder(scratch) -> str:
    return tempfile.mkdtemp(prefix="case-", dir=scratch)


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def rows_equal(got, want, *, ordered: bool = False) -> None:
    """Assert two row lists are equal; numbers compared with a tiny relative tolerance."""
    import datetime
    import decimal
    import math

    def norm(v):
        if isinstance(v, bool) or v is None:
            return v
        if isinstance(v, (decimal.Decimal, int, float)):
            return float(v)
        if isinstance(v, (datetime.date, datetime.datetime)):
            return v.isoformat()
        return v

    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    g = [tuple(norm(v) for v in r) for r in got]
    w = [tuple(norm(v) for v in r) for r in want]
    if not ordered:
        g, w = sorted(g, key=key), sorted(w, key=key)
    assert len(g) == len(w), f"{len(g)} rows != {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
