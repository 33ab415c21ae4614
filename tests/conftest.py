"""Shared fixtures: one local Spark session, data folders, and a DuckDB cross-check."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import SparkConf

from strata.session import build_session

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
RAW_TABLES = ("consumption_panel", "happiness_snapshot", "specific_deaths", "catalog_commits",
              "registration_areas", "publish_log")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    conf = {"spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g"}
    if not SparkConf().contains("spark.checkpoint.dir"):
        conf["spark.checkpoint.dir"] = f"{scratch}/checkpoints"
    session = build_session("local[4]", "strata-tests", shuffle_partitions=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA_DIR / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(DATA_DIR / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(DATA_DIR / "odd")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], Counter]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in RAW_TABLES:
        path = Path(source_dir) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def assert_same_as_sql(df, sql: str, source_dir: str):
    names, expected = duck_rows(sql, source_dir)
    assert df.columns == names
    actual = rows_of_spark(df)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
