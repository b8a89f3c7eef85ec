"""Shared fixtures: one local Spark session, the table folders, and a DuckDB runner."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from spotcast.session import build_session

TABLES = ["sightings", "enriched_log", "sighting_lines", "scanner_feed", "weather_cache",
          "weather_responses", "species", "rarity"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(master="local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                                     "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


_DUCK_CACHE: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with the tables of ``base_dir`` loaded as DuckDB tables.

    Tables are copied into memory: DuckDB answers NaN tests on Parquet-backed
    views from column statistics, which miss NaN values.
    """
    con = _DUCK_CACHE.get(base_dir)
    if con is None:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
        _DUCK_CACHE[base_dir] = con
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _cell(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, Decimal):
        return float(v)
    return v


def _order(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]], rel: float = 1e-9) -> None:
    """The Spark result equals ``expected`` as a multiset of rows, floats within ``rel``.

    Null and NaN stay distinct: rows are compared as collected, not via pandas.
    """
    columns, rows = expected
    assert spark_df.columns == columns
    a = sorted((tuple(_cell(v) for v in r) for r in spark_df.collect()), key=_order)
    b = sorted((tuple(_cell(v) for v in r) for r in rows), key=_order)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
