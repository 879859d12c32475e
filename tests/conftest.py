"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparison helper.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Row

from gridspark.session import local_session

TABLES = (
    "games", "team_stats", "player_stats", "rankings", "drives", "recruiting_teams", "records",
    "stats_season", "player_returning", "talent", "api_responses", "advanced_stats",
)


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="gridspark-tests-")
    s = local_session(cores=4, shuffle_partitions=4, app="gridspark-tests", checkpoint_dir=ckpt)
    s.sparkContext.setCheckpointDir(ckpt)
    yield s


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def norm(v, digits: int = 6):
    """A hashable, order-insensitive normal form of a collected value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, Row):
        return tuple(sorted((str(k), norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(root: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def assert_same(df, root: str, sql: str) -> None:
    names, expected = duck_rows(root, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )


def read_sql(module_file: str, name: str) -> str:
    with open(os.path.join(os.path.dirname(module_file), f"{name}.sql")) as f:
        return f.read()
