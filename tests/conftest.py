from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from sentinela.sources import schemas


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="sentinela-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("sentinela-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(root: str, scale: str) -> str:
    return os.path.join(root, scale)


def duck(tables: str, folders: bool = False) -> duckdb.DuckDBPyConnection:
    """DuckDB with every clinical table of ``tables`` (files, or folders of files) as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet{'/*.parquet' if folders else ''}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same(spark_df, duck_rows, ordered: bool = False):
    got = normalize([tuple(r) for r in spark_df.collect()], ordered)
    want = normalize(duck_rows, ordered)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
