"""Shared fixtures: one local Spark session and helpers comparing results with DuckDB SQL."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = [
    "hse_respondents",
    "hse_item_export",
    "k_indresp",
    "l_indresp",
    "n_indresp",
    "gsgb_sheet_cells",
    "codebook",
    "risk_scores",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="stratum-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stratum-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duckdb_rows(sql: str, directory: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=6):
    """A value both engines agree on; floats are rounded only where they serve as keys."""
    import datetime as _dt

    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v if digits is None else round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_matches_sql(df, sql: str, directory: str, keys: list[str], rel: float = 1e-6) -> None:
    """Spark result equals the DuckDB result row for row, matched on keys, floats within tolerance."""
    cols, rows = duckdb_rows(sql, directory)
    spark_rows = [r.asDict() for r in df.collect()]
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    expected = {tuple(_norm(dict(zip(cols, r))[k]) for k in keys): dict(zip(cols, r)) for r in rows}
    actual = {tuple(_norm(r[k]) for k in keys): r for r in spark_rows}
    assert len(spark_rows) == len(actual), "duplicate keys in Spark result"
    assert set(actual) == set(expected), (sorted(set(actual) ^ set(expected), key=str)[:10])
    for key, row in actual.items():
        exp = expected[key]
        for c in cols:
            assert _close(_norm(row[c], None), _norm(exp[c], None), rel=rel), (key, c, row[c], exp[c])
