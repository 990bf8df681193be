"""Shared fixtures: one local Spark session, the test-table folder and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("readings", "eve_readings", "archives", "day_types", "holiday_days", "climbs", "listing_pages")


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys, next to the scale folders."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="tollway-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tollway-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", checkpoint)
    yield session
    session.stop()


@pytest.fixture()
def tmp_out(tmp_path) -> str:
    return str(tmp_path / "out")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _rounded_select(rel_name: str, schema) -> str:
    cols = []
    for name, typ in schema:
        q = f'"{name}"'
        t = str(typ).upper()
        if t in ("DOUBLE", "FLOAT", "REAL") or t.startswith("DECIMAL"):
            cols.append(f"CAST(round({q}, 6) AS VARCHAR) AS {q}")
        elif "[]" in t:
            cols.append(f"CAST(list_transform({q}, lambda x: round(x, 6)) AS VARCHAR) AS {q}")
        else:
            cols.append(f"CAST({q} AS VARCHAR) AS {q}")
    return f"SELECT {', '.join(cols)} FROM {rel_name}"


def assert_matches_sql(df, tables_dir, sql, columns=None):
    """The Spark result equals the DuckDB oracle as a multiset of rows (doubles to 6 places).

    Both sides are compared inside DuckDB: the Spark rows arrive through Arrow.
    """
    columns = list(columns or df.columns)
    con = duck(tables_dir)
    got = df.select(*columns).toArrow()
    con.register("spark_result", got)
    con.execute(f"CREATE TEMP TABLE oracle_result AS SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) q")
    schema_got = [(r[0], r[1]) for r in con.execute("DESCRIBE spark_result").fetchall()]
    schema_want = [(r[0], r[1]) for r in con.execute("DESCRIBE oracle_result").fetchall()]
    a = _rounded_select("spark_result", schema_got)
    b = _rounded_select("oracle_result", schema_want)
    n_got = con.execute("SELECT count(*) FROM spark_result").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM oracle_result").fetchone()[0]
    assert n_got == n_want, f"{n_got} rows, oracle has {n_want}"
    only_got = con.execute(f"({a}) EXCEPT ALL ({b}) LIMIT 5").fetchall()
    only_want = con.execute(f"({b}) EXCEPT ALL ({a}) LIMIT 5").fetchall()
    assert not only_got and not only_want, f"only in Spark: {only_got}; only in oracle: {only_want}"
