"""Reading the test tables and comparing rows with DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("fire_calls", "city_features", "feed_lines", "demand_samples", "forecast_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, digits))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x, digits) for x in v))
    if hasattr(v, "isoformat"):
        return (4, str(v)[:19])
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return (2, round(float(v), digits))
    return (5, str(v))


def rows_of_spark(df, digits: int = 6):
    return sorted(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(spark_df, con, sql: str, digits: int = 6):
    """Spark result and DuckDB result are the same multiset of rows."""
    got = rows_of_spark(spark_df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
