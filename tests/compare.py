"""Result comparison for tests: rows as multisets, numbers with a tolerance."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return _norm(float(value), digits)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v), digits) for v in value.toArray())
    return value


def normalise(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def assert_same_rows(spark_rows, sql_rows, digits: int = 9, context: str = "") -> None:
    """Equal as multisets; floats equal within a relative ``10**-digits``.

    Rows are paired after sorting on a coarse rounding, then compared with the
    tolerance, so values near a rounding boundary still pair up.
    """
    def keyed(rows):
        out = []
        for row in rows:
            exact = tuple(_norm(v, 17) for v in row)
            coarse = tuple(_norm(v, 5) for v in row)
            out.append(((repr(coarse), repr(exact)), exact))
        return [exact for _, exact in sorted(out, key=lambda kv: kv[0])]

    rel = 10.0 ** (-digits)
    exact_a, exact_b = keyed(spark_rows), keyed(sql_rows)
    if len(exact_a) == len(exact_b) and all(_close(x, y, rel) for x, y in zip(exact_a, exact_b)):
        return
    a = normalise(spark_rows, digits)
    b = normalise(sql_rows, digits)
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    raise AssertionError(
        f"{context}: {len(a)} rows from Spark, {len(b)} from SQL; "
        f"only in Spark {only_a}; only in SQL {only_b}"
    )


def check_against_sql(spark_df, con, sql: str, digits: int = 9, context: str = "") -> int:
    """Compare a DataFrame with SQL by column name; returns the row count."""
    rel = con.sql(sql)
    cols = list(rel.columns)
    assert sorted(spark_df.columns) == sorted(cols), f"{context}: columns {spark_df.columns} vs {cols}"
    spark_rows = spark_df.select(*cols).collect()
    sql_rows = rel.fetchall()
    assert_same_rows(spark_rows, sql_rows, digits, context)
    return len(sql_rows)
