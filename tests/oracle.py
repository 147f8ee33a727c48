"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("inventory_daily", "sku_master", "store_master", "holiday_calendar", "inventory_months", "forecast_log")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(data: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(a, b, tol=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if math.isnan(x) and math.isnan(y):
                continue
            if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                return False
        elif x != y:
            return False
    return True


def compare(sdf, sql: str, data: str, ordered: bool = False, tol: float = 1e-6):
    """Return a list of differences (empty when the results agree)."""
    cols = sdf.columns
    spark_rows = [tuple(_norm(v) for v in r) for r in sdf.collect()]
    con = duck(data)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    duck_rows = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    problems = []
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} duckdb {dcols}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}")
    if not ordered:
        spark_rows.sort(key=_key)
        duck_rows.sort(key=_key)
    for i, (x, y) in enumerate(zip(spark_rows, duck_rows)):
        if not rows_equal(x, y, tol):
            problems.append(f"row {i}: spark {x} duckdb {y}")
            if len(problems) > 5:
                break
    return problems
