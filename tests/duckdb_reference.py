"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("insurance_claims", "member_charges", "extract_files", "claim_extract_lines", "extract_send_log")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row
    )


def same_value(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (float, int, decimal.Decimal)) and isinstance(b, (float, int, decimal.Decimal)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        return a == b
    return a == b


def assert_matches(spark_df, data_dir: str, sql: str, rel=1e-9):
    """Rows of ``spark_df`` equal the SQL's rows, order ignored, floats within ``rel``."""
    names, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        assert all(same_value(x, y, rel) for x, y in zip(a, e)), (a, e)
