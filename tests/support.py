"""Helpers shared by the tests: DuckDB views over a table folder and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "token_transfers", "token_catalog", "bridge_address_book", "hourly_prices",
    "briefing_requests", "model_responses", "briefing_archive", "registry_logs",
]


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v) if not v.is_nan() else None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, "" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        return False
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], exact_decimals: bool = False):
    """Rows equal as multisets; floats and decimals compared to 1e-9 relative."""
    a = sorted((tuple(_canon(x) for x in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_canon(x) for x in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        assert all(_close(x, y) for x, y in zip(ra, re_)), f"\n got  {ra}\n want {re_}"
    if exact_decimals:
        da = sorted(tuple(str(x) for x in r) for r in actual)
        de = sorted(tuple(str(x) for x in r) for r in expected)
        diff = [(x, y) for x, y in zip(da, de) if x != y]
        assert not diff, f"first exact difference:\n got  {diff[0][0]}\n want {diff[0][1]}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
