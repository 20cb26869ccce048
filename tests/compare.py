"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

OWN_TABLES = ["pageviews", "click_lines", "gauge_readings", "gauge_lines", "control_lines",
              "app_pay_lines", "psp_pay_lines", "text_lines"]


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in OWN_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (3, bytes(v))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, v)
    if hasattr(v, "timestamp"):
        return (4, round(v.timestamp() * 1e6))
    return (5, str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql: str, name: str = "") -> None:
    got = sorted(rows_of_spark(df))
    want = sorted(rows_of_duck(con, sql))
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws)[:5]
        missing = sorted(ws - gs)[:5]
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(want)} expected; "
            f"unexpected {extra}; missing {missing}")


PLAN_MODULES = ["gauge_reports", "history", "shop_reports", "silence", "windows", "sensors", "running", "lateness", "text", "ingest", "routing",
                "payments", "control", "streams", "outputs", "custom", "generate"]


def job(name: str):
    """Find the job function called ``name`` in the plan modules."""
    import importlib
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"eventide.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise KeyError(name)
