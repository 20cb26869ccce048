"""Case mapping, merged text feeds and the approximate visitor count."""

import duckdb

from tests.compare import data_root, job
from tests.tables import write_table


def _lines(spark, root):
    rows = spark.read.parquet(f"{root}/text_lines.parquet").select("seq", "line").distinct().collect()
    return {r["seq"]: r["line"] for r in rows if r["line"] is not None}


def test_case_chain_uses_full_case_mapping(spark):
    root = data_root("odd")
    want = {s: line.upper().lower() for s, line in _lines(spark, root).items()}
    got = {r["seq"]: r["text"] for r in job("case_chain")(spark, root).collect()}
    assert got == want


def test_case_chain_sharp_s(spark, tmp_path):
    # made-up lines for the test
    write_table(tmp_path, "text_lines", [(1, 0, "Straße İ ǅ"), (2, 0, "")])
    got = {r["seq"]: r["text"] for r in job("case_chain")(spark, str(tmp_path)).collect()}
    assert got == {1: "Straße İ ǅ".upper().lower(), 2: ""}
    assert got[1].startswith("strasse")


def test_connect_map(spark):
    root = data_root("sf0.001")
    lines = _lines(spark, root)
    levels = {r["seq"]: r["vc"] for r in spark.read.parquet(f"{root}/gauge_readings.parquet").collect()
              if r["vc"] is not None}
    want = {**{s: t.upper() for s, t in lines.items()}, **{s: str(v) for s, v in levels.items()}}
    got = {r["seq"]: r["text"] for r in job("connect_map")(spark, root).collect()}
    assert got == want


def test_unique_visitors_approx_within_bounds(spark):
    for sf in ("sf0.01", "odd"):
        root = data_root(sf)
        exact = dict(duckdb.sql(
            f"SELECT ts - ts % 86400000, count(DISTINCT user_name) FROM '{root}/pageviews.parquet' "
            "GROUP BY 1").fetchall())
        got = {r["day_start"]: r["uv_est"] for r in job("unique_visitors_approx")(spark, root).collect()}
        assert set(got) == set(exact)
        for day, n in exact.items():
            if n < 100:
                assert got[day] == n
            assert abs(got[day] - n) <= 0.05 * n
