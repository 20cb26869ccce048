"""Small worked cases of the shop's original jobs (made-up rows)."""

from tests.compare import job
from tests.tables import clicks, write_table

WINDOW_CLICKS = [(1, "Tom", "/home", 1000), (2, "Tom", "/cart", 4000), (3, "Li4", "/home", 9999),
                 (4, "Tom", "/home", 10000), (5, "Tom", "/pay", 19000), (5, "Tom", "/pay", 19000)]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_click_windows(spark, tmp_path):
    root = clicks(tmp_path, WINDOW_CLICKS)
    assert rows(job("url_view_count")(spark, root), "url", "stt", "cnt") == [
        ("/cart", 0, 1), ("/home", 0, 2), ("/home", 10000, 1), ("/pay", 10000, 1)]
    assert rows(job("window_user_count")(spark, root), "user_name", "cnt") == [
        ("Li4", 1), ("Tom", 2), ("Tom", 2)]
    assert rows(job("pv_per_uv")(spark, root), "stt", "pv", "uv", "ratio") == [
        (0, 3, 2, 1.5), (10000, 2, 1, 2.0)]
    tom = [r for r in rows(job("user_sliding_count")(spark, root), "user_name", "stt", "cnt")
           if r[0] == "Tom"]
    assert [(s, c) for _, s, c in tom] == [(-5000, 1), (0, 2), (5000, 1), (10000, 1), (15000, 1)]
    assert rows(job("user_sessions")(spark, root), "user_name", "stt", "edt", "cnt") == [
        ("Li4", 9999, 17999, 1), ("Tom", 1000, 18000, 3), ("Tom", 19000, 27000, 1)]
    assert rows(job("first_click")(spark, root), "user_name", "url", "ts") == [
        ("Li4", "/home", 9999), ("Tom", "/home", 1000)]


def test_session_boundary(spark, tmp_path):
    root = clicks(tmp_path, [(1, "u", "/", 0), (2, "u", "/", 8000), (3, "u", "/", 16001)])
    assert rows(job("user_sessions")(spark, root), "stt", "edt", "cnt") == [
        (0, 16000, 2), (16001, 24001, 1)]


def test_late_data(spark, tmp_path):
    ts = [1000, 12000, 2000, 3000, 22000, 23000, 4000]
    root = clicks(tmp_path, [(i + 1, "u", "/", t) for i, t in enumerate(ts)])
    assert rows(job("late_window_counts")(spark, root), "stt", "cnt") == [(0, 3), (10000, 1), (20000, 2)]
    assert rows(job("late_rows")(spark, root), "seq", "ts", "stt", "cnt") == [(7, 4000, 0, 1)]
    audit = job("late_data_audit")(spark, root).first()
    assert (audit["on_time"], audit["late"], audit["too_late"]) == (4, 2, 1)


def test_count_windows(spark, tmp_path):
    root = clicks(tmp_path, [(i + 1, "u", "/", i) for i in range(10)])
    assert rows(job("count_window_sliding")(spark, root), "n", "cnt") == [(3, 3), (6, 5), (9, 5)]
    assert rows(job("count_window_all")(spark, root), "n", "cnt", "users") == [(5, 5, 1), (10, 10, 1)]
    assert rows(job("count_window_tumbling")(spark, root), "g", "first_ts", "last_ts") == [
        (1, 0, 4), (2, 5, 9)]


def _sensor(tmp_path, arrivals=None):
    levels = [30, 10, 11, 30, 4]
    arrivals = arrivals or [i * 1000 for i in range(5)]
    write_table(tmp_path, "gauge_readings",
                [(i + 1, "s1", v, 100 + i, arrivals[i]) for i, v in enumerate(levels)])
    return str(tmp_path)


def test_one_sensor(spark, tmp_path):
    root = _sensor(tmp_path)
    assert rows(job("rise_alert")(spark, root), "seq", "vc", "prev_vc") == [(3, 11, 10), (4, 30, 11)]
    assert rows(job("running_sum")(spark, root), "seq", "total") == [
        (1, 30), (2, 40), (3, 51), (4, 81), (5, 85)]
    assert rows(job("running_avg")(spark, root), "seq", "mean") == [
        (1, 30.0), (2, 20.0), (3, 17.0), (4, 20.25), (5, 17.0)]
    got = {r["seq"]: r["levels"] for r in job("running_distinct")(spark, root).collect()}
    assert [got[i] for i in range(1, 6)] == [[30], [10, 30], [10, 11, 30], [10, 11, 30], [4, 10, 11, 30]]
    got = {r["seq"]: r["top3"] for r in job("running_top3")(spark, root).collect()}
    assert [got[i] for i in range(1, 6)] == [[30], [30, 10], [30, 10, 11], [11, 30, 30], [11, 30, 30]]


def test_ttl(spark, tmp_path):
    root = _sensor(tmp_path, [0, 1000, 2000, 8000, 9000])
    assert rows(job("rise_alert_ttl")(spark, root), "seq") == [(3,)]


def test_history(spark, tmp_path):
    write_table(tmp_path, "psp_pay_lines", [(1, 0, "o,a"), (2, 0, " o ,b"), (3, 0, "o,w"), (4, 0, "p")])
    got = {r["seq"]: r["history"] for r in job("running_history")(spark, str(tmp_path)).collect()}
    assert got == {1: ["o,a"], 2: ["o,a", " o ,b"], 3: ["o,a", " o ,b", "o,w"], 4: ["p"]}


def test_merges(spark, tmp_path):
    write_table(tmp_path, "click_lines", [(1, 0, "a"), (2, 0, "b"), (3, 0, "a")])
    write_table(tmp_path, "gauge_lines", [(4, 0, "a"), (4, 0, "a")])
    write_table(tmp_path, "text_lines", [(5, 0, "a"), (6, 0, None)])
    got = rows(job("union_streams")(spark, str(tmp_path)), "seq", "source", "text")
    assert got == sorted([(1, "click_lines", "a"), (2, "click_lines", "b"), (3, "click_lines", "a"),
                          (4, "gauge_lines", "a"), (5, "text_lines", "a"), (6, "text_lines", None)],
                         key=lambda r: (r[0], r[1], r[2] or ""))
