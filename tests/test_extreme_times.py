"""Windowed reports count clicks whose time no timestamp can hold."""

import pytest

from eventide.plans import windows
from tests.tables import clicks

FAR = 10 ** 17


@pytest.mark.parametrize("job, size, slide", [
    ("url_view_count", 10_000, 10_000), ("url_view_count_sliding", 10_000, 5_000), ("window_user_report", 10_000, 10_000),
    ("window_total_count", 10_000, 10_000), ("user_sliding_count", 8_000, 5_000), ("unique_visitors", 10_000, 10_000),
    ("pv_per_uv", 10_000, 10_000), ("hourly_url_report", 3_600_000, 3_600_000)])
def test_windows_hold_far_times(spark, tmp_path, job, size, slide):
    times = [FAR + 3_500, -FAR - 1, 4_999]
    root = clicks(tmp_path, [(i, "u", "/a", t, 1000) for i, t in enumerate(times)])
    got = {(r["stt"], r["edt"]) for r in getattr(windows, job)(spark, root).collect()}
    starts = [start for t in times for start in range(t // slide * slide, t - size, -slide)]
    assert got == {(start, start + size) for start in starts}


def test_user_counts_hold_far_times(spark, tmp_path):
    root = clicks(tmp_path, [(1, "u", "/a", FAR, 1000), (2, "u", "/a", -FAR, 1000)])
    assert [tuple(r) for r in windows.window_user_count(spark, root).collect()] == [("u", 1)] * 2
