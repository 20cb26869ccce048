"""Reports over gauges and clicks against plain loops, with a hot key cut into
many ranges. All rows are made up for these tests."""

import collections
import itertools
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from eventide.plans import gauge_reports, shop_reports
from tests.tables import clicks, write_table

HOUR, DAY = 3_600_000, 86_400_000


def by_key(df, *columns):
    return {tuple(r[c] for c in columns): r for r in df.collect()}


def test_episodes_cross_ranges(spark, tmp_path):
    draw = random.Random(1)
    rows = [(i, draw.choice(["hub", "hub", "hub", "a"]), draw.choice([5, 5, 50, 51, None]), i, i) for i in range(500)]
    rows += [(500 + i, "hub", 99, i, i) for i in range(300)]  # one episode longer than any range
    write_table(tmp_path, "gauge_readings", rows + rows[::5])
    write_table(tmp_path, "control_lines", [(100, 1, "limit", "30"), (101, 1, "limit", "x"), (200, 1, "limit", None)])
    want, open_ = [], {}
    for seq, sensor, level, *_ in rows:
        limit = 30 if 100 < seq <= 200 else 10
        if level is None:
            continue
        if abs(limit - level) < limit:
            if sensor in open_:
                want.append((sensor, *open_.pop(sensor), True))
        else:
            first, _, n, low, high = open_.get(sensor, (seq, 0, 0, level, level))
            open_[sensor] = (first, seq, n + 1, min(low, level), max(high, level))
    want += [(sensor, *e, False) for sensor, e in open_.items()]
    got = gauge_reports.gauge_alarm_episodes(spark, str(tmp_path), n_buckets=20)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert max(w[3] for w in want) >= 300


def test_hourly_series_matches_a_loop(spark, tmp_path):
    draw = random.Random(2)
    times = [draw.choice([0, 1, HOUR // 2, 7 * HOUR, 30 * HOUR]) + draw.randrange(-9, 9) * HOUR for _ in range(120)]
    rows = [(i, draw.choice(["hub", "hub", "a"]), draw.choice([0, 7, 400, 401, -1, None]), t, i) for i, t in enumerate(times)]
    write_table(tmp_path, "gauge_readings", rows + rows[::6])
    held, seen = collections.defaultdict(lambda: [0, 0]), collections.Counter()
    for sensor in ("hub", "a"):
        own = sorted((t, i, v) for i, s, v, t, _ in rows if s == sensor and v is not None and 0 <= v <= 400)
        for (t, _, level), (until, *_) in itertools.pairwise([*own, (own[-1][0] + DAY, 0, 0)]):
            seen[sensor, t // HOUR * HOUR] += 1
            until = min(until, t + DAY)
            while t < until:
                end = min(until, t // HOUR * HOUR + HOUR)
                held[sensor, t // HOUR * HOUR][0] += end - t
                held[sensor, t // HOUR * HOUR][1] += (end - t) * level
                t = end
    got = by_key(gauge_reports.gauge_hourly_series(spark, str(tmp_path), n_buckets=12), "sensor_id", "hour_start")
    assert {k: (r["covered_ms"], r["readings"]) for k, r in got.items()} == {k: (ms, seen[k]) for k, (ms, _) in held.items()}
    assert all(r["level"] == pytest.approx(held[k][1] / held[k][0]) for k, r in got.items())


def test_hourly_series_at_the_ends_of_time(spark, tmp_path):
    last, first = 2 ** 63 - 1, -(2 ** 63)
    write_table(tmp_path, "gauge_readings", [(1, "a", 5, last, 1), (2, "b", 5, first, 1), (3, "c", 5, last - 2 * HOUR, 1)])
    got = gauge_reports.gauge_hourly_series(spark, str(tmp_path)).collect()
    assert all(first <= r["hour_start"] <= last - HOUR + 1 for r in got)
    assert {r["sensor_id"] for r in got} == {"b", "c"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_median(spark, scale):
    root, cut = os.path.join(os.environ["TEST_DATA_DIR"], scale), gauge_reports.FORECAST_DAY
    forecast = by_key(gauge_reports.level_forecast(spark, root), "sensor_id", "hour_start")
    readings = gauge_reports.sound_readings(spark, root).where(F.col("ts") < cut + DAY).collect()
    past = collections.defaultdict(list)
    for r in readings:
        if r["ts"] < cut:
            past[r["sensor_id"]].append(r["vc"])
    assert set(forecast) == {(s, cut + h * HOUR) for s in past for h in range(24)}
    assert all(0 <= r["level"] <= 400 for r in forecast.values())
    pairs = [(abs(r["vc"] - forecast[r["sensor_id"], r["ts"] // HOUR * HOUR]["level"]),
              abs(r["vc"] - statistics.median(past[r["sensor_id"]])))
             for r in readings if r["ts"] >= cut and r["sensor_id"] in past]
    own, plain = map(sum, zip(*pairs))
    assert own <= 0.7 * plain, own / plain


def test_forecast_ignores_the_future(spark, tmp_path):
    cut = gauge_reports.FORECAST_DAY
    write_table(tmp_path, "gauge_readings", [(1, "a", 40, cut - 1, 1), (2, "a", 400, cut, 1), (3, "b", 1, cut + 5, 1)])
    got = gauge_reports.level_forecast(spark, str(tmp_path)).collect()
    assert len(got) == 24 and all(r["level"] == pytest.approx(40) for r in got)


def test_funnel_matches_a_loop_per_user(spark, tmp_path):
    draw = random.Random(3)
    pages = ["/item/1", "/item/2?x=1", "/basket", "/checkout", "/checkout/confirm", "/", "/basket ", None]
    rows = [(i, draw.choice(["guest"] * 8 + ["Ann", "Bob", "Eve", None]), draw.choice(pages),
             draw.randrange(-2 * DAY, 3 * DAY) // 1000 * 1000) for i in range(600)]
    rows.append((999, "Lone", "/", 9 * DAY))
    reached = collections.defaultdict(int)
    for seq, user, url, ts in sorted(rows, key=lambda r: (r[3], r[0])):
        if user is not None and url is not None:
            page = url.split("?")[0]
            stage = 1 if page.startswith("/item/") else {"/basket": 2, "/checkout": 3, "/checkout/confirm": 4}.get(page, 0)
            reached[ts // DAY, user] += stage == reached[ts // DAY, user] + 1
    days = {d for d, _ in reached}
    want = {(d, s): sum(r >= s for (e, _), r in reached.items() if e == d) for d in days for s in range(1, 5)}
    got = by_key(shop_reports.checkout_funnel_daily(spark, clicks(tmp_path, rows + rows[::4]), n_buckets=40), "day", "stage")
    assert {k: r["users"] for k, r in got.items()} == want and want[9, 1] == 0


def test_items_together_with_a_user_who_saw_everything(spark, tmp_path):
    draw = random.Random(4)
    seen = {f"u{i}": draw.sample(range(60), 6) for i in range(40)} | {"guest": range(60)}
    rows = [(i, user, f"/item/{item:02d}" + draw.choice(["", "?a=\n1"]), i)
            for i, (user, item) in enumerate((u, item) for u, items in seen.items() for item in items)]
    rows += [(9000, "guest", "/item/7x", 1), (9001, "guest", "/item/", 1), (9002, None, "/item/1", 1), (9003, "x", "/item/5\n", 1)]
    common = collections.Counter(p for items in seen.values() for p in itertools.permutations([f"{i:02d}" for i in items], 2))
    want = []
    for item in {a for a, _ in common}:
        others = sorted((-n, b) for (a, b), n in common.items() if a == item)[:10]
        want += [(item, rank, other, -n) for rank, (n, other) in enumerate(others, 1)]
    got = shop_reports.items_viewed_together(spark, clicks(tmp_path, rows + rows[:50]), items_per_part=7)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
