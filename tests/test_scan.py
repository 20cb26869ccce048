"""The bucketed ordered scan against a plain per-key loop, for any number
of buckets, with a hot key, null keys, null values and copies."""

import random

import pytest

from eventide.operators.scan import Running, running
from eventide.operators.top3 import running_top3


def _rows(seed, n=400):
    rnd = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", None, "c"]
    rows, seq = [], 1000
    for _ in range(n):
        seq += rnd.randint(1, 50)
        v = rnd.choice([None, -1, 9999, *range(0, 40)])
        rows.append((seq, rnd.choice(keys), v))
    rows += rnd.sample(rows, 20)  # redelivered copies
    rnd.shuffle(rows)
    return rows


def _expected(rows):
    out = {}
    state = {}
    for seq, k, v in sorted(set(rows)):
        s = state.setdefault(k, {"n": 0, "sum": None, "max": None, "last": None, "found": False,
                                 "list": [], "set": set(), "mx_before": None})
        s["n"] += 1
        prev, found = s["last"], s["found"]
        mx_before = s["max"]
        if v is not None:
            s["sum"] = v if s["sum"] is None else s["sum"] + v
            s["max"] = v if s["max"] is None else max(s["max"], v)
            s["set"].add(v)
        if v is not None:
            s["list"].append(v)
        s["last"], s["found"] = v, True
        out[seq] = (s["n"], s["sum"], s["max"], prev, found, list(s["list"]),
                    sorted(s["set"]), mx_before)
    return out


@pytest.mark.parametrize("n_buckets", [1, 3, 17])
def test_running_matches_loop(spark, n_buckets):
    rows = _rows(n_buckets)
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    got = running(df, ["k"], ["seq"], {
        "n": Running("count"), "s": Running("sum", "v"), "m": Running("max", "v"),
        "p": Running("prev", "v"), "l": Running("list", "v"), "d": Running("set", "v"),
        "mb": Running("max", "v", inclusive=False)}, n_buckets=n_buckets).collect()
    want = _expected(rows)
    assert len(got) == len(want)
    for r in got:
        n, s, m, p, found, lst, st, mb = want[r["seq"]]
        assert (r["n"], r["s"], r["m"], r["p"], r["p_found"], r["l"], r["d"], r["mb"]) == \
            (n, s, m, p, found, lst, st, mb), r["seq"]


def test_global_scan_without_keys(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    got = {r["seq"]: r["n"] for r in running(df, [], ["seq"], {"n": Running("count")},
                                             n_buckets=7).collect()}
    assert sorted(got.values()) == list(range(1, len(set(rows)) + 1))
    assert [got[s] for s in sorted(got)] == list(range(1, len(got) + 1))


def _top3_loop(values):
    lst, out = [], []
    for v in values:
        lst.append(v)
        if len(lst) == 4:
            lst.sort()
            lst.pop(0)
        out.append(list(lst))
    return out


@pytest.mark.parametrize("n_buckets", [1, 4, 13])
def test_running_top3_matches_list_rule(spark, n_buckets):
    rnd = random.Random(n_buckets)
    rows, seq = [], 0
    for _ in range(300):
        seq += rnd.randint(1, 9)
        rows.append((seq, rnd.choice(["hot", "hot", "hot", "x", "y", ""]), rnd.randint(-2, 30)))
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    got = {r["seq"]: r["top3"] for r in running_top3(df, ["k"], ["seq"], "v", n_buckets=n_buckets).collect()}
    for key in {k for _, k, _ in rows}:
        mine = [(s, v) for s, k, v in rows if k == key]
        for (s, _), want in zip(mine, _top3_loop([v for _, v in mine])):
            assert got[s] == want, (key, s)


def test_fixture_sensor_sequence(spark):
    df = spark.createDataFrame([(i + 1, "s", v) for i, v in enumerate([30, 10, 11, 30, 4])],
                               "seq long, k string, v int")
    got = {r["seq"]: r["top3"] for r in running_top3(df, ["k"], ["seq"], "v").collect()}
    assert [got[i] for i in range(1, 6)] == [[30], [30, 10], [30, 10, 11], [11, 30, 30], [11, 30, 30]]
