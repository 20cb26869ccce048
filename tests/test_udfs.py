"""Caller hooks: chunked group streaming, accumulators and keyed processors."""

import random

import pandas as pd

from eventide.operators.udfs import aggregate_with, keyed_process, sorted_groups


def test_sorted_groups_stream_keys_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rnd = random.Random(1)
        rows = [(rnd.choice(["hot"] * 6 + ["a", None, "b"]), i) for i in range(400)]
        df = spark.createDataFrame(rows, "k string, v long")

        def fn(key, chunks):
            sizes = [len(c) for c in chunks]
            yield pd.DataFrame({"k": [key[0]], "n": [sum(sizes)], "chunks": [len(sizes)]})
        got = {r["k"]: r["n"] for r in sorted_groups(df, ["k"], fn, "k string, n long, chunks long").collect()}
        want = {}
        for k, _ in rows:
            want[k] = want.get(k, 0) + 1
        assert got == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


class _Sum:
    def create(self):
        return 0

    def add(self, acc, rows):
        return acc + int(rows["v"].sum())

    def merge(self, a, b):
        return a + b

    def result(self, acc):
        return {"total": acc}


def test_accumulator_merges_partials(spark):
    rows = [("k", i) for i in range(100)] + [(None, 5), ("j", 1)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(5)
    got = {r["k"]: r["total"] for r in aggregate_with(df, ["k"], _Sum(), "k string, total long").collect()}
    assert got == {"k": sum(range(100)), None: 5, "j": 1}


class _TimerEcho:
    def process(self, row, ctx):
        ctx.register_timer(row.ts + 10)
        return [(row.k, "row", row.ts)]

    def on_timer(self, ts, ctx):
        return [(ctx.key[0], "timer", ts)]


def test_keyed_process_fires_timers_by_watermark_and_at_end(spark):
    rows = [("a", 1, 0, None), ("a", 2, 5, 0), ("a", 3, 30, 20), ("b", 4, 1, 40)]
    df = spark.createDataFrame(rows, "k string, seq long, ts long, wm long")
    got = keyed_process(df, ["k"], ["seq"], _TimerEcho, "k string, what string, ts long",
                        watermark_col="wm").collect()
    a = [(r["what"], r["ts"]) for r in got if r["k"] == "a"]
    assert a == [("row", 0), ("row", 5), ("timer", 10), ("timer", 15), ("row", 30), ("timer", 40)]


def test_endless_window_takes_a_callers_trigger(spark, data_dir):
    from eventide.plans.custom import global_window_trigger
    root = f"{data_dir}/sf0.001"
    asked = global_window_trigger(spark, root, trigger="cnt % 50 = 0").collect()
    assert asked and sorted(asked) == sorted(global_window_trigger(spark, root, every=50).collect())
    late = global_window_trigger(spark, root, trigger="ts < max_ts").collect()
    assert 0 < len(late) < spark.read.parquet(f"{root}/pageviews.parquet").count()
