"""Large tables and busy keys get more tasks or leave in chunks, with the same results."""

from types import SimpleNamespace

import pandas as pd
import pytest

from eventide.operators import scan
from eventide.operators.scan import Running, running
from eventide.operators.sessions import sessions
from eventide.operators.udfs import aggregate_with, expand_with
from eventide.streaming.processors import CHUNK, sensor_running_stats


@pytest.fixture
def clicks(spark):
    rows = [(i, ["guest", "guest", None, "Ann"][i % 4], i * 3_000 + i % 7 * 2_000) for i in range(2_000)]
    return spark.createDataFrame(rows, "seq long, user_name string, ts long")


def test_a_large_table_is_ordered_by_more_tasks(clicks, monkeypatch):
    def results():
        return [running(clicks, ["user_name"], ["seq"], {"n": Running("count")}),
                running(clicks, [], ["seq"], {"top": Running("max", "ts", inclusive=False)}),
                sessions(clicks, ["user_name"], "ts", 8_000)]
    want = [sorted(map(str, df.collect())) for df in results()]
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    got = results()
    assert [sorted(map(str, df.collect())) for df in got] == want
    assert got[0].rdd.getNumPartitions() >= 20


class _Adds:
    """Counts how often rows are added."""

    def create(self):
        return 0

    def add(self, acc, rows):
        return acc + 1

    def merge(self, a, b):
        return a + b

    def result(self, acc):
        return {"adds": acc}


def test_a_task_folds_one_key_at_a_time(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        mixed = spark.createDataFrame([("ab"[i % 2], i) for i in range(140)], "k string, v long").coalesce(1)
        adds = [r["adds"] for r in aggregate_with(mixed, ["k"], _Adds(), "k string, adds long").collect()]
        assert len(adds) == 2 and max(adds) <= 11
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_rows_expand_to_none_or_many(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None), (3, "c")], "seq long, line string")
    got = expand_with(df, lambda line: enumerate((line or "").split()), "line", "pos int, word string")
    assert sorted(map(tuple, got.collect())) == [(1, 0, "a"), (1, 1, "b"), (3, 0, "c")]


def test_a_busy_sensors_rows_leave_in_chunks():
    n = 2 * CHUNK + 1
    rows = pd.DataFrame({"seq": range(n), "sensor_id": "hub", "vc": [i % 50 for i in range(n)]})
    kept = SimpleNamespace(exists=False, update=lambda state: None)
    frames = list(sensor_running_stats(("hub",), iter([rows[CHUNK:], rows[:CHUNK]]), kept))
    assert max(map(len, frames)) <= CHUNK
    out = pd.concat(frames)
    assert out["seq"].tolist() == list(range(n)) and out["total"].iloc[-1] == rows["vc"].sum()
    assert out["levels"].iloc[-1] == list(range(50)) and out["top3"].iloc[-1] == [49, 49, 49]
