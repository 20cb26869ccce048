"""Timers on a live stream: sessions, checkouts and outages end by the clock,
across files and restarts, and without new data."""

import random
import time

import pytest

from eventide.functions.time import epoch_ms
from eventide.plans import reference_sql, silence, windows
from eventide.sinks.keyed_table import KeyedTable
from eventide.sources.tables import SCHEMAS
from eventide.streaming.arrival_clock import RUN_SCHEMA, StoredTicks, live_ticks, quiet_runs
from eventide.streaming.runner import run_available, use_rocksdb_state
from tests.compare import assert_same_rows, duck
from tests.tables import write_table

BASE = 1_772_600_000_000


def made_up_clicks(n: int) -> list[tuple]:
    """Clicks in arrival order, some delivered twice; times and names are invented."""
    draw, now, rows = random.Random(4), BASE, []
    for seq in range(n):
        now += draw.choice([0, 1, 900, 4_000, 8_000, 8_001, 700_000, 1_800_000, 1_800_001])
        url = draw.choice(["/checkout", "/checkout?x=1", "/checkout/confirm", "/item/1", None])
        rows.append((seq, draw.choice(["guest", "guest", "Ann", None]), url, 1, now))
    return sorted(rows + rows[::9])


@pytest.fixture
def split_table(tmp_path):
    """The clicks as one folder of ten files, in arrival order."""
    folder, rows = tmp_path / "in" / "pageviews.parquet", made_up_clicks(400)
    folder.mkdir(parents=True)
    for i in range(10):
        write_table(folder, f"part-{i}", rows[i * len(rows) // 10:(i + 1) * len(rows) // 10], "pageviews")
        time.sleep(.02)  # a file stream reads the oldest file first
    return tmp_path / "in"


def test_sessions_equal_the_batch_job_over_many_batches(spark, split_table):
    got = silence.proctime_sessions(spark, str(split_table), files_per_batch=1)
    want = windows.arrival_sessions(spark, str(split_table))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_checkouts_equal_their_sql_over_many_batches(spark, split_table, tmp_path):
    spark.read.parquet(f"{split_table}/pageviews.parquet").toPandas().to_parquet(f"{tmp_path}/pageviews.parquet")
    got = silence.abandoned_checkouts(spark, str(split_table), files_per_batch=1)
    assert got.count() > 10
    assert_same_rows(got, duck(str(tmp_path)), reference_sql("abandoned_checkouts"))


def test_timers_survive_a_restart(spark, tmp_path):
    """A session that is open when the stream stops goes on after a restart, and
    one whose user is gone is closed by the clicks of others."""
    use_rocksdb_state(spark)
    folder = tmp_path / "in"
    folder.mkdir()
    ticks, sink = StoredTicks(spark, f"{tmp_path}/ticks"), KeyedTable(f"{tmp_path}/out", ["last_seq"])

    def read(part, rows):
        write_table(folder, part, rows, "pageviews")
        clicks = spark.readStream.schema(SCHEMAS["pageviews"]).parquet(str(folder))
        runs = quiet_runs(clicks, ticks.stream(), 8_000, epoch_ms("arrival_ts"), "user_name", "arrival_ts", lag_ms=1_000)
        run_available(runs.writeStream.foreachBatch(sink), f"{tmp_path}/chk")
        return sorted((r["key"], r["first"] - BASE, r["n"]) for r in sink.read_latest(spark, RUN_SCHEMA).collect())

    assert read("a", [(1, "Ann", "/", 1, BASE), (2, "Bob", "/", 1, BASE + 10)]) == []
    assert read("b", [(3, "Ann", "/", 1, BASE + 8_000)]) == []
    assert read("c", [(4, "Eve", "/", 1, BASE + 12_000)]) == [("Bob", 10, 1)]
    ticks.end()
    assert read("d", []) == [("Ann", 0, 2), ("Bob", 10, 1), ("Eve", 12_000, 1)]


def test_a_session_closes_live_without_new_data(spark, tmp_path):
    use_rocksdb_state(spark)
    folder, now = tmp_path / "in", int(time.time() * 1000)
    folder.mkdir()
    write_table(folder, "a", [(1, "Ann", "/", 1, now), (2, "Ann", "/", 1, now + 500)], "pageviews")
    clicks = spark.readStream.schema(SCHEMAS["pageviews"]).parquet(str(folder))
    runs = quiet_runs(clicks, live_ticks(spark), 2_000, epoch_ms("arrival_ts"), "user_name", "arrival_ts", lag_ms=1_000)
    found = []
    query = (runs.writeStream.trigger(processingTime="1 second").option("checkpointLocation", f"{tmp_path}/chk")
             .foreachBatch(lambda batch, _: found.extend(batch.collect())).start())
    try:
        deadline = time.time() + 90
        while not found and time.time() < deadline:
            time.sleep(.5)
    finally:
        query.stop()
    assert [(r["key"], r["first"], r["last"], r["n"]) for r in found] == [("Ann", now, now + 500, 2)]


def test_outage_is_completed_when_the_gauge_is_back(spark, tmp_path):
    hour = 3_600_000
    rows = [(1, "ws1", 5, 1, BASE), (2, "WS1", None, 1, BASE + 3 * hour), (3, "", 5, 1, BASE + 4 * hour),
            (4, "ws2", 5, 1, BASE + 7 * hour), (5, "Ws1", 5, 1, BASE + 9 * hour)]
    folder = tmp_path / "gauge_readings.parquet"
    folder.mkdir()
    for i, row in enumerate(rows):
        write_table(folder, f"part-{i}", [row, row], "gauge_readings")
        time.sleep(.02)
    got = silence.gauge_outages(spark, str(tmp_path), files_per_batch=1)
    assert sorted((r["last_seq"], r["gauge"], r["back_seq"]) for r in got.collect()) == [
        (2, "WS1", 5), (4, "WS2", None), (5, "WS1", None)]
