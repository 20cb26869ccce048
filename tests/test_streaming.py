"""Stream jobs fed file by file, stopped and restarted on one checkpoint,
give the same result as one batch run, with no output lost or repeated."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventide.sinks.keyed_table import KeyedTable
from eventide.sources.tables import SCHEMAS
from eventide.streaming.runner import run_available, to_files, use_rocksdb_state
from eventide.streaming.window_counts import LateAwareWindowCounts
from eventide.plans.streams import ALERT_SCHEMA, HISTORY_SCHEMA, gauge_alert_stream, history_stream


def _lines(folder, name, rows):
    t = pa.table({"seq": pa.array([r[0] for r in rows], pa.int64()),
                  "received_at": pa.array([r[0] * 1000 for r in rows], pa.timestamp("us", tz="UTC")),
                  "value": pa.array([r[1] for r in rows], pa.string())})
    pq.write_table(t, f"{folder}/{name}.parquet")


def _stream(spark, folder, table):
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(str(folder))


def test_history_survives_restarts(spark, tmp_path):
    use_rocksdb_state(spark)
    src, run = tmp_path / "in", tmp_path / "run"
    src.mkdir()
    # made-up payment lines for the test, with padding and a null value
    batches = [[(1, "o1,pay,1"), (2, "o2,pay,2")], [(3, " o1 ,refund,3"), (4, None)],
               [(5, "o1,pay,5"), (6, "o2")]]
    for i, b in enumerate(batches):
        _lines(src, f"part-{i}", b)
        lines = _stream(spark, src, "app_pay_lines").select("seq", "value")
        to_files(history_stream(lines), f"{run}/out", f"{run}/chk", fmt="json")
    out = spark.read.schema(HISTORY_SCHEMA + ", line string").json(f"{run}/out")
    got = {r["seq"]: (r["history"], r["line"]) for r in out.collect()}
    assert len(got) == out.count() == 5
    assert got[5] == (["o1,pay,1", " o1 ,refund,3", "o1,pay,5"], "[o1,pay,1,  o1 ,refund,3, o1,pay,5]")
    assert got[6][0] == ["o2,pay,2", "o2"]


def test_gauge_alerts_carry_state_across_batches(spark, tmp_path):
    use_rocksdb_state(spark)
    src, run = tmp_path / "in", tmp_path / "run"
    src.mkdir()
    # made-up lines for the test; "g, 99,4" and "g,12.5,5" are deliberately malformed
    batches = [[(1, "g,30,1"), (2, "g,10,2")], [(3, "g,11,3"), (4, "g, 99,4"), (5, "g,12.5,5")],
               [(6, "g,30,6"), (7, "g,4,7"), (8, "h,5,8")]]
    for i, b in enumerate(batches):
        _lines(src, f"part-{i}", b)
        lines = _stream(spark, src, "gauge_lines").select("seq", "value")
        to_files(gauge_alert_stream(lines), f"{run}/out", f"{run}/chk")
    got = sorted(tuple(r) for r in spark.read.schema(ALERT_SCHEMA).parquet(f"{run}/out").collect())
    assert got == [(3, "g", 11, 10), (6, "g", 30, 11)]


def test_late_aware_counts_match_per_record_rule(spark, tmp_path):
    src, run = tmp_path / "in", tmp_path / "run"
    src.mkdir()
    # (seq, "user,url,ts"): the third batch holds a record behind the watermark
    batches = [[(1, "u,/a,1000"), (2, "u,/a,12500")], [(3, "u,/a,2000"), (4, "u,/b,15000")],
               [(5, "u,/a,9000"), (6, "u,/b,30000")]]
    sink = LateAwareWindowCounts(f"{run}/counts", "url string")
    for i, b in enumerate(batches):
        _lines(src, f"part-{i}", b)
        raw = _stream(spark, src, "click_lines")
        parts = F.split("value", ",")
        parsed = raw.select("seq", parts[1].alias("url"), parts[2].cast("long").alias("ts"))
        run_available(parsed.writeStream.foreachBatch(sink), f"{run}/chk")
        run_available(parsed.writeStream.foreachBatch(sink), f"{run}/chk")
    got = sorted(tuple(r) for r in sink.read(spark).collect())
    # seq 3 (ts 2000): M = 12500 >= 10000 + 2000 -> dropped; seq 5 likewise.
    assert got == [("/a", 0, 10000, 1), ("/a", 10000, 20000, 1), ("/b", 10000, 20000, 1),
                   ("/b", 30000, 40000, 1)]


def test_keyed_table_replay_is_idempotent(spark, tmp_path):
    t = KeyedTable(str(tmp_path / "t"), ["k"])
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    b = spark.createDataFrame([(2, "z")], "k long, v string")
    t.write_batch(a, 0)
    t.write_batch(b, 1)
    t.write_batch(b, 1)
    assert sorted(tuple(r) for r in t.read_latest(spark, "k long, v string").collect()) == [
        (1, "x"), (2, "z")]


def test_sensor_stats_stream_across_files(spark, tmp_path):
    from eventide.plans.streams import STATS_SCHEMA, sensor_stats_stream
    use_rocksdb_state(spark)
    src, run = tmp_path / "in", tmp_path / "run"
    src.mkdir()
    levels = [30, 10, 11, 30, 4]
    for i, v in enumerate(levels):
        t = pa.table({"seq": pa.array([i + 1], pa.int64()), "sensor_id": ["s"],
                      "vc": pa.array([v], pa.int32()), "ts": pa.array([i], pa.int64()),
                      "arrival_ts": pa.array([i], pa.timestamp("us", tz="UTC"))})
        pq.write_table(t, f"{src}/p{i}.parquet")
        s = _stream(spark, src, "gauge_readings")
        to_files(sensor_stats_stream(s), f"{run}/out", f"{run}/chk")
    got = {r["seq"]: (r["total"], r["mean"], r["levels"], r["top3"])
           for r in spark.read.schema(STATS_SCHEMA).parquet(f"{run}/out").collect()}
    assert [got[i][0] for i in range(1, 6)] == [30, 40, 51, 81, 85]
    assert [got[i][1] for i in range(1, 6)] == [30.0, 20.0, 17.0, 20.25, 17.0]
    assert got[5][2] == [4, 10, 11, 30]
    assert [got[i][3] for i in range(1, 6)] == [[30], [30, 10], [30, 10, 11], [11, 30, 30], [11, 30, 30]]


def test_streaming_window_counts_follow_batch_watermark(spark, tmp_path):
    from eventide.operators.windows import ET, window_counts, with_event_time
    use_rocksdb_state(spark)
    src, run = tmp_path / "in", tmp_path / "run"
    src.mkdir()
    table = KeyedTable(str(tmp_path / "counts"), ["url", "stt", "edt"])
    batches = [[1000, 12500], [2000, 15000], [16000]]
    seq = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            seq += 1
            rows.append((seq, "u", "/a", t, t))
        t_ = pa.table({"seq": pa.array([r[0] for r in rows], pa.int64()), "user_name": [r[1] for r in rows],
                       "url": [r[2] for r in rows], "ts": pa.array([r[3] for r in rows], pa.int64()),
                       "arrival_ts": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC"))})
        pq.write_table(t_, f"{src}/p{i}.parquet")
        clicks = with_event_time(_stream(spark, src, "pageviews"), "ts", watermark_ms=2000)
        counts = window_counts(clicks, ["url"], ET, 10_000, time_is_timestamp=True)
        run_available(counts.writeStream.outputMode("update").foreachBatch(table), f"{run}/chk")
    got = sorted(tuple(r) for r in table.read_latest(spark, "url string, stt long, edt long, cnt long").collect())
    # the click at 2000 arrives after the watermark passed 10000 and is dropped
    assert got == [("/a", 0, 10000, 1), ("/a", 10000, 20000, 3)]


def test_late_clicks_on_a_live_stream_equal_the_batch_jobs(spark, tmp_path):
    """Made-up clicks over eight files: windows are counted again when late clicks
    come, and clicks that come too late go to the late output."""
    import random
    import time

    from eventide.plans import lateness
    from tests.tables import write_table
    draw, folder = random.Random(2), tmp_path / "pageviews.parquet"
    folder.mkdir()
    rows = [(i, draw.choice(["guest", "Ann", None]), "/", i * 900 - draw.choice([0, 0, 5_000, 12_000, 40_000]), i)
            for i in range(200)]
    for i in range(8):
        part = rows[i * 25:i * 25 + 25]
        write_table(folder, f"part-{i}", part + part[:2], "pageviews")
        time.sleep(.02)
    for job in ("late_window_counts", "late_rows"):
        got = getattr(lateness, f"{job}_stream")(spark, str(tmp_path), files_per_batch=1).collect()
        want = getattr(lateness, job)(spark, str(tmp_path)).collect()
        assert sorted(map(str, got)) == sorted(map(str, want)) and len(want) > 10
