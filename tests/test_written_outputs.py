"""What jobs write beside the rows that they return, and times at the ends of
the bigint range. All rows are made up for the tests."""

import json

from pyspark.sql import functions as F

from eventide.plans import control, lateness, outputs, streams
from eventide.sinks.topics import identified, topic_records, write_topic_in_order

from tests.tables import clicks, write_table

LARGEST, SMALLEST = 2 ** 63 - 1, -(2 ** 63)


def _late_clicks(folder):
    return clicks(folder, [(1, "a", "/", 100_000), (2, "b", "/", 85_000), (3, None, "/", 60_000), (4, "a", "/", 101_000)])


def test_late_clicks_are_written_and_the_others_counted(spark, tmp_path):
    root = _late_clicks(tmp_path)
    counts = lateness.late_window_counts(spark, root, out_dir=f"{tmp_path}/routes")
    assert {(r.user_name, r.stt, r.cnt) for r in counts.collect()} == {("a", 100_000, 2), ("b", 80_000, 1)}
    assert [r.seq for r in spark.read.parquet(f"{tmp_path}/routes/route=late").collect()] == [3]
    late = lateness.late_rows(spark, root, out_dir=f"{tmp_path}/late")
    assert late.collect() == spark.read.parquet(f"{tmp_path}/late").collect()
    assert [tuple(r) for r in late.collect()] == [(3, None, 60_000, 60_000, 1)]


def test_timers_pass_every_click_through(spark, tmp_path):
    root = _late_clicks(tmp_path)
    timers = lateness.event_time_timers(spark, root, out_dir=f"{tmp_path}/clicks")
    assert timers.agg(F.sum("n")).first()[0] == 4
    given = spark.read.parquet(f"{root}/pageviews.parquet")
    passed = spark.read.parquet(f"{tmp_path}/clicks").select(*given.columns)
    assert sorted(map(str, passed.collect())) == sorted(map(str, given.collect()))


def test_passing_readings_are_published_as_json_and_failing_ones_as_alerts(spark, tmp_path):
    write_table(tmp_path, "gauge_lines", [(2, 0, "s,7,10"), (3, 0, "s,90,11"), (4, 0, "broken")])
    write_table(tmp_path, "control_lines", [(1, 0, "limit", "8")])
    control.threshold_topics(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    sent = [r.value for r in spark.read.parquet(f"{tmp_path}/out/readings").collect()]
    assert sent == ['{"id":"s","ts":10,"vc":7}'] and json.loads(sent[0])["vc"] == 7
    alerts = spark.read.parquet(f"{tmp_path}/out/checked/passed=false").collect()
    assert [(r.seq, r.vc, r.lim) for r in alerts] == [(3, 90, 8)]


def test_a_hot_key_is_published_in_ranges(spark, tmp_path):
    rows = spark.range(1000).select(F.col("id").alias("seq"), F.when(F.col("id") % 10 > 0, "hot").alias("k"))
    sent = write_topic_in_order(topic_records(rows, F.col("seq").cast("string"), F.col("k"), ["seq"]),
                                "t", "seq", folder=str(tmp_path), range_rows=100)
    assert sent.count() == sent.distinct().count() == 1000
    parts = sent.where("key is not null").groupBy(F.input_file_name()).agg(
        F.count("*").alias("n"), F.min("seq").alias("a"), F.max("seq").alias("b")).collect()
    assert max(p.n for p in parts) < 200
    ends = sorted((p.a, p.b) for p in parts)
    assert all(before[1] < after[0] for before, after in zip(ends, ends[1:]))


def test_messages_of_two_topic_partitions_differ(spark):
    messages = spark.sql("SELECT offset, partition, timestamp_seconds(0) timestamp, CAST('v' AS BINARY) value "
                         "FROM VALUES (0L, 0), (0L, 1), (1L, 0) AS t(offset, partition)")
    assert identified(messages).select("seq").distinct().count() == 3


def test_extreme_times_stop_no_stream(spark, tmp_path):
    clicks(tmp_path, [(1, "a", "/", 5_000), (2, "b", "/", 6_000)])
    write_table(tmp_path, "click_lines", [
        (3, 0, "c,/x,7000"), (4, 0, f"d,/x,{LARGEST}"), (5, 0, f"e,/x,{SMALLEST}"), (6, 0, "f,/x,8000")])
    merged = streams.union_watermarked(spark, str(tmp_path))
    assert sorted(r.seq for r in merged.collect()) == [1, 2, 3, 4, 5, 6]
    counted = outputs.url_count_upsert(spark, str(tmp_path))
    assert [tuple(r) for r in counted.collect()] == [("/x", 0, 10_000, 2)]
