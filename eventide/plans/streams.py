"""Jobs that run as Structured Streaming queries over a table replayed as a
file stream: each runs to the end of the available input, writes its sink
under a fresh folder in the work folder, and returns what the sink holds.
Run again on the same checkpoint they resume instead of starting over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.functions.fields import java_split, strip_ctrl
from eventide.functions.records import click_json
from eventide.operators.parse import parse_clicks, parse_payments, parse_readings
from eventide.operators.reconcile import matches, matches_as_written, run_positions, waiting
from eventide.operators.scan import Running, running, tasks_for
from eventide.operators.windows import ET, window_counts, with_event_time
from eventide.plans.running import order_id_of
from eventide.plans.text import tokens
from eventide.session import new_run_dir, shuffle_partitions
from eventide.sources.tables import stream_table
from eventide.streaming.processors import (
    ALERT_SCHEMA, HISTORY_SCHEMA, MATCH_SCHEMA, ORDER_HISTORY_STATE, PREVIOUS_LEVEL_STATE, SENSOR_STATS_STATE,
    STATS_SCHEMA, WAITING_STATE, order_history, payment_matcher, previous_level_alert, sensor_running_stats,
)
from eventide.sinks.keyed_table import KeyedTable
from eventide.sinks.topics import topic_records
from eventide.streaming.continued import ContinuedScan
from eventide.streaming.runner import run_available, to_files, use_rocksdb_state

NO_TIMEOUT = GroupStateTimeout.NoTimeout
PAYMENT_SCHEMA = "seq long, order_id string, side string"
AS_WRITTEN_SCHEMA = "order_id string, seq long, side string, first_side string"
COUNT_SCHEMA = "seq long, pos int, token string, cnt long"


def gauge_alert_stream(lines: DataFrame) -> DataFrame:
    """Raw reading lines (untrimmed) to rise alerts, keeping each sensor's
    last level as state. Lines that do not parse never touch a sensor."""
    parsed = parse_readings(lines, trim=False).where(F.col("_valid")).select("seq", "id", "vc")
    return parsed.groupBy("id").applyInPandasWithState(
        previous_level_alert, ALERT_SCHEMA, PREVIOUS_LEVEL_STATE, "append", NO_TIMEOUT)


def gauge_line_alerts(spark: SparkSession, root: str, run_dir: str | None = None,
                      restarts: int = 1) -> DataFrame:
    """Stream the reading lines, alert on every reading above the sensor's
    previous one; the job is run ``restarts + 1`` times on one checkpoint."""
    use_rocksdb_state(spark)
    run = run_dir or new_run_dir(spark, "gauge_line_alerts")
    lines = (stream_table(spark, root, "gauge_lines")
             .dropDuplicates(["seq"]))
    for _ in range(restarts + 1):
        to_files(gauge_alert_stream(lines.select("seq", "value")), f"{run}/out", f"{run}/chk")
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{run}/out")


def history_stream(lines: DataFrame) -> DataFrame:
    """App payment lines to (seq, order_id, history so far, rendered line)."""
    keyed = lines.where(F.col("value").isNotNull()).withColumn("order_id", order_id_of())
    hist = keyed.select("seq", "order_id", "value").groupBy("order_id").applyInPandasWithState(
        order_history, HISTORY_SCHEMA, ORDER_HISTORY_STATE, "append", NO_TIMEOUT)
    return hist.withColumn("line", F.concat(F.lit("["), F.array_join("history", ", "), F.lit("]")))


def history_restart(spark: SparkSession, root: str, run_dir: str | None = None,
                    restarts: int = 1, files_per_batch: int | None = None) -> DataFrame:
    """Each app payment line with its order's history, written as JSON lines;
    stopping and restarting on the checkpoint adds no line twice.
    ``files_per_batch`` bounds how much of the table a micro-batch reads."""
    use_rocksdb_state(spark)
    run = run_dir or new_run_dir(spark, "history_restart")
    lines = (stream_table(spark, root, "app_pay_lines", files_per_batch)
             .dropDuplicates(["seq"]))
    for _ in range(restarts + 1):
        to_files(history_stream(lines.select("seq", "value")), f"{run}/out", f"{run}/chk", fmt="json")
    return (spark.read.schema(HISTORY_SCHEMA + ", line string").json(f"{run}/out")
            .select("seq", "order_id", "history"))


def union_watermarked(spark: SparkSession, root: str, delay_ms: int = 2000,
                      run_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Merge the click table and the parsed click topic, each with its own
    event-time watermark; the merged watermark is the smaller one
    (``spark.sql.streaming.multipleWatermarkPolicy=min``), so the merge
    drops nothing. Every click is emitted as JSON into a table keyed by
    ``seq``: a redelivered copy replaces its original there, since a stream
    can carry only one watermark and that one belongs to event time."""
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")
    run = run_dir or new_run_dir(spark, "union_watermarked")
    a = (with_event_time(stream_table(spark, root, "pageviews", files_per_batch), "ts", watermark_ms=delay_ms)
         .select("seq", "user_name", "url", "ts"))
    raw = stream_table(spark, root, "click_lines", files_per_batch).select("seq", "value")
    b = (with_event_time(parse_clicks(raw).where(F.col("_valid")), "ts", watermark_ms=delay_ms)
         .select("seq", "user_name", "url", "ts"))
    merged = a.unionByName(b).select("seq", click_json().alias("json"))
    table = KeyedTable(f"{run}/clicks_json", ["seq"])
    run_available(merged.writeStream.foreachBatch(table), f"{run}/chk")
    return table.read_latest(spark, "seq long, json string")


def sensor_stats_stream(readings: DataFrame) -> DataFrame:
    """Readings (``seq, sensor_id, vc``) to running total, mean, distinct
    levels and top three per sensor, with the sensor's summary as state."""
    r = readings.where(F.col("vc").isNotNull()).select("seq", "sensor_id", "vc")
    return r.groupBy("sensor_id").applyInPandasWithState(
        sensor_running_stats, STATS_SCHEMA, SENSOR_STATS_STATE, "append", NO_TIMEOUT)


def sensor_stats_streamed(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """The running sensor statistics computed by the stream processor over
    the readings replayed as a file stream; equal to the batch jobs."""
    use_rocksdb_state(spark)
    run = run_dir or new_run_dir(spark, "sensor_stats")
    src = (stream_table(spark, root, "gauge_readings")
           .dropDuplicates(["seq"]))
    to_files(sensor_stats_stream(src), f"{run}/out", f"{run}/chk")
    return spark.read.schema(STATS_SCHEMA).parquet(f"{run}/out")


def payment_records(app_lines: DataFrame, psp_lines: DataFrame) -> DataFrame:
    """Both payment feeds (``seq, value``) parsed and merged; lines that do not
    parse are set aside."""
    app = parse_payments(app_lines, "app")
    psp = parse_payments(psp_lines, "psp")
    return (app.unionByName(psp).where(F.col("_valid"))
            .select("seq", "order_id", "side", "ts"))


def payment_match_stream(app_lines: DataFrame, psp_lines: DataFrame) -> DataFrame:
    """Both payment feeds matched one to one per order, with the waiting record
    of each order as state. Each order costs a call of its own, so this suits live
    feeds with few records at a time."""
    return payment_records(app_lines, psp_lines).groupBy("order_id").applyInPandasWithState(
        payment_matcher, MATCH_SCHEMA, WAITING_STATE, "append", NO_TIMEOUT)


def _payment_feeds(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    app, psp = (stream_table(spark, root, name, files_per_batch).dropDuplicates(["seq"]).select("seq", "value")
                for name in ("app_pay_lines", "psp_pay_lines"))
    return payment_records(app, psp).select("seq", "order_id", "side")


def bill_reconcile_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """One-to-one payment matching run as a stream over both payment feeds, with
    the waiting record of each order kept between micro-batches; equal to
    ``bill_reconcile``."""
    use_rocksdb_state(spark)
    run = run_dir or new_run_dir(spark, "bill_reconcile_stream")
    found = ContinuedScan(f"{run}/out", f"{run}/waiting", PAYMENT_SCHEMA, matches,
                          lambda scanned: waiting(scanned, cols=["seq"]), scan=run_positions)
    run_available(_payment_feeds(spark, root, files_per_batch).writeStream.foreachBatch(found), f"{run}/chk")
    return found.read(spark, MATCH_SCHEMA)


def last_payments(records: DataFrame) -> DataFrame:
    """Each order's last record."""
    last = records.groupBy("order_id").agg(F.max("seq").alias("seq"), F.max_by(F.col("side") == "psp", "seq").alias("psp"))
    return last.withColumn("side", F.when(F.col("psp"), "psp").otherwise("app"))


def bill_reconcile_literal_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """``bill_reconcile_literal`` over both payment feeds read as streams, with
    each order's last record kept between micro-batches. Called again with the same
    ``run_dir``, it goes on with the records that came since."""
    use_rocksdb_state(spark)
    run = run_dir or new_run_dir(spark, "bill_reconcile_literal_stream")
    found = ContinuedScan(f"{run}/out", f"{run}/last", PAYMENT_SCHEMA, matches_as_written, last_payments)
    run_available(_payment_feeds(spark, root, files_per_batch).writeStream.foreachBatch(found), f"{run}/chk")
    return found.read(spark, AS_WRITTEN_SCHEMA)


def count_tokens(found: DataFrame) -> DataFrame:
    """Tokens (``seq, pos, token``) with each one's count so far. A record that
    stands for earlier ones has their number in ``n``; others have 1."""
    return running(found, ["token"], ["seq", "pos"], {"cnt": Running("sum", "n")}, dedup=False)


def _counts_kept(counted: DataFrame) -> DataFrame:
    return (counted.groupBy("token").agg(F.max("seq").alias("seq"), F.max("cnt").alias("n"))
            .withColumn("pos", F.lit(None).cast("int")))


def _count_live(found: DataFrame, run: str, out: str, results: Callable[[DataFrame], DataFrame]) -> ContinuedScan:
    """Count a stream of tokens; records of earlier batches have no ``pos``."""
    counts = ContinuedScan(out, f"{run}/counted", "seq long, pos int, token string, n long",
                           lambda counted: results(counted.where(F.col("pos").isNotNull())), _counts_kept, count_tokens)
    run_available(found.withColumn("n", F.lit(1).cast("long")).writeStream.foreachBatch(counts), f"{run}/chk")
    return counts


def running_word_count_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """``running_word_count`` over the text lines read as an unbounded stream.
    Called again with the same ``run_dir``, it counts on from where it stopped."""
    use_rocksdb_state(spark)
    run = run_dir or new_run_dir(spark, "running_word_count_stream")
    lines = (stream_table(spark, root, "text_lines", files_per_batch).where(F.col("line").isNotNull())
             .dropDuplicates(["seq"]))
    counts = _count_live(tokens(lines).select("seq", "pos", "token"), run, f"{run}/out",
                         lambda counted: counted.select("seq", "pos", "token", "cnt"))
    return counts.read(spark, COUNT_SCHEMA).withColumnRenamed("token", "word")


def third_fields(lines: DataFrame) -> DataFrame:
    """The trimmed third field of each click line (``seq, value``) that has one.
    ``lines`` may be a topic as ``read_topic`` streams it."""
    parts = java_split(F.col("value"), ",")
    return lines.where(F.size(parts) >= 3).select("seq", F.lit(3).alias("pos"), strip_ctrl(F.get(parts, 2)).alias("token"))


def count_messages(counted: DataFrame) -> DataFrame:
    """One message per record, in arrival order: key is the token, value its count so far."""
    messages = topic_records(counted, F.col("cnt").cast("string"), key=F.col("token"), keep=["seq"])
    tasks = tasks_for(counted, counted.count()) or shuffle_partitions(counted.sparkSession)
    return messages.repartitionByRange(tasks, "seq").sortWithinPartitions("seq")


def field_count_topic_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """``field_count_topic`` as a stream: its checkpoint remembers which lines
    were read and starts with the earliest. Returns the last count per field
    that the topic's folder ``run_dir/field_counts`` holds."""
    use_rocksdb_state(spark)
    run = run_dir or new_run_dir(spark, "field_count_topic_stream")
    lines = stream_table(spark, root, "click_lines", files_per_batch).dropDuplicates(["seq"])
    sent = (_count_live(third_fields(lines), run, f"{run}/field_counts", count_messages)
            .read(spark, "seq long, key binary, value string"))
    return (sent.groupBy(F.decode("key", "UTF-8").alias("field"))
            .agg(F.max(F.col("value").cast("long")).alias("cnt")))


def url_view_count_stream(spark: SparkSession, root: str, delay_ms: int = 2000,
                          run_dir: str | None = None) -> DataFrame:
    """Views per URL per 10 s window by Spark's own streaming aggregation:
    event-time watermark ``delay_ms`` behind the largest event time, copies
    removed within that watermark, ``update`` output mode, and each
    micro-batch's updated counts upserted into a table keyed by (url, stt,
    edt). Spark advances the watermark between micro-batches, so a table
    replayed as a single batch has no late rows and the result equals the
    batch ``url_view_count``."""
    use_rocksdb_state(spark)
    run = run_dir or new_run_dir(spark, "url_view_count_stream")
    clicks = with_event_time(stream_table(spark, root, "pageviews").dropDuplicates(["seq"]), "ts", watermark_ms=delay_ms)
    counts = window_counts(clicks, ["url"], ET, 10_000,
                           time_is_timestamp=True)
    table = KeyedTable(f"{run}/url_count", ["url", "stt", "edt"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(table), f"{run}/chk")
    return table.read_latest(spark, "url string, stt long, edt long, cnt long")
