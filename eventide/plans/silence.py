"""Stream jobs that act when nothing comes: sessions that close, checkouts that
nobody finishes, gauges that fall silent.

Each job replays its table as a stream, stops and resumes on one checkpoint, and
ends the input, which makes every open timer due. To run one live, start
``quiet_runs`` on a live feed with ``live_ticks``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms
from eventide.session import new_run_dir
from eventide.sinks.keyed_table import KeyedTable
from eventide.sources.tables import stream_table
from eventide.streaming.arrival_clock import RUN_SCHEMA, StoredTicks, quiet_runs
from eventide.streaming.runner import run_available, use_rocksdb_state

SESSION_GAP_MS = 8_000
PER_MS = 1_000  # arrival times in microseconds
CHECKOUT_WAIT = 30 * 60_000 * PER_MS
SILENCE = 3 * 3_600_000 * PER_MS


def _replayed(spark: SparkSession, name: str, run_dir: str | None,
              runs: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run the stream ``runs(ticks)`` over all input, then again after the end of
    input, and return the reported runs, the latest report of each."""
    use_rocksdb_state(spark)
    run = run_dir or new_run_dir(spark, name)
    ticks, reports = StoredTicks(spark, f"{run}/ticks"), KeyedTable(f"{run}/reports", ["last_seq"])
    run_available(runs(ticks.stream()).writeStream.foreachBatch(reports), f"{run}/chk")
    ticks.end()
    run_available(runs(ticks.stream()).writeStream.foreachBatch(reports), f"{run}/chk")
    return reports.read_latest(spark, RUN_SCHEMA)


def proctime_sessions(spark: SparkSession, root: str, run_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Arrival-time sessions per user, each closed by a timer 8 s after its last
    click, whether or not anything else arrives. Equal to ``arrival_sessions``."""
    clicks = stream_table(spark, root, "pageviews", files_per_batch)
    runs = _replayed(spark, "proctime_sessions", run_dir, lambda ticks: quiet_runs(
        clicks, ticks, SESSION_GAP_MS, epoch_ms("arrival_ts"), "user_name", "arrival_ts"))
    return runs.select(F.col("key").alias("user_name"), F.col("first").alias("stt"),
                       (F.col("last") + SESSION_GAP_MS).alias("edt"), F.col("n").alias("cnt"))


def abandoned_checkouts(spark: SparkSession, root: str, run_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Checkouts that their user neither repeats nor confirms within 30 minutes
    of arrival, each reported once that time is over. A repeated checkout takes
    over from the one before."""
    clicks = stream_table(spark, root, "pageviews", files_per_batch)
    page = F.substring_index("url", "?", 1)
    matters = F.col("user_name").isNotNull() & page.isin("/checkout", "/checkout/confirm")
    runs = _replayed(spark, "abandoned_checkouts", run_dir, lambda ticks: quiet_runs(
        clicks, ticks, CHECKOUT_WAIT, F.when(matters, F.unix_micros("arrival_ts")), "user_name", "arrival_ts",
        note=F.col("url"), per_ms=PER_MS))
    return (runs.where(F.substring_index("note", "?", 1) == "/checkout")
            .select(F.col("last_seq").alias("seq"), F.col("key").alias("user_name"), F.col("note").alias("url"),
                    F.timestamp_micros(F.col("last") + CHECKOUT_WAIT).alias("due")))


def gauge_outages(spark: SparkSession, root: str, run_dir: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Gauges silent for over three hours: reported when the three hours are over,
    and completed when the gauge is back. The case of a gauge's id doesn't matter."""
    readings = stream_table(spark, root, "gauge_readings", files_per_batch)
    gauge = F.translate("sensor_id", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    runs = _replayed(spark, "gauge_outages", run_dir, lambda ticks: quiet_runs(
        readings.withColumn("gauge", gauge), ticks, SILENCE,
        F.when(F.col("gauge") != "", F.unix_micros("arrival_ts")), "gauge", "arrival_ts", per_ms=PER_MS, returns=True))
    return runs.select("last_seq", F.col("key").alias("gauge"), F.timestamp_micros("last").alias("silent_since"),
                       "back_seq", F.timestamp_micros("back").alias("back_at"))
