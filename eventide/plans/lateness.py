"""Late-data jobs over clicks: watermark trace, lateness routing, timers.

The shop's click windows are 10 s wide with a 2 s watermark delay and
10 s allowed lateness. Every click is either counted once (on time, or
late but within the allowed lateness) or routed once to the late output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_to
from eventide.operators.lateness import LATE, ON_TIME, TOO_LATE, classify, with_max_before
from eventide.session import new_run_dir
from eventide.sinks.files import read_route, write_routes
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.runner import run_available, use_rocksdb_state
from eventide.streaming.window_counts import LateAwareWindowCounts

SIZE, DELAY, LATENESS, HOUR = 10_000, 2_000, 10_000, 3_600_000
CLICK_SCHEMA = "seq long, user_name string, ts long, stt long"
LONG_MIN = -(2 ** 63)


def _clicks(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "pageviews", ["seq", "ts", *cols])


def watermark_trace(spark: SparkSession, root: str, delay_ms: int = DELAY) -> DataFrame:
    """Per click in arrival order: running largest event time, the watermark
    behind it, how far the click lags, and whether it arrived behind the
    previous watermark."""
    m = with_max_before(_clicks(spark, root, []))
    max_ts = F.greatest(F.col("max_before"), F.col("ts"))
    behind = F.coalesce(F.col("ts") <= F.col("max_before") - delay_ms, F.lit(False))
    return m.select("seq", "ts", max_ts.alias("max_ts"), (max_ts - delay_ms).alias("wm"),
                    (max_ts - F.col("ts")).alias("lag_ms"), behind.alias("behind"))


def _classified(spark: SparkSession, root: str) -> DataFrame:
    """Each click with its window's start and how late it is."""
    c = classify(_clicks(spark, root, ["user_name"]), "ts", SIZE, DELAY, LATENESS)
    return c.select("seq", "user_name", "ts", floor_to("ts", SIZE).alias("stt"), "lateness")


def late_window_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clicks per user per 10 s window with 2 s delay and 10 s lateness.

    One pass counts them and writes two routes in ``out_dir``: ``counted`` holds
    the counts, ``late`` each click that came too late."""
    late = F.col("lateness") == TOO_LATE
    clicks = _classified(spark, root).select(
        F.when(late, "late").otherwise("counted").alias("route"), "user_name", "stt",
        F.when(late, F.col("seq")).alias("seq"), F.when(late, F.col("ts")).alias("ts"))
    counts = clicks.groupBy(*clicks.columns).agg(F.count(F.lit(1)).alias("cnt"))
    path = write_routes(counts, "route", out_dir or new_run_dir(spark, "late_window_counts"))
    return (read_route(spark, path, "route", "counted", f"{CLICK_SCHEMA}, cnt long")
            .select("user_name", "stt", (F.col("stt") + SIZE).alias("edt"), "cnt"))


def late_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the clicks past the watermark delay and allowed lateness to the
    late output ``out_dir`` and return what it holds."""
    path = out_dir or new_run_dir(spark, "late_rows")
    late = _classified(spark, root).where(F.col("lateness") == TOO_LATE)
    late.select("seq", "user_name", "ts", "stt", F.lit(1).cast("bigint").alias("cnt")).write.parquet(path)
    return spark.read.schema(f"{CLICK_SCHEMA}, cnt long").parquet(path)


def _counted_live(spark: SparkSession, root: str, run_dir: str | None,
                  files_per_batch: int | None) -> LateAwareWindowCounts:
    """Count the clicks as a stream, stopped and resumed on one checkpoint."""
    use_rocksdb_state(spark)
    run = run_dir or new_run_dir(spark, "late_clicks")
    sink = LateAwareWindowCounts(f"{run}/windows", "user_name string", "ts", SIZE, DELAY, LATENESS)
    clicks = stream_table(spark, root, "pageviews", files_per_batch).dropDuplicates(["seq"])
    for _ in range(2):
        run_available(clicks.writeStream.foreachBatch(sink), f"{run}/chk")
    return sink


def late_window_counts_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """``late_window_counts`` on a live stream: each late click that still counts
    makes its window's count come out again; the latest one stands."""
    return _counted_live(spark, root, run_dir, files_per_batch).read(spark)


def late_rows_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """``late_rows`` on a live stream: the clicks that it routes to the late output."""
    late = _counted_live(spark, root, run_dir, files_per_batch).read_late(spark)
    return late.select("seq", "user_name", "ts", "stt", F.lit(1).cast("bigint").alias("cnt"))


def late_data_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per event-time hour: clicks on time, late but counted, and too late."""
    c = classify(_clicks(spark, root, []), "ts", SIZE, DELAY, LATENESS)
    cls = F.col("lateness")
    return (c.groupBy(floor_to("ts", HOUR).alias("hour_start"))
            .agg(F.count(F.when(cls == ON_TIME, 1)).alias("on_time"),
                 F.count(F.when(cls == LATE, 1)).alias("late"),
                 F.count(F.when(cls == TOO_LATE, 1)).alias("too_late")))


def url_view_count_monotonic(spark: SparkSession, root: str) -> DataFrame:
    """Views per URL per 10 s window under a watermark equal to the largest
    event time seen: a click whose window already closed is dropped."""
    m = with_max_before(_clicks(spark, root, ["url"]))
    stt = floor_to("ts", SIZE)
    kept = m.where(F.col("max_before").isNull() | (F.col("max_before") < stt + SIZE))
    return (kept.groupBy("url", stt.alias("stt")).agg(F.count(F.lit(1)).alias("cnt"))
            .select("url", "stt", (F.col("stt") + SIZE).alias("edt"), "cnt"))


def event_time_timers(spark: SparkSession, root: str, delay_ms: int = DELAY,
                      out_dir: str | None = None) -> DataFrame:
    """Distinct per-user event-time timers, one second past the watermark
    current when each click arrived (``M - delay - 1``, or the smallest
    long before any click). All fire when the input ends.

    Every click passes through to ``out_dir`` unchanged, next to the timer
    that it set."""
    path = out_dir or new_run_dir(spark, "event_time_timers")
    m = with_max_before(_clicks(spark, root, ["user_name", "url", "arrival_ts"]))
    wm = F.coalesce(F.col("max_before") - (delay_ms + 1), F.lit(LONG_MIN))
    m.withColumn("timer_ts", wm + 1000).drop("max_before").write.parquet(path)
    return (spark.read.schema("user_name string, timer_ts long").parquet(path)
            .groupBy("user_name", "timer_ts").agg(F.count(F.lit(1)).alias("n")))
