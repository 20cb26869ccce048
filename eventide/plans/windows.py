"""Windowed clickstream reports over the ``pageviews`` table.

Every record counts once however late it arrived (redelivered copies are
removed first); URLs and user names compare exactly, and a null key is a
group of its own. Sizes follow the shop's dashboards: 10 s tumbling and
sliding views, 8 s user windows and sessions, hourly URL reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms, floor_to, utc_day_start
from eventide.operators.sessions import sessions
from eventide.operators.topk import top_k
from eventide.operators.windows import views_and_visitors, window_counts
from eventide.sources.tables import read_table, records

TEN_S, EIGHT_S, FIVE_S, HOUR, DAY = 10_000, 8_000, 5_000, 3_600_000, 86_400_000


def _clicks(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return records(spark, root, "pageviews", cols)


def url_view_count(spark: SparkSession, root: str) -> DataFrame:
    """Views per URL per 10 s tumbling event-time window."""
    return window_counts(_clicks(spark, root, ["url", "ts"]), ["url"], "ts", TEN_S)


def url_view_count_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Views per URL over 10 s windows sliding every 5 s."""
    return window_counts(_clicks(spark, root, ["url", "ts"]), ["url"], "ts", TEN_S, FIVE_S)


def window_user_report(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user per 10 s window, with the window bounds."""
    return window_counts(_clicks(spark, root, ["user_name", "ts"]), ["user_name"], "ts", TEN_S)


def window_user_count(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user per 10 s window, reported without bounds."""
    return window_user_report(spark, root).select("user_name", "cnt")


def window_total_count(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per 10 s window over all users."""
    return window_counts(_clicks(spark, root, ["ts"]), [], "ts", TEN_S)


def user_sliding_count(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user over 8 s windows starting every 5 s."""
    return window_counts(_clicks(spark, root, ["user_name", "ts"]), ["user_name"], "ts",
                         EIGHT_S, FIVE_S)


def pv_per_uv(spark: SparkSession, root: str) -> DataFrame:
    """Page views, unique visitors and views per visitor per 10 s window."""
    return views_and_visitors(_clicks(spark, root, ["user_name", "ts"]), [], "ts", TEN_S)


def unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per 10 s window (a null user is one visitor)."""
    return pv_per_uv(spark, root).select("stt", "edt", "uv")


def hourly_url_report(spark: SparkSession, root: str) -> DataFrame:
    """Per URL and event-time hour: views, visitors, views per visitor."""
    return views_and_visitors(_clicks(spark, root, ["user_name", "url", "ts"]), ["url"], "ts", HOUR)


def top_urls_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """The three most viewed URLs of every event-time hour; ties go to the
    smaller URL in code-point order."""
    clicks = _clicks(spark, root, ["url", "ts"]).where(F.col("url").isNotNull())
    counts = (clicks.groupBy(floor_to("ts", HOUR).alias("hour_start"), "url")
              .agg(F.count(F.lit(1)).alias("cnt")))
    ranked = top_k(counts, ["hour_start"], [F.col("cnt").desc(), F.col("url").asc()], 3,
                   spread_on="url")
    return ranked.select("hour_start", F.col("rk").cast("int").alias("rk"), "url", "cnt")


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Event-time sessions per user closing after 8 s without a click."""
    clicks = read_table(spark, root, "pageviews", ["seq", "user_name", "ts"])
    return sessions(clicks, ["user_name"], "ts", EIGHT_S)


def user_session_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user: sessions, clicks, the longest session and clicks per session."""
    return (user_sessions(spark, root).groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("cnt").alias("clicks"),
                 F.max(F.col("edt") - F.col("stt")).alias("longest_ms"))
            .withColumn("avg_clicks", F.col("clicks") / F.col("sessions")))


def first_click(spark: SparkSession, root: str) -> DataFrame:
    """The whole earliest click of each user; equal times go to the record
    that arrived first. ``min_by`` combines map-side, so a hot user costs
    one row per task."""
    c = _clicks(spark, root, ["user_name", "url", "ts"])
    first = (c.groupBy("user_name")
             .agg(F.min_by(F.struct("seq", "url", "ts"), F.struct("ts", "seq")).alias("f")))
    return first.select("user_name", "f.seq", "f.url", "f.ts")


def _arrival(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    c = _clicks(spark, root, [*cols, "arrival_ts"])
    return c.withColumn("p", epoch_ms("arrival_ts"))


def proctime_user_count(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user per 8 s tumbling window of arrival time."""
    return window_counts(_arrival(spark, root, ["user_name"]), ["user_name"], "p", EIGHT_S)


def proctime_total_count(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per 10 s tumbling window of arrival time."""
    return window_counts(_arrival(spark, root, []), [], "p", TEN_S)


def proctime_sliding_count(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user over 8 s arrival-time windows every 5 s."""
    return window_counts(_arrival(spark, root, ["user_name"]), ["user_name"], "p", EIGHT_S, FIVE_S)


def arrival_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Arrival-time sessions per user closing after 8 s of silence."""
    clicks = read_table(spark, root, "pageviews", ["seq", "user_name", "arrival_ts"])
    arrivals = clicks.select("seq", "user_name", epoch_ms("arrival_ts").alias("p"))
    return sessions(arrivals, ["user_name"], "p", EIGHT_S)


def processing_time_timers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct wall-clock timers one second after each click's arrival."""
    a = _arrival(spark, root, ["user_name"])
    return (a.groupBy("user_name", (F.col("p") + 1000).alias("timer_ts"))
            .agg(F.count(F.lit(1)).alias("n")))


def unique_visitors_approx(spark: SparkSession, root: str, log_entries: int = 14) -> DataFrame:
    """Approximate distinct users per UTC day.

    One theta sketch per day of at most ``2 ** log_entries`` hashes merges
    map-side (standard error 0.8%); a day with fewer users is exact. Copies do
    not change a distinct count, so no dedup shuffle is needed.
    """
    clicks = read_table(spark, root, "pageviews", ["user_name", "ts"])
    users = F.theta_sketch_agg("user_name", log_entries)
    return (clicks.groupBy(utc_day_start("ts").alias("day_start"))
            .agg(F.theta_sketch_estimate(users).cast("double").alias("uv_est")))

