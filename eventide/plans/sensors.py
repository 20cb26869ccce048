"""Per-sensor running statistics and alerts over ``gauge_readings``.

A sensor is its exact ``sensor_id`` (``'WS010023'``, ``'ws010023'`` and
``''`` are three sensors); readings are taken in arrival order (``seq``);
readings without a level are skipped; error codes such as -1 and 9999 are
ordinary values. All scans go through the bucketed ordered scan, so the
busy hub gauge is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms, utc_day_start
from eventide.operators.scan import Running, running
from eventide.operators import top3 as top3_op
from eventide.sources.tables import read_table

KEY = ["sensor_id"]
ORDER = ["seq"]


def readings(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """Readings with a level; copies are removed inside each scan."""
    return (read_table(spark, root, "gauge_readings", ["seq", "sensor_id", "vc", *cols])
            .where(F.col("vc").isNotNull()))


def with_previous_level(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    r = readings(spark, root, cols or [])
    return running(r, KEY, ORDER, {"prev_vc": Running("prev", "vc")})


def rise_alert(spark: SparkSession, root: str) -> DataFrame:
    """Readings strictly above the same sensor's previous reading."""
    p = with_previous_level(spark, root)
    return (p.where(F.col("prev_vc_found") & (F.col("prev_vc") < F.col("vc")))
            .select("seq", "sensor_id", "vc", "prev_vc"))


def level_jump_alert(spark: SparkSession, root: str, min_delta: int = 10,
                     absolute: bool = True) -> DataFrame:
    """Readings that differ from the previous one by more than ``min_delta``
    (only rises when ``absolute`` is false)."""
    p = with_previous_level(spark, root).withColumn("delta", F.col("vc") - F.col("prev_vc"))
    jump = F.abs(F.col("delta")) if absolute else F.col("delta")
    return (p.where(F.col("prev_vc_found") & (jump > min_delta))
            .select("seq", "sensor_id", "vc", "prev_vc", "delta"))


def rise_alert_ttl(spark: SparkSession, root: str, ttl_ms: int = 5000) -> DataFrame:
    """Rise alert where the remembered level expires ``ttl_ms`` of arrival
    time after it was last touched; every reading refreshes it."""
    r = readings(spark, root, ["arrival_ts"]).withColumn("p", epoch_ms("arrival_ts"))
    s = running(r, KEY, ORDER, {"prev_vc": Running("prev", "vc"), "prev_p": Running("prev", "p")})
    alive = F.col("prev_vc_found") & (F.col("p") - F.col("prev_p") < ttl_ms)
    return (s.where(alive & (F.col("prev_vc") < F.col("vc")))
            .select("seq", "sensor_id", "vc", "prev_vc"))


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its sensor's 64-bit total so far."""
    r = readings(spark, root, []).withColumn("v64", F.col("vc").cast("bigint"))
    return running(r, KEY, ORDER, {"total": Running("sum", "v64")}) \
        .select("seq", "sensor_id", "vc", "total")


def running_avg(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its sensor's mean level so far."""
    r = readings(spark, root, []).withColumn("v64", F.col("vc").cast("bigint"))
    s = running(r, KEY, ORDER, {"_sum": Running("sum", "v64"), "_n": Running("count")})
    return s.select("seq", "sensor_id", "vc", (F.col("_sum") / F.col("_n")).alias("mean"))


def running_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the sorted distinct levels its sensor has reported."""
    r = readings(spark, root, [])
    return running(r, KEY, ORDER, {"levels": Running("set", "vc")}) \
        .select("seq", "sensor_id", "vc", "levels")


def running_top3(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its sensor's kept list of the three highest levels."""
    r = readings(spark, root, [])
    return top3_op.running_top3(r, KEY, ORDER, "vc").select("seq", "sensor_id", "vc", "top3")


def sensor_alert_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and UTC day: readings, rise alerts and the highest level."""
    p = with_previous_level(spark, root, ["ts"])
    alert = (F.col("prev_vc_found") & (F.col("prev_vc") < F.col("vc"))).cast("int")
    return (p.groupBy("sensor_id", utc_day_start("ts").alias("day_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum(alert).cast("bigint").alias("alerts"),
                 F.max("vc").alias("max_vc")))
