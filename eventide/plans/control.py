"""Jobs driven by the control feed: a changeable level limit and a
processing-mode switch. A control record applies to every data record
with a larger ``seq``; the latest one wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import sensor_json
from eventide.operators.asof import asof_control
from eventide.operators.parse import parse_limit, parse_readings
from eventide.session import new_run_dir
from eventide.sinks.topics import topic_records, write_topic
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.arrival_clock import StoredTicks
from eventide.streaming.controlled import ControlledFeed, merged_feeds
from eventide.streaming.runner import run_available

DEFAULT_LIMIT = 10


def limit_records(controls: DataFrame) -> DataFrame:
    """Control records that carry a limit ``lim``: null means the default, other
    text that is not an int is ignored entirely. Works on streams too."""
    ok, lim = parse_limit("value")
    return (controls.where((F.col("channel") == "limit") & ok)
            .withColumn("lim", F.coalesce(lim, F.lit(DEFAULT_LIMIT))))


def limits(spark: SparkSession, root: str) -> DataFrame:
    return limit_records(read_table(spark, root, "control_lines", ["seq", "channel", "value"])).select("seq", "lim")


def check_limit(data: DataFrame, lims: DataFrame, level: str = "vc") -> DataFrame:
    """Attach the latest limit and whether ``level`` passes it."""
    return with_verdict(asof_control(data, lims, ["lim"]).drop("ctl_seq"), level)


def with_verdict(j: DataFrame, level: str = "vc") -> DataFrame:
    """Add ``passed = abs(lim - level) < lim``, with the default for a missing limit."""
    lim = F.coalesce(F.col("lim"), F.lit(DEFAULT_LIMIT))
    passed = F.abs(lim.cast("bigint") - F.col(level).cast("bigint")) < lim
    return j.withColumn("lim", lim).withColumn("passed", passed)


def _written(checked: DataFrame, path: str, schema: str) -> DataFrame:
    """Write checked readings in one pass, the failing ones to the alert output
    ``passed=false``, and return what was written."""
    checked.write.partitionBy("passed").parquet(path)
    return checked.sparkSession.read.schema(f"{schema}, passed boolean").parquet(path)


def dynamic_threshold(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each reading checked against the latest limit. All are written to
    ``out_dir``; its folder ``passed=false`` is the alert output."""
    r = (read_table(spark, root, "gauge_readings", ["seq", "sensor_id", "vc"])
         .where(F.col("vc").isNotNull()))
    checked = check_limit(r, limits(spark, root)).select("seq", "sensor_id", "vc", "lim", "passed")
    return _written(checked, out_dir or new_run_dir(spark, "dynamic_threshold"),
                    "seq long, sensor_id string, vc int, lim int")


def mode_of(value: str = "value") -> Column:
    """Mode 1 if the control text is exactly ``1``, else the default."""
    return F.when(F.col(value) == "1", F.lit("mode1")).otherwise(F.lit("default")).alias("mode")


def mode_switch(spark: SparkSession, root: str) -> DataFrame:
    """Each text record tagged with the mode of the latest mode control:
    ``mode1`` when that value is exactly ``1``, else ``default``."""
    t = read_table(spark, root, "text_lines", ["seq", "line"]).where(F.col("line").isNotNull())
    m = (read_table(spark, root, "control_lines", ["seq", "channel", "value"])
         .where(F.col("channel") == "mode").select("seq", "value"))
    return asof_control(t, m, ["value"]).select("seq", mode_of(), "line")


def threshold_topics(spark: SparkSession, root: str, servers: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Reading lines checked against the latest limit. All are written to
    ``out_dir/checked``, whose folder ``passed=false`` is the alert output; the
    passing ones are published as JSON values to the topic ``readings``."""
    out = out_dir or new_run_dir(spark, "threshold_topics")
    raw = read_table(spark, root, "gauge_lines", ["seq", "value"])
    parsed = parse_readings(raw).where(F.col("_valid")).select("seq", "id", "vc", "ts")
    checked = check_limit(parsed, limits(spark, root)).select("seq", "id", "vc", "ts", "lim", "passed")
    written = _written(checked, f"{out}/checked", "seq long, id string, vc int, ts long, lim int")
    write_topic(topic_records(written.where("passed"), sensor_json()), "readings", servers, out)
    return written


def _replayed(spark: SparkSession, feed: ControlledFeed, data: DataFrame, control: DataFrame, arrival: str,
              value: str, run: str) -> DataFrame:
    """Run both feeds as streams over all input, then again after its end."""
    ticks = StoredTicks(spark, f"{run}/ticks")
    for last in (False, True):
        if last:
            ticks.end()
        merged = merged_feeds(data, control, ticks.stream(), arrival, value)
        run_available(merged.writeStream.foreachBatch(feed), f"{run}/chk")
    return feed.read(spark)


def dynamic_threshold_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """``dynamic_threshold`` with readings and limits both read as live feeds: a
    new limit applies to the readings that arrive after it, without a restart."""
    run = run_dir or new_run_dir(spark, "dynamic_threshold_stream")
    readings = (stream_table(spark, root, "gauge_readings", files_per_batch).where(F.col("vc").isNotNull())
                .select("seq", "arrival_ts", "sensor_id", "vc"))
    feed = ControlledFeed(f"{run}/checked", "sensor_id: string, vc: int", "int")
    checked = _replayed(spark, feed, readings, limit_records(stream_table(spark, root, "control_lines", files_per_batch)),
                        "arrival_ts", "lim", run)
    return with_verdict(checked.withColumnRenamed("value", "lim")).select("seq", "sensor_id", "vc", "lim", "passed")


def mode_switch_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """``mode_switch`` with the lines and the mode controls both read as live feeds."""
    run = run_dir or new_run_dir(spark, "mode_switch_stream")
    lines = (stream_table(spark, root, "text_lines", files_per_batch).where(F.col("line").isNotNull())
             .select("seq", "received_at", "line"))
    modes = stream_table(spark, root, "control_lines", files_per_batch).where(F.col("channel") == "mode")
    feed = ControlledFeed(f"{run}/tagged", "line: string", "string")
    return _replayed(spark, feed, lines, modes, "received_at", "value", run).select("seq", mode_of(), "line")
