"""Reports over the water-level gauges: alarm episodes, an hourly level series
and a forecast for the coming day.

One gauge may send a large share of all readings, so nothing here puts a gauge's
readings into one task: what a reading needs to know of the ones before it comes
from the bucketed ordered scan, and the rest are aggregates that merge.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import time_slice
from eventide.operators.scan import Running, running
from eventide.plans.control import check_limit, limits
from eventide.sources.tables import read_table, records

HOUR, DAY = 3_600_000, 86_400_000
#: Levels outside this range are error codes or spikes.
LOWEST, HIGHEST = 0, 400
#: The first and the last hour that lies within bigint milliseconds.
FIRST_HOUR, LAST_HOUR = -(2 ** 63 // HOUR), 2 ** 63 // HOUR - 1
#: 2026-03-30 00:00 UTC
FORECAST_DAY = 1_774_828_800_000


def gauge_alarm_episodes(spark: SparkSession, root: str, n_buckets: int | None = None) -> DataFrame:
    """Unbroken runs of a gauge's readings that fail the limit in force.

    The number of passing readings so far is the same throughout an episode and
    differs between a gauge's episodes, so it names them: a running count and a
    grouped aggregate find episodes of any length."""
    readings = read_table(spark, root, "gauge_readings", ["seq", "sensor_id", "vc"]).where(F.col("vc").isNotNull())
    checked = check_limit(readings, limits(spark, root)).withColumn("pass", F.col("passed").cast("int"))
    counted = running(checked.select("seq", "sensor_id", "vc", "pass"), ["sensor_id"], ["seq"],
                      {"passes": Running("sum", "pass")}, n_buckets=n_buckets, dedup=False)
    runs = counted.groupBy("sensor_id", "passes").agg(
        F.min(F.when(F.col("pass") == 0, F.col("seq"))).alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count_if(F.col("pass") == 0).alias("readings"), F.min(F.when(F.col("pass") == 0, F.col("vc"))).alias("min_vc"),
        F.max(F.when(F.col("pass") == 0, F.col("vc"))).alias("max_vc"))
    last = runs.groupBy(F.col("sensor_id").alias("of")).agg(F.max("passes").alias("all_passes"))
    return (runs.where("readings > 0").join(last, F.col("sensor_id").eqNullSafe(F.col("of")))
            .select("sensor_id", "first_seq", "last_seq", "readings", "min_vc", "max_vc",
                    (F.col("passes") < F.col("all_passes")).alias("ended")))


def sound_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that are no error codes or spikes, without redelivered copies."""
    sound = F.col("vc").between(LOWEST, HIGHEST)
    return records(spark, root, "gauge_readings", ["sensor_id", "vc", "ts"]).where(sound)


def gauge_hourly_series(spark: SparkSession, root: str, n_buckets: int | None = None) -> DataFrame:
    """Per gauge and hour, the mean level weighted by how long each level held.

    A level holds until the gauge's next reading by event time, for a day at
    most. Each is cut at the full hours, into 25 parts at most."""
    readings = sound_readings(spark, root).withColumn("reading", F.struct("ts", "vc"))
    scanned = running(readings, ["sensor_id"], ["ts", "seq"], {"before": Running("prev", "reading")},
                      n_buckets=n_buckets, dedup=False)
    followed = scanned.where("before_found").select("sensor_id", "before.*", F.col("ts").alias("until"))
    last = readings.groupBy("sensor_id").agg(F.max_by("reading", F.struct("ts", "seq")).alias("r"))
    held = followed.unionByName(last.select("sensor_id", "r.*"), allowMissingColumns=True)
    longest = F.coalesce(F.try_add(F.col("ts"), F.lit(DAY)), F.lit(2 ** 63 - 1))
    held = held.withColumn("until", F.least("until", longest)).where("until > ts")
    hours = F.sequence(F.greatest(time_slice("ts", HOUR), F.lit(FIRST_HOUR)), time_slice(F.col("until") - 1, HOUR))
    cut = (held.where(time_slice(F.col("until") - 1, HOUR) >= FIRST_HOUR)
           .select("sensor_id", "vc", "ts", "until", F.explode(hours).alias("hour")).where(F.col("hour") <= LAST_HOUR))
    start = F.col("hour") * HOUR
    time = F.least(F.col("until"), start + HOUR) - F.greatest(F.col("ts"), start)
    parts = cut.select("sensor_id", "hour", time.alias("ms"), (time * F.col("vc")).alias("weighted"), F.lit(0).alias("reading"))
    counts = readings.select("sensor_id", time_slice("ts", HOUR).alias("hour"), F.lit(0).alias("ms"),
                             F.lit(0).alias("weighted"), F.lit(1).alias("reading"))
    sums = parts.unionByName(counts).groupBy("sensor_id", "hour").agg(
        F.sum("ms").alias("ms"), F.sum("weighted").alias("weighted"), F.sum("reading").alias("readings"))
    return sums.where("ms > 0").select("sensor_id", (F.col("hour") * HOUR).alias("hour_start"),
                                       (F.col("weighted") / F.col("ms")).alias("level"),
                                       F.col("ms").alias("covered_ms"), "readings")


def level_forecast(spark: SparkSession, root: str, cut: int = FORECAST_DAY, prior: float = 3.0) -> DataFrame:
    """The level expected of every gauge in each hour of the day that starts at
    ``cut``, from the readings before it.

    Levels follow a daily cycle that each gauge has at its own time. One pass
    sums the readings per gauge and hour of the day; from these 24 sums a wave of
    one day's length is fitted per gauge by ridge regression. An hour's forecast is
    the mean of its readings and of ``prior`` more that lie on the wave, so gauges
    with few readings lean on the wave and those with many on what they showed."""
    past = sound_readings(spark, root).where(F.col("ts") < cut)
    hour_of_day = F.pmod(time_slice("ts", HOUR), F.lit(24)).cast("int")
    sums = past.groupBy("sensor_id", hour_of_day.alias("hour")).agg(F.count("*").alias("n"), F.sum("vc").alias("sum"))

    def wave(hour):
        angle = (hour + 0.5) * (2 * math.pi / 24)
        return F.cos(angle), F.sin(angle)

    n, total = F.col("n"), F.col("sum")
    c, s = wave(F.col("hour"))
    moments = {"c": n * c, "s": n * s, "cc": n * c * c, "ss": n * s * s, "cs": n * c * s, "y": total, "yc": total * c,
               "ys": total * s}
    fits = sums.groupBy("sensor_id").agg(
        F.sum("n").alias("all"), *[F.sum(m).alias(name) for name, m in moments.items()],
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("n", "sum")))).alias("hours"))
    mean = {name: F.col(name) / F.col("all") for name in moments}
    ridge = 1 / F.col("all")
    cc, ss = mean["cc"] - mean["c"] * mean["c"] + ridge, mean["ss"] - mean["s"] * mean["s"] + ridge
    cs = mean["cs"] - mean["c"] * mean["s"]
    yc, ys = mean["yc"] - mean["y"] * mean["c"], mean["ys"] - mean["y"] * mean["s"]
    fits = fits.select("sensor_id", "hours", mean["y"].alias("y"), mean["c"].alias("c"), mean["s"].alias("s"),
                       ((yc * ss - ys * cs) / (cc * ss - cs * cs)).alias("by_c"),
                       ((ys * cc - yc * cs) / (cc * ss - cs * cs)).alias("by_s"),
                       F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    c, s = wave(F.col("hour"))
    fitted = F.col("y") + F.col("by_c") * (c - F.col("c")) + F.col("by_s") * (s - F.col("s"))
    seen = F.col("hours")[F.col("hour")]
    level = ((F.coalesce(seen["sum"], F.lit(0)) + prior * fitted) / (F.coalesce(seen["n"], F.lit(0)) + prior))
    return fits.select("sensor_id", (F.lit(cut) + F.col("hour") * HOUR).alias("hour_start"),
                       F.greatest(F.least(level, F.lit(float(HIGHEST))), F.lit(float(LOWEST))).alias("level"))
