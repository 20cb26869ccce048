"""Running per-key values and count windows over clicks, in arrival order.

Click order is ``seq``. A user or URL is compared exactly and a null one is
a key of its own. Row numbers per key come from the bucketed ordered scan,
so the hot ``guest`` user is numbered in parallel slices; count windows are
then plain groupings on those numbers, at most a few rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.fields import strip_ctrl
from eventide.operators.scan import Running, running, spread
from eventide.sources.tables import read_table


def _clicks(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "pageviews", ["seq", *cols])


def numbered(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Number each key's records 1, 2, ... in ``seq`` order (copies removed)."""
    return running(df, keys, ["seq"], {name: Running("count")})


def running_user_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Each click with its user's number of clicks so far."""
    return numbered(_clicks(spark, root, ["user_name"]), ["user_name"], "cnt") \
        .select("seq", "user_name", "cnt")


def running_url_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Each click with its URL's number of clicks so far."""
    return numbered(_clicks(spark, root, ["url"]), ["url"], "cnt").select("seq", "url", "cnt")


def count_windows(numbered_df: DataFrame, size: int, slide: int, n: str = "n") -> DataFrame:
    """Sliding count windows: at every ``slide``-th record of a key the window
    fires over its last ``size`` records (fewer at the start).

    Returns one row per (record, firing that covers it) with the firing's
    number in ``_fire``; each record is in at most ``ceil(size / slide)``
    firings, or in none when it falls between them. Callers group by key and ``_fire`` and keep a group only when
    it holds the record numbered ``_fire`` itself, which drops firings past
    a key's last record.
    """
    i = F.col(n)
    lo = F.ceil(i / slide) * slide
    hi = F.floor((i + size - 1) / slide) * slide
    fired = numbered_df.where(lo <= hi).withColumn(
        "_fire", F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"), F.lit(slide).cast("bigint"))))
    return fired


def count_window_sliding(spark: SparkSession, root: str, size: int = 5,
                         slide: int = 3) -> DataFrame:
    """Per user, every third click fires over that user's last five."""
    clicks = _clicks(spark, root, ["user_name"])
    f = count_windows(numbered(clicks, ["user_name"]), size, slide)
    f = spread(f, clicks.count() * size // slide, ["user_name", "_fire"])
    return (f.groupBy("user_name", F.col("_fire").alias("n"))
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("cnt"), F.max("n").alias("_top"))
            .where(F.col("_top") == F.col("n")).drop("_top"))


def count_window_all(spark: SparkSession, root: str, size: int = 10,
                     slide: int = 5) -> DataFrame:
    """Over all clicks, every fifth fires over the last ten: counts and
    distinct users (a null user counts as one)."""
    clicks = _clicks(spark, root, ["user_name"])
    f = spread(count_windows(numbered(clicks, []), size, slide), clicks.count() * size // slide, ["_fire"])
    users = F.count_distinct("user_name") + F.max(F.col("user_name").isNull().cast("int"))
    return (f.groupBy(F.col("_fire").alias("n"))
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("cnt"), users.cast("bigint").alias("users"),
                 F.max("n").alias("_top"))
            .where(F.col("_top") == F.col("n")).drop("_top"))


def count_window_tumbling(spark: SparkSession, root: str, size: int = 5) -> DataFrame:
    """Per user, consecutive complete groups of five clicks; a partial last
    group never fires."""
    num = numbered(_clicks(spark, root, ["user_name", "ts"]), ["user_name"])
    g = F.ceil(F.col("n") / size).cast("bigint")
    return (num.groupBy("user_name", g.alias("g"))
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("_c"))
            .where(F.col("_c") == size).drop("_c"))


def order_id_of(value: str = "value"):
    """The order id of a raw payment line: text before the first comma,
    trimmed of characters up to U+0020."""
    return strip_ctrl(F.substring_index(F.col(value), ",", 1))


def running_history(spark: SparkSession, root: str) -> DataFrame:
    """Each provider confirmation line with its order's lines so far."""
    lines = (read_table(spark, root, "psp_pay_lines", ["seq", "value"])
             .where(F.col("value").isNotNull())
             .withColumn("order_id", order_id_of()))
    return running(lines, ["order_id"], ["seq"], {"history": Running("list", "value")}) \
        .select("seq", "order_id", "history")
