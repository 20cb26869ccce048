"""Jobs that run a caller's own logic over the click and reading tables,
each with an example function showing the hook in use."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_to
from eventide.operators.scan import Running, running
from eventide.operators import udfs
from eventide.sources.tables import read_table, records

TEN_S = 10_000


def url_path(urls: pd.Series) -> pd.Series:
    """Example map: the path of a URL, without its query string."""
    return urls.str.split("?", n=1).str[0]


def has_user(users: pd.Series) -> pd.Series:
    """Example predicate: the click has a user name."""
    return users.notna()


def udf_map(spark: SparkSession, root: str, predicate=has_user, fn=url_path) -> DataFrame:
    """Keep clicks passing a caller's predicate and map each to a caller's
    value (here: clicks with a user, mapped to their URL path)."""
    c = records(spark, root, "pageviews", ["user_name", "url"])
    kept = udfs.filter_with(c, predicate, "user_name")
    return udfs.map_with(kept, fn, "string", "url", "path").select("seq", "user_name", "path")


def path_segments(url: str | None) -> Iterable[tuple[int, str]]:
    """Example row expansion: one row per non-empty segment of the URL path;
    none for a null URL or the root."""
    path = (url or "").split("?", 1)[0]
    return enumerate(filter(None, path.split("/")), 1)


def udtf_process(spark: SparkSession, root: str, fn=path_segments) -> DataFrame:
    """Zero or more rows per click from a caller's table function."""
    return udfs.expand_with(records(spark, root, "pageviews", ["url"]), fn, "url", "pos int, segment string")


class ViewsPerVisitor:
    """Example accumulator: click count and the set of users (a null user is
    one visitor); merges by adding counts and uniting sets."""

    def create(self):
        return (0, set())

    def add(self, acc, rows: pd.DataFrame):
        users = {None if pd.isna(u) else u for u in rows["user_name"]}
        return (acc[0] + len(rows), acc[1] | users)

    def merge(self, a, b):
        return (a[0] + b[0], a[1] | b[1])

    def result(self, acc) -> dict:
        return {"pv": acc[0], "uv": len(acc[1]), "ratio": acc[0] / len(acc[1])}


def udaf_aggregate(spark: SparkSession, root: str, acc=None) -> DataFrame:
    """Fold each 10 s event-time window's clicks with a caller's accumulator
    (here views, visitors and views per visitor)."""
    c = records(spark, root, "pageviews", ["user_name", "ts"]).withColumn("stt", floor_to("ts", TEN_S))
    out = udfs.aggregate_with(c.select("stt", "user_name"), ["stt"], acc or ViewsPerVisitor(),
                         "stt long, pv long, uv long, ratio double")
    return out.select("stt", (F.col("stt") + TEN_S).alias("edt"), "pv", "uv", "ratio")


def count_report(key: tuple, chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Example window function: count the window's clicks and report them."""
    user, stt = key
    n = sum(len(c) for c in chunks)
    who = "null" if user is None else user
    yield {"user_name": user, "stt": stt, "edt": stt + TEN_S, "cnt": n,
           "report": f"window [{stt}, {stt + TEN_S}) holds {n} clicks of {who}"}


def window_process(spark: SparkSession, root: str, fn=count_report) -> DataFrame:
    """Per user and 10 s window, the key, bounds and all clicks handed to a
    caller's function (as an iterator of chunks)."""
    c = records(spark, root, "pageviews", ["user_name", "ts"]).withColumn("stt", floor_to("ts", TEN_S))
    return udfs.process_groups(c, ["user_name", "stt"], fn,
                          "user_name string, stt long, edt long, cnt long, report string")


def window_summary(key: tuple, chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Example function over a whole window: clicks and distinct users."""
    (stt,) = key
    n, users = 0, set()
    for c in chunks:
        n += len(c)
        users |= {None if pd.isna(u) else u for u in c["user_name"]}
    yield {"stt": stt, "edt": stt + TEN_S, "cnt": n, "users": len(users)}


def window_process_all(spark: SparkSession, root: str, fn=window_summary) -> DataFrame:
    """Per 10 s window over all clicks, bounds and rows handed to a caller's
    function."""
    c = records(spark, root, "pageviews", ["user_name", "ts"]).withColumn("stt", floor_to("ts", TEN_S))
    return udfs.process_groups(c.select("stt", "user_name"), ["stt"], fn,
                          "stt long, edt long, cnt long, users long")


class RiseAlertProcessor:
    """Example keyed processor: keeps the sensor's last level in state and
    emits a reading that rises above it."""

    def process(self, row, ctx):
        prev = ctx.state.get("last")
        ctx.state["last"] = row.vc
        if prev is not None and prev < row.vc:
            return [(row.seq, row.sensor_id, row.vc, prev)]
        return []

    def on_timer(self, ts, ctx):
        return []


def keyed_process(spark: SparkSession, root: str, factory=RiseAlertProcessor) -> DataFrame:
    """A caller's per-sensor processor over readings in arrival order."""
    r = (records(spark, root, "gauge_readings", ["sensor_id", "vc"])
         .where(F.col("vc").isNotNull()))
    return udfs.keyed_process(r, ["sensor_id"], ["seq"], factory,
                         "seq long, sensor_id string, vc int, prev_vc int")


def global_window_trigger(spark: SparkSession, root: str, every: int = 100,
                          trigger: str | None = None) -> DataFrame:
    """One endless window per user. The example trigger fires at every
    ``every``-th click and emits the window's count and latest event time
    at that point. ``trigger`` replaces it: an SQL condition on the click
    (``seq``, ``user_name``, ``ts``) and the window so far (``cnt``, ``max_ts``)."""
    c = read_table(spark, root, "pageviews", ["seq", "user_name", "ts"])
    r = running(c, ["user_name"], ["seq"], {"cnt": Running("count"), "max_ts": Running("max", "ts")})
    fires = F.expr(trigger) if trigger else F.col("cnt") % every == 0
    return r.where(fires).select("user_name", F.col("seq").alias("fired_seq"), "cnt", "max_ts")
