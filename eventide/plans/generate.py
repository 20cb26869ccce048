"""Generated inputs shaped by the click table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources import standin
from eventide.sources.generate import indexed_pool, numbered_uuids, stand_in_clicks
from eventide.sources.tables import read_table

T0 = 1_772_323_200_000  # 2026-03-01 00:00 UTC, the start of the click data


def click_generate(spark: SparkSession, root: str, n: int = 100_000, seed: int = 42,
                   t0: int = T0) -> DataFrame:
    """``n`` seeded stand-in clicks, users and URLs drawn uniformly from the
    distinct values seen in ``pageviews``, one per second from ``t0``."""
    pv = read_table(spark, root, "pageviews", ["user_name", "url"])
    return stand_in_clicks(spark, pv, pv, n, seed, t0)


def sequence_generate(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Numbered rows labelled ``<uuid>--><idx>``; ``n`` defaults to the
    number of rows in ``pageviews``."""
    if n is None:
        n = read_table(spark, root, "pageviews", ["seq"]).count()
    return numbered_uuids(spark, n)


def custom_source(spark: SparkSession, root: str, n: int = 100_000, seed: int = 7,
                  t0: int = T0, partitions: int = 8) -> DataFrame:
    """Stand-in clicks served by a caller-written Python data source; the
    reader emits pool positions and Spark joins the observed names."""
    pv = read_table(spark, root, "pageviews", ["user_name", "url"])
    users, urls = indexed_pool(pv, "user_name"), indexed_pool(pv, "url")
    standin.register(spark)
    src = (spark.read.format("standin_clicks")
           .options(n=n, seed=seed, users=users.count(), urls=urls.count(), t0=t0,
                    partitions=partitions).load())
    return (src.join(users.withColumnRenamed("idx", "user_idx"), "user_idx")
            .join(urls.withColumnRenamed("idx", "url_idx"), "url_idx")
            .select("gen_id", "user_name", "url", "ts"))
