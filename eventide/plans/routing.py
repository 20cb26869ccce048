"""Filters, routes and partitioning of clicks by user name.

User names match exactly: case-sensitive, untrimmed, no Unicode
normalisation, and a null name never matches a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import event_text
from eventide.session import new_run_dir
from eventide.sinks.files import write_labelled_text
from eventide.sources.tables import SCHEMAS, read_table, records

CLICK_COLS = ["seq", "user_name", "url", "ts", "arrival_ts"]


def _in(names: list[str]) -> Column:
    return F.coalesce(F.col("user_name").isin(*names), F.lit(False))


def filter_user(spark: SparkSession, root: str, name: str = "guest") -> DataFrame:
    """Clicks of one user, matched exactly. The equality filter reaches the
    Parquet scan, so row groups without the name are skipped."""
    return (read_table(spark, root, "pageviews", CLICK_COLS)
            .where(F.col("user_name") == name).distinct())


def filter_users_in(spark: SparkSession, root: str,
                    outputs: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per (output, click) for every output whose list holds the
    click's user. All outputs are decided in one pass over the clicks."""
    outputs = outputs or {"out1": ["guest"], "out2": ["guest", "GUEST", ""]}
    c = records(spark, root, "pageviews", ["user_name"])
    hits = F.array(*[F.when(_in(names), F.lit(o)) for o, names in outputs.items()])
    return (c.select(F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("output"),
                     "seq", "user_name"))


def route(rules: list[tuple[str, list[str]]], default: str = "main") -> Column:
    """First matching rule wins; a null user goes to ``default``."""
    e = None
    for name, users in rules:
        e = (F.when(_in(users), F.lit(name)) if e is None
             else e.when(_in(users), F.lit(name)))
    return e.otherwise(F.lit(default))


def route_users(spark: SparkSession, root: str,
                rules: list[tuple[str, list[str]]] | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Route clicks by user lists and write every route as labelled text
    (``<route>> Event(...)``) into its own folder; return the routed lines."""
    rules = rules or [("ds1", ["guest"]), ("ds2", ["GUEST", " guest"])]
    c = records(spark, root, "pageviews", ["user_name", "url", "ts"])
    r = route(rules)
    routed = c.select("seq", r.alias("route"), F.concat(r, F.lit("> "), event_text()).alias("line"))
    write_labelled_text(routed, "route", "line", out_dir or new_run_dir(spark, "route_users"))
    return routed


def user_partition(spark: SparkSession, root: str, users: list[str] | None = None) -> DataFrame:
    """Clicks of listed users in partition 0, all others in partition 1;
    the output has exactly two partitions."""
    users = users if users is not None else ["guest"]
    c = records(spark, root, "pageviews", ["user_name"])
    part = F.when(_in(users), F.lit(0)).otherwise(F.lit(1))
    # Neighbours that are alike take less than half the space on their way to the two tasks.
    return (c.select("seq", "user_name", part.alias("part")).sortWithinPartitions("user_name", "seq")
            .repartitionById(2, F.col("part")))


def unpivot_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each click as three rows: user, URL and time, each with a trailing space."""
    c = records(spark, root, "pageviews", ["user_name", "url", "ts"])

    def show(x):
        return F.concat(F.coalesce(F.col(x).cast("string"), F.lit("null")), F.lit(" "))
    fields = F.array(show("user_name"), show("url"), show("ts"))
    return c.select("seq", F.posexplode(fields).alias("_p", "field")) \
        .select("seq", (F.col("_p") + 1).cast("int").alias("pos"), "field")


def redelivery_dedup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the click table with redelivered copies removed and return it.

    Copies are equal in every column, so removing whole-row repeats removes
    exactly the copies; distinct records are never merged.
    """
    c = read_table(spark, root, "pageviews").distinct()
    path = out_dir or new_run_dir(spark, "pageviews_dedup")
    c.write.parquet(path)
    return spark.read.schema(SCHEMAS["pageviews"]).parquet(path)
