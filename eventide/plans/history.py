"""The shop's click history: one typed table, by event day, of the clicks from all
producers as they arrive, with unreadable lines beside it.

Clicks and unreadable lines go into one file sink, in folders of their own. A
micro-batch is then committed as a whole: however the stream stops, no record is
lost, repeated, or found in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import time_slice
from eventide.operators.parse import parse_clicks
from eventide.session import new_run_dir
from eventide.sources.tables import stream_table
from eventide.streaming.runner import to_files, use_rocksdb_state

DAY = 86_400_000
HISTORY_SCHEMA = "seq long, source string, user_name string, url string, ts long, value string"
CLICKS, UNREADABLE = "clicks", "unreadable"


def json_click(value: str = "value") -> Column:
    """A struct of user_name, url and ts if the text is a JSON object with a whole
    number ``ts`` and texts (or nothing) for ``url`` and ``user``, else null.

    Spark's parser ignores what follows a complete value, so the text is parsed as
    the first element of an array whose second is the text's own hash: only a text
    that is one whole value leaves the hash in its place."""
    mark = F.xxhash64(value)
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(","), mark.cast("string"), F.lit("]")))

    def kind(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.try_variant_get(parsed, path, "variant")), F.lit("VOID"))

    texts = kind("$[0].url").isin("STRING", "VOID") & kind("$[0].user").isin("STRING", "VOID")
    whole = F.try_variant_get(parsed, "$[1]", "bigint") == mark
    return F.when(whole & (kind("$[0].ts") == "BIGINT") & texts, F.struct(
        F.try_variant_get(parsed, "$[0].user", "string").alias("user_name"),
        F.try_variant_get(parsed, "$[0].url", "string").alias("url"),
        F.try_variant_get(parsed, "$[0].ts", "bigint").alias("ts")))


def click_history(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Every record of both feeds, typed, with its ``output`` and event ``day``. A
    line that is no click keeps its text in ``value``."""
    read = parse_clicks(lines.select("seq", "value", json_click().alias("json")))
    comma = F.when(F.col("_valid"), F.struct("user_name", "url", "ts"))
    source = F.when(F.col("json").isNotNull(), "json").when(F.col("_valid"), "line")
    typed = read.select("seq", source.alias("source"), F.coalesce("json", comma).alias("c"), "value")
    rows = (table.select("seq", F.lit("table").alias("source"), "user_name", "url", "ts", F.lit(None).cast("string").alias("value"))
            .unionByName(typed.select("seq", "source", "c.*", F.when(F.col("source").isNull(), F.col("value")).alias("value"))))
    output = F.when(F.col("source").isNull(), UNREADABLE).otherwise(CLICKS)
    return rows.withColumn("output", output).withColumn("day", time_slice("ts", DAY))


def click_history_build(spark: SparkSession, root: str, run_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Build the history in ``run_dir``, stopped and resumed on one checkpoint, and
    return its clicks. The folder ``output=unreadable`` holds the other lines."""
    use_rocksdb_state(spark)
    run = run_dir or new_run_dir(spark, "click_history")
    table, lines = (stream_table(spark, root, name, files_per_batch).dropDuplicates(["seq"])
                    for name in ("pageviews", "click_lines"))
    for _ in range(2):
        to_files(click_history(table, lines), f"{run}/history", f"{run}/chk", partition_by=["output", "day"])
    return read_history(spark, f"{run}/history", CLICKS).select("seq", "source", "user_name", "url", "ts", "day")


def read_history(spark: SparkSession, path: str, output: str) -> DataFrame:
    """One output of the history; a filter on ``day`` reads only those days."""
    rows = spark.read.schema(f"{HISTORY_SCHEMA}, output string, day long").parquet(path)
    return rows.where(F.col("output") == output).drop("output")
