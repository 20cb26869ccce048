"""Output jobs: JSON-line buckets, topics, idempotent tables and caller
writers, fed from the click table or the click topic.

Stream jobs replay the table as a file stream and run it twice on one
checkpoint, as a restart would, and return what their sink holds after.
"""

from __future__ import annotations

import json
import uuid as _uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.fields import java_split, strip_ctrl
from eventide.functions.records import click_json
from eventide.functions.time import minute_bucket
from eventide.operators.parse import parse_clicks
from eventide.operators.scan import Running, running
from eventide.session import new_run_dir
from eventide.sinks.keyed_table import KeyedTable
from eventide.sinks.topics import topic_records, write_topic, write_topic_in_order
from eventide.sources.tables import read_table, records, stream_table
from eventide.streaming.runner import run_available, to_files
from eventide.streaming.window_counts import LateAwareWindowCounts

ROLL_RECORDS = 100_000  # about 10 MB of click JSON lines per file


def _click_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The click table as a stream without copies. No watermark applies, which
    would also drop records that are read late."""
    s = stream_table(spark, root, "pageviews", files_per_batch)
    return s.dropDuplicates(["seq"])


def click_json_buckets(spark: SparkSession, root: str, run_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Clicks as JSON lines in one folder per UTC arrival minute
    (``bucket=yyyy-MM-dd HH-mm``). The file sink's commit log makes a
    restart neither lose nor repeat a line; files roll by record count.
    ``files_per_batch`` bounds how much of the table a micro-batch reads."""
    run = run_dir or new_run_dir(spark, "click_json_buckets")
    # Clustering by bucket gives one file per bucket and micro-batch instead
    # of one per bucket and task; a micro-batch bounds any one bucket's rows.
    lines = (_click_stream(spark, root, files_per_batch)
             .select(minute_bucket("arrival_ts").alias("bucket"), click_json().alias("value"))
             .repartition("bucket"))
    for _ in range(2):
        to_files(lines, f"{run}/out", f"{run}/chk", fmt="text", partition_by=["bucket"],
                 max_records_per_file=ROLL_RECORDS)
    return (spark.read.schema("value string, bucket string").text(f"{run}/out")
            .select("bucket", F.col("value").alias("line")))


def click_topic_json(spark: SparkSession, root: str, servers: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Every click as a JSON message value with no key."""
    recs = topic_records(records(spark, root, "pageviews", ["user_name", "url", "ts"]),
                         click_json(), keep=["seq"])
    sent = write_topic(recs, "clicks_json", servers, out_dir or new_run_dir(spark, "topics"))
    return sent.select("seq", "value")


def click_topic_keyed(spark: SparkSession, root: str, servers: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Every click keyed by its user name (UTF-8 bytes) with the JSON record
    as value. One key's messages are sent in arrival order."""
    recs = topic_records(records(spark, root, "pageviews", ["user_name", "url", "ts"]),
                         click_json(), key=F.col("user_name"), keep=["seq"])
    return write_topic_in_order(recs, "clicks_keyed", "seq", servers, out_dir or new_run_dir(spark, "topics"))


CLICK_ROW_SCHEMA = "seq long, user_name string, url string, ts long"


def click_table_upsert(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Every click upserted by ``seq`` into the table ``click_rows``; a
    replayed micro-batch writes a newer attempt and only the newest attempt
    of each batch is read, so replays and restarts leave one row per record. (With a database, ``sinks.jdbc.JdbcUpsert``
    is the same ``foreachBatch`` function against a JDBC table.)"""
    run = run_dir or new_run_dir(spark, "click_rows")
    table = KeyedTable(f"{run}/click_rows", ["seq"])
    rows = _click_stream(spark, root).select("seq", "user_name", "url", "ts")
    for _ in range(2):
        run_available(rows.writeStream.foreachBatch(table), f"{run}/chk")
    return table.read_latest(spark, CLICK_ROW_SCHEMA).select("seq", "user_name", "url", "ts")


def url_count_upsert(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Stream the click topic, count views per URL in 10 s windows behind a
    2 s watermark applied per record, and keep the counts in table
    ``url_count`` keyed by (url, stt, edt). Lines that do not parse (strict:
    no padding around the time) are set aside."""
    run = run_dir or new_run_dir(spark, "url_count")
    raw = (stream_table(spark, root, "click_lines")
           .dropDuplicates(["seq"]))
    parsed = parse_clicks(raw, trim=False)
    valid = parsed.where(F.col("_valid")).select("seq", "url", "ts")
    sink = LateAwareWindowCounts(f"{run}/url_count", "url string")
    for _ in range(2):
        run_available(valid.writeStream.foreachBatch(sink), f"{run}/chk")
    return sink.read(spark)


def field_count_topic(spark: SparkSession, root: str, servers: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Running count per trimmed third field of each click line, published
    per record as (field, running count as text); returns the final counts."""
    raw = read_table(spark, root, "click_lines", ["seq", "value"])
    parts = java_split(F.col("value"), ",")
    fields = (raw.where(F.size(parts) >= 3)
              .select("seq", strip_ctrl(F.get(parts, 2)).alias("field")))
    out = out_dir or new_run_dir(spark, "topics")
    running(fields, ["field"], ["seq"], {"cnt": Running("count")}).write.parquet(f"{out}/counted")
    counted = spark.read.schema("seq long, field string, cnt long").parquet(f"{out}/counted")
    msgs = topic_records(counted, F.col("cnt").cast("string"), key=F.col("field"), keep=["seq"])
    write_topic_in_order(msgs, "field_counts", "seq", servers, out)
    return counted.groupBy("field").agg(F.max("cnt").alias("cnt"))


class SuffixClient:
    """Stand-in for a per-task connection: opened once per task, used for
    every row, closed when the task ends or fails."""

    def __init__(self, suffix: str):
        self.suffix = suffix
        self.is_open = False

    def open(self) -> None:
        self.is_open = True

    def apply(self, values: pd.Series) -> pd.Series:
        if not self.is_open:
            raise RuntimeError("client used before open")
        return values + self.suffix

    def close(self) -> None:
        self.is_open = False


def with_task_resource(df: DataFrame, open_resource, fn, schema: str) -> DataFrame:
    """Run ``fn(pdf, resource)`` over each Arrow batch of a task, with one
    resource opened before the first batch and closed after the last, also
    when the task fails."""
    def run(batches):
        res = open_resource()
        res.open()
        try:
            for pdf in batches:
                yield fn(pdf, res)
        finally:
            res.close()
    return df.mapInPandas(run, schema)


def rich_map_json(spark: SparkSession, root: str, suffix: str = "-->redis") -> DataFrame:
    """Each click's JSON with a suffix added through a per-task client."""
    c = records(spark, root, "pageviews", ["user_name", "url", "ts"]) \
        .select("seq", click_json().alias("value"))

    def add_suffix(pdf: pd.DataFrame, client: SuffixClient) -> pd.DataFrame:
        return pdf.assign(value=client.apply(pdf["value"]))
    return with_task_resource(c, lambda: SuffixClient(suffix), add_suffix, "seq long, value string")


class JsonLinesWriter:
    """A caller's per-record writer (``open`` / ``process`` / ``close``, as
    Spark's ``foreach`` expects): writes each record as a JSON line into one
    file per partition under ``folder``. A file is written under a temporary
    name made by this attempt and given its final name only when the
    partition completes; a failed attempt removes only its own temporary
    file, and a retry moves its file onto the same final name."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs
        self.fs, base = fs.FileSystem.from_uri(self.folder)
        self.fs.create_dir(base, recursive=True)
        self.final = f"{base}/part-{partition_id:05d}-{epoch_id}.jsonl"
        self.tmp = f"{self.final}.{_uuid.uuid4().hex}.tmp"
        self.out = self.fs.open_output_stream(self.tmp)
        return True

    def process(self, row) -> None:
        self.out.write((json.dumps({"seq": row["seq"], "json": row["json"]}) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        self.out.close()
        if error is None:
            self.fs.move(self.tmp, self.final)
        else:
            self.fs.delete_file(self.tmp)


def foreach_record(df: DataFrame, writer) -> None:
    """Hand every record of a batch DataFrame to ``writer`` (stream
    DataFrames use ``writeStream.foreach(writer)`` with the same object)."""
    def run(rows):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        writer.open(ctx.partitionId(), 0)
        err = None
        try:
            for r in rows:
                writer.process(r)
        except Exception as e:
            err = e
            raise
        finally:
            writer.close(err)
    df.foreachPartition(run)


def custom_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every click handed to a caller's writer; the example writer records
    each click as a JSON line. Returns what the writer wrote."""
    folder = out_dir or new_run_dir(spark, "custom_sink")
    c = records(spark, root, "pageviews", ["user_name", "url", "ts"]) \
        .select("seq", click_json().alias("json"))
    foreach_record(c, JsonLinesWriter(folder))
    return spark.read.schema("seq long, json string").json(f"{folder}/*.jsonl")
