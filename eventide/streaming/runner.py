"""Run a streaming query over everything available, then stop.

``availableNow`` processes all input present at start in one or more
micro-batches and ends, which makes a stream job usable as a bounded
replay; the checkpoint folder lets a second run resume where the first
stopped, without losing or repeating output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors keep their state in RocksDB (spills to disk). It doesn't
    count its keys, which would cost a look-up for each one that it writes."""
    for key, value in {"providerClass": STATE_STORE, "rocksdb.trackTotalNumberOfRows": "false"}.items():
        if spark.conf.get(f"spark.sql.streaming.stateStore.{key}", None) != value:
            spark.conf.set(f"spark.sql.streaming.stateStore.{key}", value)


def _start(writer: DataStreamWriter, partitions: int | None):
    """Start a query with its own shuffle partition count.

    A stream keeps the count of its first run for its state, and adaptive
    execution does not coalesce stream shuffles, so the count should follow
    the cluster's parallelism rather than a batch-sized session setting. The
    query clones the session's settings when it starts, so the change is
    scoped to this query."""
    spark = SparkSession.getActiveSession()
    n = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, old)


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None,
                  partitions: int | None = None) -> None:
    """Start ``writer`` with ``availableNow`` on ``checkpoint`` and wait."""
    q = _start(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True),
               partitions)
    try:
        if timeout_s is None:
            q.awaitTermination()
        elif not q.awaitTermination(timeout_s):
            raise TimeoutError(f"stream did not finish in {timeout_s}s")
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()


def to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
             partition_by: list[str] | None = None, max_records_per_file: int | None = None,
             timeout_s: float | None = None) -> None:
    """Append a stream into a file sink, exactly once per record: the sink's
    own commit log skips a batch that was already written before a restart."""
    w = df.writeStream.format(fmt).option("path", path).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    run_available(w, checkpoint, timeout_s)
