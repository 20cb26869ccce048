"""Message-topic records and writers.

A topic record is ``key`` (bytes or null) and ``value`` (text). With a
broker address the records go to Kafka through Spark's Kafka connector;
without one they are appended to a folder of Parquet files, one folder per
topic, which keeps the same record shape for tests and local runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import bucket_bounds, with_bucket
from eventide.session import new_run_dir

RANGE_ROWS = 5_000_000
#: More than the partitions of any topic.
TOPIC_PARTITIONS = 1 << 16


def topic_records(df: DataFrame, value: Column, key: Column | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    k = F.encode(key, "UTF-8") if key is not None else F.lit(None).cast("binary")
    return df.select(*(keep or []), k.alias("key"), value.cast("string").alias("value"))


def write_topic(records: DataFrame, topic: str, servers: str | None = None,
                folder: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Publish ``key, value`` records at least once. Returns what the topic's
    folder holds then, or the records as given when they went to a broker."""
    out = records.select("key", "value")
    if servers:
        opts = {"kafka.bootstrap.servers": servers, "topic": topic}
        if records.isStreaming:
            w = out.writeStream.format("kafka").options(**opts)
            w.option("checkpointLocation", checkpoint).start()
        else:
            out.write.format("kafka").options(**opts).save()
        return records
    if folder is None:
        raise ValueError("give a broker address or a folder")
    path = f"{folder.rstrip('/')}/{topic}"
    records.write.mode("append").parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path)


def write_topic_in_order(records: DataFrame, topic: str, order: str, servers: str | None = None,
                         folder: str | None = None, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Publish records so that those of one key arrive by ``order``.

    The records are written once, in folders of successive ranges of ``order``.
    Within a range a key's records share a task, so that even a key with most of
    the records never puts more than about ``range_rows`` there. Without a broker
    these folders are the topic; with one, they are published one after another."""
    if not servers and folder is None:
        raise ValueError("give a broker address or a folder")
    spark = records.sparkSession
    path = new_run_dir(spark, topic) if servers else f"{folder.rstrip('/')}/{topic}"
    bounds = bucket_bounds(records, order, -(-records.count() // range_rows))
    ranged = with_bucket(records, order, bounds, out="range")
    (ranged.repartition("range", "key").sortWithinPartitions("range", "key", order)
     .write.mode("append").partitionBy("range").parquet(path))
    written = spark.read.schema(ranged.schema).parquet(path)
    for i in range(len(bounds) + 2 if servers else 0):  # the last one holds records without ``order``
        part = written.where(F.col("range") == i).drop("range")
        write_topic(part.repartition("key").sortWithinPartitions("key", order), topic, servers)
    return written.drop("range")


def read_topic(spark: SparkSession, servers: str, topic: str, group: str | None = None,
               starting: str = "earliest") -> DataFrame:
    """Stream a topic's values as text, starting at ``starting`` when the
    checkpoint has no offsets yet. ``seq`` joins offset and partition: it is
    unique in the topic and rises within each partition."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", starting))
    if group:
        r = r.option("kafka.group.id", group)
    return identified(r.load())


def identified(messages: DataFrame) -> DataFrame:
    """Kafka's columns of a message to ``seq, received_at, value``."""
    seq = F.col("offset") * TOPIC_PARTITIONS + F.col("partition")
    return messages.select(seq.alias("seq"), F.col("timestamp").alias("received_at"),
                           F.col("value").cast("string").alias("value"))
