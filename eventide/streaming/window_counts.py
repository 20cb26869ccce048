"""Windowed counts in a stream with per-record watermark semantics.

Spark's streaming watermark advances once per micro-batch, so inside one
batch nothing is late. This ``foreachBatch`` function applies the rule per
record instead: ``M`` is the largest event time among earlier records
(earlier batches' maximum plus an ordered scan inside the batch), and a
record whose window ``[stt, edt)`` satisfies ``M >= edt + delay + lateness``
is too late: it goes to the late output and is counted nowhere.

Every other record updates its window's count, which is emitted again with
each micro-batch that changes it. Only windows that may still change are
handed on to the next batch, so a batch's work doesn't grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_to
from eventide.operators.lateness import with_max_before
from eventide.operators.scan import spread
from eventide.operators.windows import MAX_TIMESTAMP_MS
from eventide.sinks.keyed_table import KeyedTable
from eventide.streaming.carried import CarriedState


class LateAwareWindowCounts:
    """``key_schema`` lists the grouping columns, such as ``url string``. A batch
    has ``seq``, these columns and ``ts``."""

    def __init__(self, path: str, key_schema: str, ts: str = "ts", size_ms: int = 10_000,
                 delay_ms: int = 2_000, lateness_ms: int = 0):
        self.path = path.rstrip("/")
        self.keys, self.ts = [k.split()[0] for k in key_schema.split(",")], ts
        self.size, self.close_ms = size_ms, size_ms + delay_ms + lateness_ms
        self.count_schema = f"{key_schema}, stt long, edt long, cnt long"
        self.late_schema = f"seq long, {key_schema}, {ts} long, stt long"
        self.counts = KeyedTable(f"{self.path}/counts", [*self.keys, "stt", "edt"])
        self.late = KeyedTable(f"{self.path}/late", ["seq"])
        self.open = CarriedState(f"{self.path}/open", self.count_schema)
        self.mark = CarriedState(f"{self.path}/mark", "max_ts long")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Count a batch. A record whose time no timestamp can hold is set aside:
        it has no window, and it does not move the watermark."""
        spark, stt = batch.sparkSession, F.col("stt")
        prior = self.mark.before(spark, batch_id).agg(F.max("max_ts")).first()[0]
        timed = (batch.where(F.col(self.ts).between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS))
                 .select("seq", *self.keys, self.ts).persist())  # the stream's own steps then run once
        before = F.greatest("max_before", F.lit(prior).cast("long"))
        too_late = F.coalesce(before >= stt + self.close_ms, F.lit(False))
        rows = (with_max_before(timed, self.ts)
                .withColumn("stt", floor_to(self.ts, self.size)).withColumn("late", too_late).persist())
        try:
            self.late.write_batch(rows.where("late").select("seq", *self.keys, self.ts, "stt"), batch_id)
            new = rows.where("not late").select(*self.keys, "stt", (stt + self.size).alias("edt"), F.lit(1).alias("cnt"))
            held = self.open.before(spark, batch_id)
            changed = new.withColumn("new", F.lit(True)).unionByName(held.withColumn("new", F.lit(False)))
            totals = (spread(changed, rows.count(), [*self.keys, "stt"])
                      .groupBy(*self.keys, "stt", "edt").agg(F.sum("cnt").alias("cnt"), F.max("new").alias("new")))
            self.counts.write_batch(totals.where("new").drop("new"), batch_id)
            newest = rows.agg(F.greatest(F.max(self.ts), F.lit(prior).cast("long")).alias("max_ts")).first()[0]
            still_open = F.lit(True) if newest is None else stt + self.close_ms > newest
            self.open.leave(totals.where(still_open).drop("new"), batch_id)
            self.mark.leave(spark.createDataFrame([(newest,)], "max_ts long"), batch_id)
        finally:
            rows.unpersist()
            timed.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The current count of every window: keys, stt, edt, cnt."""
        return self.counts.read_latest(spark, self.count_schema)

    def read_late(self, spark: SparkSession) -> DataFrame:
        """The records that came too late."""
        return self.late.read_latest(spark, self.late_schema)
