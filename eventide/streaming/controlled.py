"""A data feed under a control feed, both live.

Each data record takes the control record that arrived last before it. As the two
feeds are read at their own pace, a data record waits until both are known up to
its arrival time: by a newer record of each feed or, while one is silent, by a
tick of the clock. So the result doesn't depend on how the feeds are cut into
micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.asof import asof_control
from eventide.sinks.keyed_table import KeyedTable
from eventide.streaming.arrival_clock import LAG_MS
from eventide.streaming.carried import CarriedState

DATA, CONTROL, TICK = "data", "control", "tick"


def merged_feeds(data: DataFrame, control: DataFrame, ticks: DataFrame, arrival: str, value: str) -> DataFrame:
    """One stream of both feeds and the clock. ``data`` and ``control`` have
    ``seq``; the timestamps of their arrival are in ``arrival`` and ``received_at``."""
    row = F.struct(*[c for c in data.columns if c not in ("seq", arrival)])
    return (data.select(F.lit(DATA).alias("feed"), "seq", F.col(arrival).alias("clock"), row.alias("row"))
            .unionByName(control.select(F.lit(CONTROL).alias("feed"), "seq", F.col("received_at").alias("clock"),
                                        F.col(value).alias("value")), allowMissingColumns=True)
            .unionByName(ticks.select(F.lit(TICK).alias("feed"), "clock"), allowMissingColumns=True))


class ControlledFeed:
    """A ``foreachBatch`` function over ``merged_feeds``. It keeps the records that
    wait and the control records that may still apply."""

    def __init__(self, path: str, row_schema: str, value_type: str, lag_ms: int = LAG_MS):
        self.row_schema, self.value_type, self.lag_ms = row_schema, value_type, lag_ms
        self.state = CarriedState(f"{path}/waiting", f"feed string, seq long, clock timestamp, "
                                                     f"row struct<{row_schema}>, value {value_type}")
        self.known = CarriedState(f"{path}/known", "feed string, clock timestamp")
        self.results = KeyedTable(f"{path}/results", ["seq"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, feed = batch.sparkSession, F.col("feed")
        read = {r["feed"]: r["clock"] for r in self.known.before(spark, batch_id).collect()}
        passed = self._passed(read)
        if passed is not None:  # earlier records have been dealt with: these are redelivered copies
            batch = batch.where((feed == TICK) | (F.col("clock") >= passed))
        rows = self.state.before(spark, batch_id).unionByName(batch).persist()
        try:
            for r in rows.groupBy("feed").agg(F.max("clock").alias("clock")).collect():
                read[r["feed"]] = max(r["clock"], read.get(r["feed"], r["clock"]))
            passed = self._passed(read)
            ready = F.lit(False) if passed is None else F.col("clock") < passed
            controls = rows.where(feed == CONTROL).select("seq", "clock", "value")
            data = rows.where((feed == DATA) & ready).select("seq", "row.*")
            self.results.write_batch(asof_control(data, controls.select("seq", "value"), ["value"]), batch_id)
            last = controls.where(ready).agg(F.max("seq")).first()[0]
            applies = (feed == CONTROL) & (F.col("seq") >= (last if last is not None else -(2 ** 63)))
            self.state.leave(rows.where(applies | ((feed == DATA) & ~ready)), batch_id)
            self.known.leave(spark.createDataFrame(list(read.items()), self.known.schema), batch_id)
        finally:
            rows.unpersist()

    def _passed(self, read: dict):
        """The time before which both feeds are known: the slower one's latest
        record, or the clock less the lag where that is later."""
        tick = read.get(TICK)
        tick = tick and tick - dt.timedelta(milliseconds=self.lag_ms)
        known = [max((t for t in (read.get(f), tick) if t is not None), default=None) for f in (DATA, CONTROL)]
        return None if None in known else min(known)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every record that has been dealt with, and the control ``value`` it took."""
        schema = f"seq long, {self.row_schema.replace(':', '')}, ctl_seq long, value {self.value_type}"
        return self.results.read_latest(spark, schema)
