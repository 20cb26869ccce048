"""Ordered scans of a table that go on from one micro-batch of a stream to the next.

What a scan needs to know of earlier records fits into records of the same shape: a
payment that still waits, or a word with the number of times it came. A batch is
scanned together with those that the batch before it left, by the same operator that
scans a whole table. So a key with most of the records is shared among tasks, and
many keys with few records each cost no call of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.sinks.keyed_table import KeyedTable
from eventide.streaming.carried import CarriedState


class ContinuedScan:
    """A ``foreachBatch`` function. ``results`` and ``keep`` turn scanned records into
    what the batch adds to the folder ``path`` and into the records for the next batch."""

    def __init__(self, path: str, state_path: str, record_schema: str, results: Callable[[DataFrame], DataFrame],
                 keep: Callable[[DataFrame], DataFrame], scan: Callable[[DataFrame], DataFrame] | None = None):
        self.written, self.kept = KeyedTable(path, []), CarriedState(state_path, record_schema)
        self.scan, self.results, self.keep = scan, results, keep

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self.kept.before(batch.sparkSession, batch_id)
        # A scan joins its rows with themselves, where a cached union is not found again and the
        # stream's own steps, with their state, would run anew for each side.
        rows = earlier.unionByName(batch).localCheckpoint()
        scanned = self.scan(rows).persist() if self.scan else rows
        try:
            self.written.write_batch(self.results(scanned), batch_id)
            self.kept.leave(self.keep(scanned).select(*earlier.columns), batch_id)
        finally:
            scanned.unpersist()

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The results of all batches."""
        return self.written.read_all(spark, schema).drop("batch")
