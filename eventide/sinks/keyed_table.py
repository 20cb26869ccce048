"""An idempotent keyed table for ``foreachBatch``.

Each write of a micro-batch goes to a new folder
``batch=<id>/attempt=<time>-<random>``; nothing is ever replaced or removed.
A batch replayed after a restart simply writes a newer attempt, and readers
use only the newest attempt of each batch (a failed write leaves no visible
files, since Spark commits files only when the write job succeeds). Reading
keeps, per key, the row of the latest batch (``read_latest``, an upsert), by a
grouped aggregate.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import spread


class KeyedTable:
    def __init__(self, path: str, keys: list[str], retries: int = 5, backoff_s: float = 1.0):
        self.path = path.rstrip("/")
        self.keys = keys
        self.retries = retries
        self.backoff_s = backoff_s

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={int(batch_id):020d}"

    def _attempt_path(self, batch_id: int) -> str:
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return f"{self.batch_path(batch_id)}/attempt={attempt}"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; a failed write is retried up to
        ``retries`` times, each attempt into a folder of its own."""
        for attempt in range(self.retries + 1):
            try:
                df.write.parquet(self._attempt_path(batch_id))
                return
            except Exception:
                if attempt == self.retries:
                    raise
                time.sleep(self.backoff_s * (attempt + 1))

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write_batch(df, batch_id)

    def read_all(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Rows of the newest attempt of every batch, with ``batch``."""
        reader = spark.read
        if schema:
            reader = reader.schema(schema + ", batch long, attempt string")
        rows = reader.parquet(self.path)
        # ``max`` of a string would sort all rows; the set of attempts is small.
        newest = rows.groupBy("batch").agg(F.array_max(F.collect_set("attempt")).alias("attempt"))
        # One row per batch: small, so it is broadcast.
        return rows.join(F.broadcast(newest), ["batch", "attempt"], "left_semi").drop("attempt")

    def read_latest(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """One row per key: the row from the latest batch that wrote it."""
        rows = self.read_all(spark, schema)
        cols = [c for c in rows.columns if c not in (*self.keys, "batch")]
        last = spread(rows, rows.count(), self.keys).groupBy(*self.keys).agg(
            F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
        return last.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
