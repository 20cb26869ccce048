"""State that a ``foreachBatch`` function hands from one micro-batch to the next.

Every batch writes the whole state that the next one needs into a folder of its
own. A batch that is replayed after a restart reads what the batch before it left,
so it does the same work again and neither loses nor repeats anything. Only the
last batch's folder is ever read again; older ones may be expired at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.keyed_table import KeyedTable


class CarriedState:
    def __init__(self, path: str, schema: str):
        self.table, self.schema = KeyedTable(path, []), schema

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` left; empty for the first one."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(f"{self.schema}, attempt string").parquet(self.table.batch_path(batch_id - 1))
        newest = rows.agg(F.max("attempt").alias("newest"))
        return rows.join(F.broadcast(newest), F.col("attempt") == F.col("newest")).drop("attempt", "newest")

    def leave(self, state: DataFrame, batch_id: int) -> None:
        self.table.write_batch(state, batch_id)
