"""Helpers the corpus operators share: words, staging, global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir

#: A word: a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Stands for a missing document id in keys and orders, so it sorts first.
NO_ID = -(2 ** 63)


def table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table in the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").select(*columns)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage: a later stage, or a retry after an executor is
    lost, reads the files and computes nothing again. Empty results keep their
    schema."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Two columns ``k``, ``h`` that name a document row by its id and text;
    only rows equal in both share them."""
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("k"),
            F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("h")]


def in_order(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Range-partition narrow rows by ``order``; column ``part`` numbers the
    partitions in that order. Staged, so that the numbers never change."""
    df = df.repartitionByRange(*order)
    return staged(df.withColumn("part", F.spark_partition_id()), name)


def range_heads(keys: DataFrame, ranges: int) -> list[tuple[int, int]]:
    """The least (k, h) of each of at most ``ranges`` even ranges of ``keys``, in order."""
    parts = keys.repartitionByRange(ranges, "k", "h").groupBy(F.spark_partition_id().alias("part"))
    return sorted((r["head"]["k"], r["head"]["h"]) for r in parts.agg(F.min(F.struct("k", "h")).alias("head")).collect())


def running_start(ordered: DataFrame, value: str, order: list[str], group: str) -> DataFrame:
    """Add ``start``: the sum of ``value`` over the rows of the same ``group``
    before this one. ``ordered`` comes from ``in_order`` with ``group`` first
    in its order; sums are taken per range partition and shifted by the totals
    of the partitions before, one row per partition and group."""
    sums = ordered.groupBy(group, "part").agg(F.sum(value).alias("s"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(group).alias("g"), F.col("part").alias("p"),
                       F.coalesce(F.sum("s").over(before), F.lit(0)).alias("shift"))
    inside = (Window.partitionBy(group, "part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ordered.withColumn("start", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(sums, F.col(group).eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
            .withColumn("start", F.col("start") + F.col("shift")).drop("g", "p", "shift"))
