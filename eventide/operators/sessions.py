"""Gap sessions per key, split so that a hot key is not one task.

A session closes after ``gap_ms`` without a record; records exactly
``gap_ms`` apart share a session, and a session spans
``[first time, last time + gap_ms)``.

Rows are cut into quantile ranges of the time column and sessionised per
(key, range) in parallel. Of the partial sessions that a range yields, only the
first and the last can go on in another range. These are merged per key in time
order: at most two per range, however many records or sessions a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import BKT, UP, arranged, by_key, restore_keys


def sessions(df: DataFrame, keys: list[str], time_col: str, gap_ms: int,
             n_buckets: int | None = None, dedup: bool = True) -> DataFrame:
    """One row per session: ``keys, stt, edt, cnt``."""
    base, kcols, tasks = arranged(df, keys, time_col, n_buckets)
    part = [*kcols, BKT]
    if dedup:
        base = base.distinct()
    t = F.col(time_col)
    w = Window.partitionBy(*part).orderBy(time_col, "seq")
    prev = F.lag(t, 1).over(w)
    starts = base.withColumn("_new", F.when(prev.isNull() | (t - prev > gap_ms), 1).otherwise(0))
    local = (starts.withColumn("_lsid", F.sum("_new").over(w.rowsBetween(UP, 0)))
             .withColumn("_n", F.sum("_new").over(w.rowsBetween(UP, Window.unboundedFollowing))))
    partial = (local.groupBy(*part, "_lsid")
               .agg(F.min(t).alias("_stt"), F.max(t).alias("_last"),
                    F.count(F.lit(1)).alias("_cnt"), F.max("_n").alias("_n")))
    # Sessions inside a range are complete: each is a group of its own.
    inside = F.col("_lsid").between(2, F.col("_n") - 1)
    merged_by = [*kcols, "_in_range", "_in_place"]
    partial = by_key(partial.withColumn("_in_range", F.when(inside, F.col(BKT)).otherwise(-1))
                     .withColumn("_in_place", F.when(inside, F.col("_lsid")).otherwise(-1)), merged_by, tasks)
    wk = Window.partitionBy(*merged_by).orderBy("_stt", BKT)
    prev_last = F.max("_last").over(wk.rowsBetween(UP, -1))
    merged = (partial
              .withColumn("_new", F.when(prev_last.isNull() | (F.col("_stt") - prev_last > gap_ms), 1)
                          .otherwise(0))
              .withColumn("_gsid", F.sum("_new").over(wk.rowsBetween(UP, 0))))
    out = (merged.groupBy(*merged_by, "_gsid")
           .agg(F.min("_stt").alias("stt"), (F.max("_last") + F.lit(gap_ms)).alias("edt"),
                F.sum("_cnt").alias("cnt")))
    return restore_keys(out, keys, kcols).select(*keys, "stt", "edt", "cnt")
