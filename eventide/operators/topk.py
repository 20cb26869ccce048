"""Top-k per group in two steps, so a group with very many candidates is
ranked in parallel slices before the final ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups: list[str], order: list[Column], k: int,
          spread_on: str, slices: int = 64, rank_col: str = "rk") -> DataFrame:
    """Rows ranked 1..k per ``groups`` by ``order`` (which must be a total
    order). Candidates are first cut to the top k within each of ``slices``
    hash slices of ``spread_on``; the final ranking then sees at most
    ``slices * k`` rows per group."""
    sl = F.pmod(F.xxhash64(F.col(spread_on)), F.lit(slices))
    stage1 = (df.withColumn("_sl", sl)
              .withColumn("_r1", F.row_number().over(Window.partitionBy(*groups, "_sl").orderBy(*order)))
              .where(F.col("_r1") <= k).drop("_r1", "_sl"))
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return (stage1.withColumn(rank_col, F.row_number().over(w2))
            .where(F.col(rank_col) <= k))
