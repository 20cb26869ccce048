"""Running "top three so far" per key, in arrival order.

The list a sensor keeps: append each level; once it holds four, sort
ascending and drop the smallest. After n readings the list is therefore
the readings in arrival order while n <= 3, and the three largest so far
in ascending order after that, equal values kept.

The k-th largest of a prefix is computed with windows only, using
``top2(j) = max over i <= j of min(v_i, top1(i-1))`` and
``top3(j) = max over i <= j of min(v_i, top2(i-1))``, and carried across
quantile buckets of the order column with the union rule
``third(A + B) = max(A3, B3, min(A1, B2), min(A2, B1))``. No per-row
history is materialised, so the cost is linear in the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import BKT, UP, _join_carry, arranged, by_key

_NONE = -(2 ** 63)  # stands for "no value yet" below every real level


def running_top3(df: DataFrame, keys: list[str], order: list[str], value: str,
                 out: str = "top3", n_buckets: int | None = None) -> DataFrame:
    base, kcols, tasks = arranged(df, keys, order[0], n_buckets)
    base, part = base.distinct(), [*kcols, BKT]
    v = F.col(value).cast("bigint")
    none = F.lit(_NONE)
    w = Window.partitionBy(*part).orderBy(*order)
    inc, exc = w.rowsBetween(UP, 0), w.rowsBetween(UP, -1)
    within = (base.withColumn("_rn", F.row_number().over(w))
              .withColumn("_t1", F.max(v).over(inc))
              .withColumn("_p1", F.coalesce(F.max(v).over(exc), none))
              .withColumn("_c2", F.least(v, F.col("_p1")))
              .withColumn("_t2", F.max("_c2").over(inc))
              .withColumn("_p2", F.coalesce(F.max("_c2").over(exc), none))
              .withColumn("_t3", F.max(F.least(v, F.col("_p2"))).over(inc))
              .withColumn("_last3", F.collect_list(F.col(value)).over(w.rowsBetween(-2, 0))))

    state = F.struct("_t1", "_t2", "_t3")
    first3 = F.transform(
        F.array_sort(F.collect_list(F.when(F.col("_rn") <= 3, F.struct("_rn", F.col(value).alias("v"))))),
        lambda x: x["v"])
    summary = (within.groupBy(*part)
               .agg(F.max_by(state, F.col(order[0]) if len(order) == 1 else F.struct(*order)).alias("_s"), F.count(F.lit(1)).alias("_scnt"),
                    first3.alias("_sfirst")))
    wb = Window.partitionBy(*kcols).orderBy(BKT) if keys else Window.orderBy(BKT)
    wbx = wb.rowsBetween(UP, -1)
    s1, s2, s3 = F.col("_s._t1"), F.col("_s._t2"), F.col("_s._t3")
    prefix = (by_key(summary, kcols, tasks)
              .withColumn("_a1", F.coalesce(F.max(s1).over(wbx), none))
              .withColumn("_k2", F.greatest(s2, F.least(s1, F.col("_a1"))))
              .withColumn("_a2", F.coalesce(F.max("_k2").over(wbx), none))
              .withColumn("_k3", F.greatest(s3, F.least(F.col("_a1"), s2), F.least(F.col("_a2"), s1)))
              .withColumn("_a3", F.coalesce(F.max("_k3").over(wbx), none))
              .withColumn("_pcnt", F.coalesce(F.sum("_scnt").over(wbx), F.lit(0)))
              .withColumn("_pfirst", F.flatten(F.collect_list("_sfirst").over(wb.rowsBetween(-2, -1))))
              .select(*part, "_a1", "_a2", "_a3", "_pcnt", "_pfirst"))

    j = _join_carry(within, prefix, part, small=not keys)
    a1, a2, a3 = F.col("_a1"), F.col("_a2"), F.col("_a3")
    t1, t2, t3 = F.col("_t1"), F.col("_t2"), F.col("_t3")
    top1 = F.greatest(a1, t1)
    top2 = F.greatest(a2, t2, F.least(a1, t1))
    top3 = F.greatest(a3, t3, F.least(a1, t2), F.least(a2, t1))
    n = F.col("_pcnt") + F.col("_rn")
    lst = F.when(n <= 3, F.concat("_pfirst", "_last3")).otherwise(
        F.array(top3.cast("int"), top2.cast("int"), top1.cast("int")))
    drop = ["_rn", "_t1", "_p1", "_c2", "_t2", "_p2", "_t3", "_last3", "_a1", "_a2", "_a3",
            "_pcnt", "_pfirst", BKT, *[c for c in kcols if c not in keys]]
    return j.withColumn(out, lst).drop(*drop)
