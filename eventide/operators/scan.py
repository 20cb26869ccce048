"""Ordered scans that stay distributed.

Many stream operators depend on arrival order: a sensor's previous level,
a user's running click count, the largest event time seen so far over the
whole stream. A plain ``Window.partitionBy(key).orderBy(seq)`` puts every
row of a key into one task, and an unpartitioned window puts the whole
table into one task. Both break when one key carries a large share of the
rows.

The scan here splits the order column into quantile ranges ("buckets"):

1. A random sample of the order column, of a fixed size per bucket, gives
   the bucket bounds (no shuffle of rows).
2. Rows are hash-partitioned on (key, bucket) once; inside each partition
   a window computes the running value within the bucket.
3. Each (key, bucket) is summarised to one row. A window over buckets per
   key (at most ``n_buckets`` rows per key) gives the carry-in from all
   earlier buckets.
4. The carry-in is joined back on (key, bucket) and combined with the
   within-bucket value.

Ranges and tasks grow in number with the table, so that a task orders a bounded
number of rows whatever the key skew, and the only full shuffle is step 2.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import shuffle_partitions

#: A range then holds its share of the rows to within about 10%.
SAMPLED_PER_BUCKET = 100
#: Rows that a task should hold at a time.
ROWS_PER_TASK = 200_000
BKT = "_bkt"
UP = Window.unboundedPreceding


def tasks_for(df: DataFrame, rows: int) -> int | None:
    """How many tasks ``rows`` rows need, or None where the session's own
    settings give each task few enough."""
    spark, needed = df.sparkSession, -(-rows // ROWS_PER_TASK)
    partitions = shuffle_partitions(spark)
    # Adaptive execution may join partitions until only one per core is left.
    return max(needed, partitions) if needed > min(partitions, spark.sparkContext.defaultParallelism) else None


def spread(df: DataFrame, rows: int, cols: list[str]) -> DataFrame:
    """Hash a large table of about ``rows`` rows on ``cols`` over as many tasks as
    it needs, so that grouping by ``cols`` holds few groups per task. A table
    that is small enough is left as it is."""
    tasks = tasks_for(df, rows)
    return df.repartition(tasks, *cols) if tasks else df


def bucket_bounds(df: DataFrame, col: str, n_buckets: int, rows: int | None = None) -> list[float]:
    """Approximate quantile bounds of ``col`` splitting it into ``n_buckets``
    ranges, from a random sample of about ``SAMPLED_PER_BUCKET`` values per
    range, whatever the number of rows or tasks. The bounds only balance the
    work: results are the same for any bounds. ``rows`` saves counting the table."""
    if n_buckets <= 1:
        return []
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    rows, wanted = values.count() if rows is None else rows, SAMPLED_PER_BUCKET * n_buckets
    if rows > wanted:
        values = values.sample(wanted / rows, seed=7)
    drawn = np.sort(values.toPandas()["v"].to_numpy())
    if not len(drawn):
        return []
    cuts = drawn[np.arange(1, n_buckets) * len(drawn) // n_buckets]
    return np.unique(cuts).tolist()


def with_bucket(df: DataFrame, col: str, bounds: list[float], out: str = BKT) -> DataFrame:
    """Number the quantile range holding ``col`` (monotone in ``col``)."""
    if not bounds:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf"), *bounds, float("inf")]
    tmp = f"{out}_d"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out + "_f", handleInvalid="keep")
    staged = df.withColumn(tmp, F.col(col).cast("double"))
    return (b.transform(staged)
            .withColumn(out, F.col(out + "_f").cast("int"))
            .drop(tmp, out + "_f"))


@dataclass
class Running:
    """One running value. ``kind`` is one of ``sum``, ``count``, ``max``,
    ``min``, ``prev`` (value of the previous row), ``list`` (non-null values so
    far, in order) or ``set`` (distinct non-null values so far, sorted). ``inclusive`` says
    whether the current row is part of its own result."""

    kind: str
    col: str | None = None
    inclusive: bool = True


def null_free_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable keys by a (is-null flag, filled value) pair.

    Grouping, windows and joins on the pair treat a null key as a group of
    its own, like the key itself, but a join on it is a plain equi-join, so
    it can reuse a partitioning on the same columns instead of reshuffling
    (a null-safe join rewrites its keys into new expressions)."""
    cols = []
    for i, k in enumerate(keys):
        field = df.schema[k]
        if not field.nullable:
            cols.append(k)
            continue
        t = field.dataType.simpleString()
        fill = F.lit("") if t == "string" else F.lit(0).cast(t)
        df = (df.withColumn(f"_kn{i}", F.col(k).isNull())
              .withColumn(f"_kv{i}", F.coalesce(F.col(k), fill)))
        cols += [f"_kn{i}", f"_kv{i}"]
    return df, cols


def restore_keys(df: DataFrame, keys: list[str], kcols: list[str]) -> DataFrame:
    """Rebuild the original keys from the columns of ``null_free_keys``."""
    for i, k in enumerate(keys):
        if k not in kcols:
            df = df.withColumn(k, F.when(~F.col(f"_kn{i}"), F.col(f"_kv{i}")))
    return df.drop(*[c for c in kcols if c not in keys])


def _join_carry(left: DataFrame, carry: DataFrame, part: list[str], small: bool) -> DataFrame:
    """Attach the carry-in table (one row per part values) to its rows."""
    if small:
        carry = F.broadcast(carry)
    return left.join(carry, part, "left")


def bucketed(df: DataFrame, order_col: str, n_buckets: int | None = None, rows: int | None = None) -> DataFrame:
    """Add each row's range of ``order_col``; by default, four ranges per task."""
    rows = df.count() if rows is None else rows
    n = n_buckets or max(8, 4 * (tasks_for(df, rows) or shuffle_partitions(df.sparkSession)))
    return with_bucket(df, order_col, bucket_bounds(df, order_col, n, rows))


def arranged(df: DataFrame, keys: list[str], order_col: str,
             n_buckets: int | None = None) -> tuple[DataFrame, list[str], int | None]:
    """Cut rows into ranges of ``order_col`` and hash them on (keys, range).
    Returns them, their null-free key columns and what ``tasks_for`` gives."""
    rows = df.count()
    tasks = tasks_for(df, rows)
    b, kcols = null_free_keys(bucketed(df, order_col, n_buckets, rows), keys)
    part = [*kcols, BKT]
    return (b.repartition(tasks, *part) if tasks else b.repartition(*part)), kcols, tasks


def by_key(summary: DataFrame, kcols: list[str], tasks: int | None) -> DataFrame:
    """Bring the summaries of a key's ranges together, over ``tasks`` tasks."""
    return summary.repartition(tasks, *kcols) if tasks and kcols else summary


def _surrogates(df: DataFrame, keys: list[str]) -> list[str]:
    """The partition columns that ``null_free_keys`` made for ``keys``."""
    cols = []
    for i, k in enumerate(keys):
        cols += [f"_kn{i}", f"_kv{i}"] if f"_kn{i}" in df.columns else [k]
    return cols


def running(df: DataFrame, keys: list[str], order: list[str],
            specs: dict[str, Running], n_buckets: int | None = None,
            dedup: bool = True, keep_partitioning: bool = False,
            partitioned: bool = False, rows: int | None = None) -> DataFrame:
    """Add one column per spec holding the running value per ``keys`` in
    ``order``. ``keys`` may be empty for a scan over the whole table.

    A ``prev`` spec also adds ``<name>_found``: whether a previous row exists.
    With ``dedup`` redelivered copies (rows equal in every column) are
    removed first, reusing the scan's own shuffle.

    Scans can be chained: ``keep_partitioning`` keeps the bucket and key
    columns, and a following scan over the same keys and order with
    ``partitioned`` reuses them, and the data's existing partitioning, so it
    adds no shuffle of the rows. ``rows`` tells such a scan the table's size.
    """
    if partitioned:
        kcols = _surrogates(df, keys)
        base, tasks = df, tasks_for(df, rows or 0)
    else:
        base, kcols, tasks = arranged(df, keys, order[0], n_buckets)
        if dedup:
            base = base.distinct()
    part = [*kcols, BKT]
    w = Window.partitionBy(*part).orderBy(*order)
    w_inc = w.rowsBetween(UP, 0)
    w_exc = w.rowsBetween(UP, -1)

    within = base.withColumn("_rn", F.row_number().over(w))
    for name, s in specs.items():
        c = F.col(s.col) if s.col else None
        frame = w_inc if s.inclusive else w_exc
        if s.kind == "sum":
            e = F.sum(c).over(frame)
        elif s.kind == "count":
            e = F.count(F.lit(1)).over(frame)
        elif s.kind == "max":
            e = F.max(c).over(frame)
        elif s.kind == "min":
            e = F.min(c).over(frame)
        elif s.kind == "prev":
            e = F.lag(c, 1).over(w)
        elif s.kind == "list":
            e = F.collect_list(c).over(frame)
        elif s.kind == "set":
            e = F.collect_set(c).over(frame)
        else:
            raise ValueError(f"unknown running kind {s.kind!r}")
        within = within.withColumn(f"_w_{name}", e)

    # One summary row per (key, bucket), from the bucket's own rows.
    # A single order column keeps max_by's buffer fixed-width (hash aggregate).
    ord_struct = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(o) for o in order])
    aggs = []
    for name, s in specs.items():
        c = F.col(s.col) if s.col else None
        if s.kind == "sum":
            aggs.append(F.sum(c).alias(f"_s_{name}"))
        elif s.kind == "count":
            aggs.append(F.count(F.lit(1)).alias(f"_s_{name}"))
        elif s.kind == "max":
            aggs.append(F.max(c).alias(f"_s_{name}"))
        elif s.kind == "min":
            aggs.append(F.min(c).alias(f"_s_{name}"))
        elif s.kind == "prev":
            aggs.append(F.max_by(c, ord_struct).alias(f"_s_{name}"))
        elif s.kind == "list":
            items = F.array_sort(F.collect_list(
                F.when(c.isNotNull(), F.struct(F.struct(*order).alias("o"), c.alias("v")))))
            aggs.append(F.transform(items, lambda x: x["v"]).alias(f"_s_{name}"))
        elif s.kind == "set":
            aggs.append(F.collect_set(c).alias(f"_s_{name}"))
    summary = by_key(base.groupBy(*part).agg(*aggs), kcols, tasks)

    # Carry-in from all earlier buckets of the same key.
    wb = Window.partitionBy(*kcols).orderBy(BKT) if keys else Window.orderBy(BKT)
    wb_exc = wb.rowsBetween(UP, -1)
    prefix = summary
    for name, s in specs.items():
        sc = F.col(f"_s_{name}")
        if s.kind in ("sum", "count"):
            e = F.sum(sc).over(wb_exc)
        elif s.kind == "max":
            e = F.max(sc).over(wb_exc)
        elif s.kind == "min":
            e = F.min(sc).over(wb_exc)
        elif s.kind == "prev":
            prefix = prefix.withColumn(f"_p_{name}_found", F.lag(F.lit(True), 1).over(wb).isNotNull())
            e = F.lag(sc, 1).over(wb)
        elif s.kind == "list":
            e = F.flatten(F.collect_list(sc).over(wb_exc))
        elif s.kind == "set":
            # Carry each value only from the bucket where it first appears, so
            # the carried arrays grow by new values, not by whole bucket sets.
            firsts = (summary.select(*kcols, BKT, F.explode(sc).alias("_v"))
                      .groupBy(*kcols, "_v").agg(F.min(BKT).alias(BKT))
                      .groupBy(*kcols, BKT).agg(F.collect_list("_v").alias(f"_n_{name}")))
            prefix = prefix.join(firsts, [*kcols, BKT], "left")
            e = F.flatten(F.collect_list(f"_n_{name}").over(wb_exc))
            prefix = prefix.withColumn(f"_p_{name}", e).drop(f"_n_{name}")
            continue
        prefix = prefix.withColumn(f"_p_{name}", e)
    prefix = prefix.drop(*[f"_s_{n}" for n in specs])

    out = _join_carry(within, prefix, part, small=not keys)
    for name, s in specs.items():
        wcol, pcol = F.col(f"_w_{name}"), F.col(f"_p_{name}")
        if s.kind == "sum":
            e = F.when(pcol.isNull(), wcol).when(wcol.isNull(), pcol).otherwise(pcol + wcol)
        elif s.kind == "count":
            e = F.coalesce(pcol, F.lit(0)) + wcol
        elif s.kind == "max":
            e = F.greatest(pcol, wcol)
        elif s.kind == "min":
            e = F.least(pcol, wcol)
        elif s.kind == "prev":
            first = F.col("_rn") == 1
            out = out.withColumn(f"{name}_found", F.when(first, F.col(f"_p_{name}_found"))
                                 .otherwise(F.lit(True)))
            e = F.when(first, pcol).otherwise(wcol)
        elif s.kind == "list":
            e = F.concat(pcol, wcol)
        elif s.kind == "set":
            e = F.array_sort(F.array_union(pcol, wcol))
        out = out.withColumn(name, e)
    kept = [] if keep_partitioning else [BKT, *[c for c in kcols if c not in keys]]
    drop = ["_rn", *kept,
            *[f"_w_{n}" for n in specs], *[f"_p_{n}" for n in specs],
            *[f"_p_{n}_found" for n, s in specs.items() if s.kind == "prev"]]
    return out.drop(*drop)
