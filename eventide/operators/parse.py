"""Parsers for the raw topics: delimited lines to typed records.

A parser returns every input row with its parsed columns and a boolean
``_valid``; callers route invalid rows to a quarantine output instead of
failing the job, which is what one bad line would do to a strict parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.fields import (
    field_at, is_bigint_text, is_int_text, java_split, strip_ctrl, to_bigint, to_int,
)


def _fields(df: DataFrame, value: str, n: int, trim: bool) -> DataFrame:
    parts = java_split(F.col(value), ",")
    d = df.withColumn("_parts", parts)
    for i in range(n):
        f = field_at(F.col("_parts"), i)
        d = d.withColumn(f"_f{i + 1}", strip_ctrl(f) if trim else f)
    return d.withColumn("_nf", F.size("_parts"))


def parse_clicks(df: DataFrame, value: str = "value", trim: bool = True) -> DataFrame:
    """``user,url,ts`` lines; later fields ignored. With ``trim`` each field
    loses characters up to U+0020 at both ends."""
    d = _fields(df, value, 3, trim)
    valid = F.coalesce((F.col("_nf") >= 3) & is_bigint_text(F.col("_f3")), F.lit(False))
    return (d.withColumn("_valid", valid)
            .withColumn("user_name", F.when(valid, F.col("_f1")))
            .withColumn("url", F.when(valid, F.col("_f2")))
            .withColumn("ts", F.when(valid, to_bigint(F.col("_f3"))))
            .drop("_parts", "_nf", "_f1", "_f2", "_f3"))


def parse_readings(df: DataFrame, value: str = "value", trim: bool = True) -> DataFrame:
    """``id,vc,ts`` lines with an int level and a bigint time."""
    d = _fields(df, value, 3, trim)
    valid = F.coalesce((F.col("_nf") >= 3) & is_int_text(F.col("_f2")) & is_bigint_text(F.col("_f3")),
                       F.lit(False))
    return (d.withColumn("_valid", valid)
            .withColumn("id", F.when(valid, F.col("_f1")))
            .withColumn("vc", F.when(valid, to_int(F.col("_f2"))))
            .withColumn("ts", F.when(valid, to_bigint(F.col("_f3"))))
            .drop("_parts", "_nf", "_f1", "_f2", "_f3"))


def parse_payments(df: DataFrame, side: str, value: str = "value") -> DataFrame:
    """App lines ``order_id,event_type,ts`` (``side='app'``) or provider lines
    ``order_id,event_type,provider,ts`` (``side='psp'``), trimmed."""
    n = 3 if side == "app" else 4
    d = _fields(df, value, n, True)
    ts_f = F.col(f"_f{n}")
    valid = F.coalesce((F.col("_nf") >= n) & is_bigint_text(ts_f), F.lit(False))
    provider = F.col("_f3") if side == "psp" else F.lit(None).cast("string")
    return (d.withColumn("_valid", valid)
            .withColumn("side", F.lit(side))
            .withColumn("order_id", F.when(valid, F.col("_f1")))
            .withColumn("event_type", F.when(valid, F.col("_f2")))
            .withColumn("provider", F.when(valid, provider))
            .withColumn("ts", F.when(valid, to_bigint(ts_f)))
            .drop("_parts", "_nf", *[f"_f{i}" for i in range(1, n + 1)]))


def parse_limit(value: str = "value"):
    """A limit control value: null means the default, an int written with
    an optional sign and nothing else is that limit; anything else is not a
    limit at all. Returns (is_limit, limit or null)."""
    c = F.col(value)
    ok = c.isNull() | is_int_text(c)
    return F.coalesce(ok, F.lit(False)), to_int(c)
