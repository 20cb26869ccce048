"""Event-time and processing-time windows over epoch-millisecond columns.

On a stream, windows are Spark's own ``window`` on a timestamp with a
watermark. Over a table, window bounds are computed from the epoch column by
integer arithmetic, so a time that no timestamp can hold counts as well.
Bounds come back as epoch milliseconds ``stt`` and ``edt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import floor_to

ET = "_event_time"
#: A timestamp counts microseconds in a bigint.
MAX_TIMESTAMP_MS = (2 ** 63 - 1) // 1000


def duration(ms: int) -> str:
    return f"{int(ms)} milliseconds"


def with_event_time(df: DataFrame, ms_col: str, out: str = ET,
                    watermark_ms: int | None = None) -> DataFrame:
    """Add a timestamp column from epoch ms, optionally with a watermark
    ``watermark_ms`` behind the largest value seen.

    Under a watermark, a time that no timestamp can hold becomes null, so that
    one bad record neither stops a stream nor moves its watermark; a null time
    falls into no window."""
    ms = F.col(ms_col)
    if watermark_ms is None:
        return df.withColumn(out, F.timestamp_millis(ms))
    valid = F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), ms)
    return df.withColumn(out, F.timestamp_millis(valid)).withWatermark(out, duration(watermark_ms))


def window_col(time_col: str, size_ms: int, slide_ms: int | None = None) -> Column:
    if slide_ms is None or slide_ms == size_ms:
        return F.window(time_col, duration(size_ms))
    return F.window(time_col, duration(size_ms), duration(slide_ms))


def window_starts(ms_col: str, size_ms: int, slide_ms: int) -> Column:
    """The starts of all epoch-aligned windows that hold ``ms_col``, latest first."""
    latest = floor_to(ms_col, slide_ms)
    starts = F.array(*[latest - i * slide_ms for i in range(-(-size_ms // slide_ms))])
    return F.filter(starts, lambda start: start > F.col(ms_col) - size_ms)


def window_aggregate(df: DataFrame, keys: list[str], ms_col: str, size_ms: int,
                     aggs: list[Column], slide_ms: int | None = None,
                     time_is_timestamp: bool = False) -> DataFrame:
    """Group by ``keys`` and an epoch-aligned window of ``ms_col``; return
    ``keys, stt, edt`` and the aggregates. Partial aggregation runs before
    the shuffle, so a hot key costs one row per task, not one per click.
    With ``time_is_timestamp`` the column is an event-time timestamp
    (carrying the stream's watermark) and the plan fits a stream."""
    if time_is_timestamp:
        g = df.groupBy(*keys, window_col(ms_col, size_ms, slide_ms).alias("_w")).agg(*aggs)
        stt, edt = F.unix_millis("_w.start"), F.unix_millis("_w.end")
    else:
        sliding = slide_ms is not None and slide_ms != size_ms
        start = F.explode(window_starts(ms_col, size_ms, slide_ms)) if sliding else floor_to(ms_col, size_ms)
        g = df.withColumn("_w", start).groupBy(*keys, "_w").agg(*aggs)
        stt, edt = F.col("_w"), F.col("_w") + size_ms
    return g.select(*keys, stt.alias("stt"), edt.alias("edt"), *[c for c in g.columns if c not in (*keys, "_w")])


def window_counts(df: DataFrame, keys: list[str], ms_col: str, size_ms: int,
                  slide_ms: int | None = None, name: str = "cnt", time_is_timestamp: bool = False) -> DataFrame:
    return window_aggregate(df, keys, ms_col, size_ms, [F.count(F.lit(1)).alias(name)],
                            slide_ms=slide_ms, time_is_timestamp=time_is_timestamp)


def views_and_visitors(df: DataFrame, keys: list[str], ms_col: str, size_ms: int,
                       user: str = "user_name") -> DataFrame:
    """Page views, distinct visitors and views per visitor per window.

    Counted in two grouping steps (window and user, then window) instead of a
    distinct aggregate: both steps combine map-side, so a hot window or a
    hot user never lands in one task, and a null user counts as a visitor.
    """
    per_user = window_counts(df, [*keys, user], ms_col, size_ms, name="_pv")
    return (per_user.groupBy(*keys, "stt", "edt")
            .agg(F.sum("_pv").alias("pv"), F.count(F.lit(1)).alias("uv"))
            .withColumn("ratio", F.col("pv") / F.col("uv")))
