"""Watermarks and lateness computed from arrival order.

For a record, ``M`` is the largest event time among records that arrived
before it (smaller ``seq``), over the whole stream. A bounded-disorder
watermark with delay ``d`` is ``M - d``; a window ``[stt, edt)`` has fired
once ``M >= edt + d``. A record whose window fired is late; it still counts
while ``M < edt + d + L`` (allowed lateness ``L``) and is too late after.

``M`` is a prefix maximum over the whole table, computed with the bucketed
ordered scan: per-bucket maxima are combined over at most ``n_buckets``
rows and broadcast back, so no task ever holds the whole stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import floor_to
from eventide.operators.scan import Running, running

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def with_max_before(df: DataFrame, ts: str = "ts", out: str = "max_before",
                    n_buckets: int | None = None) -> DataFrame:
    """Add ``out`` = the largest ``ts`` among records with a smaller ``seq``
    (null for the first record). Copies are removed on the way."""
    return running(df, [], ["seq"], {out: Running("max", ts, inclusive=False)},
                   n_buckets=n_buckets)


def lateness_class(ts: str, size_ms: int, delay_ms: int, lateness_ms: int,
                   max_before: str = "max_before") -> Column:
    edt = floor_to(ts, size_ms) + size_ms
    m = F.col(max_before)
    return (F.when(m.isNull() | (m < edt + delay_ms), F.lit(ON_TIME))
            .when(m < edt + delay_ms + lateness_ms, F.lit(LATE))
            .otherwise(F.lit(TOO_LATE)))


def classify(df: DataFrame, ts: str = "ts", size_ms: int = 10_000, delay_ms: int = 2_000,
             lateness_ms: int = 10_000, out: str = "lateness") -> DataFrame:
    """Tag each record ``on_time``, ``late`` (counted, re-fires its window)
    or ``too_late`` (routed to the late output)."""
    m = with_max_before(df, ts)
    return m.withColumn(out, lateness_class(ts, size_ms, delay_ms, lateness_ms))
