"""Epoch-millisecond time arithmetic that does not depend on the session
time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, truncating microseconds."""
    return F.unix_millis(_col(ts))


def floor_to(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ms``;
    floors negative times too."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(size_ms).cast("bigint"))


def time_slice(ms: Column | str, size_ms: int) -> Column:
    """Number of the epoch-aligned interval of ``size_ms`` holding ``ms``, exact
    for every bigint."""
    ms = _col(ms)
    size = F.lit(size_ms).cast("bigint")
    below = (ms < 0) & (F.pmod(ms, size) != 0)
    return F.call_function("div", ms, size) - F.when(below, 1).otherwise(0)


def utc_day_start(ms: Column | str) -> Column:
    return floor_to(ms, MS_PER_DAY)


def minute_bucket(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH-mm`` of a timestamp in UTC, built from the epoch value
    so that the session time zone has no effect."""
    ms = epoch_ms(ts)
    day = F.floor(ms / MS_PER_DAY).cast("int")
    in_day = F.pmod(ms, F.lit(MS_PER_DAY))
    hh = F.floor(in_day / 3_600_000).cast("int")
    mm = F.floor(F.pmod(in_day, F.lit(3_600_000)) / 60_000).cast("int")
    return F.concat(F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"), F.lit(" "),
                    F.lpad(hh.cast("string"), 2, "0"), F.lit("-"),
                    F.lpad(mm.cast("string"), 2, "0"))
