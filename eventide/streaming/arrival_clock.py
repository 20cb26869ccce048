"""Timers that follow arrival time, also while no record arrives.

The clock of a stream is the latest arrival time it has read. Records move it,
and so do ticks, a second feed that holds nothing but times: live, Spark's
``rate`` source ticks every second; a stored table that is replayed gets one last
tick at its end. The clock is the stream's watermark, so timers survive a restart,
and a replay gives the same result however it is cut into micro-batches.

What is timed here is silence: a key's records form runs without a gap longer
than ``gap``, and a run is reported once its key has been silent for longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.operators.windows import duration

#: How long records may be under way after newer ones have been read.
LAG_MS = 60_000
TICK_SCHEMA = "clock timestamp"
END_OF_INPUT = "9999-12-31 00:00:00"
RUN_SCHEMA = ("key string, first long, last long, last_seq long, n long, note string, "
              "back_seq long, back long")
_STATE = "first long, last long, last_seq long, n long, note string, told boolean"
_COLUMNS = [c.split()[0] for c in RUN_SCHEMA.split(", ")]


def live_ticks(spark: SparkSession) -> DataFrame:
    """A tick every second of wall-clock time."""
    return spark.readStream.format("rate").load().select(F.col("timestamp").alias("clock"))


class StoredTicks:
    """Ticks kept in a folder, for replays of stored tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], TICK_SCHEMA).write.mode("append").parquet(path)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(TICK_SCHEMA).parquet(self.path)

    def end(self) -> None:
        """Declare the input complete: every timer is due. Records read
        afterwards on the same checkpoint are too late to count."""
        self.spark.sql(f"SELECT TIMESTAMP '{END_OF_INPUT}' AS clock").write.mode("append").parquet(self.path)


def _runs(gap: int, per_ms: int, returns: bool) -> Callable[..., Iterator[pd.DataFrame]]:
    """The state function of ``quiet_runs``. State: the key's current run, and
    whether it has been reported."""
    def due(last: int, state) -> None:
        state.setTimeoutTimestamp(max((last + gap) // per_ms + 1, state.getCurrentWatermarkMs() + 1))

    def run(key, rows, state) -> Iterator[pd.DataFrame]:
        held = state.get if state.exists else None
        if state.hasTimedOut:
            if returns:
                state.update((*held[:5], True))
            else:
                state.remove()
            yield pd.DataFrame([(key[0], *held[:5], None, None)], columns=_COLUMNS)
            return
        read = [(r["seq"].to_numpy(), r["at"].to_numpy(), r["note"].to_numpy()) for r in rows]
        seq, at, note = read[0] if len(read) == 1 else map(np.concatenate, zip(*read))
        seq, order = np.unique(seq, return_index=True)
        if held:  # records up to its last one are copies of those that have been read
            order, seq = order[seq > held[2]], seq[seq > held[2]]
        at, note = at[order], note[order]
        if not len(seq):
            if not held[5]:
                due(held[1], state)
            return
        if held:  # its last record stands for the held run
            seq, at, note = np.append(held[2], seq), np.append(held[1], at), np.append([held[4]], note)
        starts = np.append(0, np.flatnonzero(np.diff(at) > gap) + 1)
        first, n = at[starts], np.diff(starts, append=len(at))
        if held:
            first[0], n[0] = held[0], n[0] + held[3] - 1
        state.update((int(first[-1]), int(at[-1]), int(seq[-1]), int(n[-1]), note[-1], False))
        due(int(at[-1]), state)
        if len(starts) > 1:
            back = starts[1:]
            yield pd.DataFrame({"key": key[0], "first": first[:-1], "last": at[back - 1], "last_seq": seq[back - 1],
                                "n": n[:-1], "note": note[back - 1], "back_seq": seq[back], "back": at[back]})
    return run


def quiet_runs(records: DataFrame, ticks: DataFrame, gap: int, at: Column, key: str, clock: str,
               note: Column | None = None, per_ms: int = 1, lag_ms: int = LAG_MS, returns: bool = False) -> DataFrame:
    """Each key's runs of records no more than ``gap`` apart, as a stream that
    reports a run when a later record shows that it is over, or when the clock
    does. With ``returns``, a run reported by the clock is reported once more
    when its key is back, with that record's ``back_seq`` and ``back``.

    ``records`` has ``seq``, rising with arrival, and the timestamp ``clock``.
    ``at`` is the time to measure by, in units of ``1 / per_ms`` ms; where it is
    null, the record only moves the clock. ``note`` is kept for a run's last
    record. Redelivered copies don't count. The records of one key in a
    micro-batch are handled by one task, in order."""
    both = (records.withColumn("clock", F.col(clock)).withColumn("known", F.lit(True))
            .unionByName(ticks, allowMissingColumns=True).withWatermark("clock", duration(lag_ms)))
    # Spark filters before it reads the clock unless the condition needs the clock itself.
    counts = F.col("clock").isNotNull() & F.col("known")
    timed = both.select(F.col(key).alias("key"), "seq", F.when(counts, at).alias("at"),
                        (F.lit(None) if note is None else note).cast("string").alias("note"), "clock")
    return timed.where(F.col("at").isNotNull()).groupBy("key").applyInPandasWithState(
        _runs(gap, per_ms, returns), RUN_SCHEMA, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
