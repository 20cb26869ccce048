"""A Python data source serving stand-in clicks, batch or streaming.

``spark.read.format("standin_clicks")`` yields ``gen_id, user_idx,
url_idx, ts``: pool positions drawn by a seeded splitmix64 hash, so the
rows do not depend on how the id range is split into partitions. Joining
the positions to numbered pools (``generate.indexed_pool``) gives names.
Options: ``n`` rows, ``seed``, ``users`` and ``urls`` (pool sizes), ``t0``
(epoch ms of the first click), ``partitions``.
"""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, InputPartition,
)

SCHEMA = "gen_id long, user_idx long, url_idx long, ts long"
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays."""
    z = x.copy()
    with np.errstate(over="ignore"):
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


class _Range(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


def _batch(start: int, end: int, seed: int, users: int, urls: int, t0: int) -> pa.RecordBatch:
    ids = np.arange(start, end, dtype=np.uint64)
    with np.errstate(over="ignore"):
        base = ids * _GOLDEN + np.uint64(seed)
        u = _mix(base) % np.uint64(users)
        r = _mix(base ^ np.uint64(0xD1B54A32D192ED03)) % np.uint64(urls)
    gid = ids.astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(gid), pa.array(u.astype(np.int64)), pa.array(r.astype(np.int64)),
         pa.array(t0 + 1000 * gid)], names=["gen_id", "user_idx", "url_idx", "ts"])


class _Options:
    def __init__(self, o):
        self.n = int(o.get("n", 1000))
        self.seed = int(o.get("seed", 0))
        self.users = int(o["users"])
        self.urls = int(o["urls"])
        self.t0 = int(o.get("t0", 0))
        self.partitions = int(o.get("partitions", 8))


class _Reader(DataSourceReader):
    def __init__(self, o: _Options):
        self.o = o

    def split(self, start: int, end: int) -> list[_Range]:
        step = max(1, -(-(end - start) // self.o.partitions))
        return [_Range(s, min(s + step, end)) for s in range(start, end, step)]

    def partitions(self):
        return self.split(0, self.o.n)

    def read(self, partition):
        o = self.o
        for s in range(partition.start, partition.end, 65536):
            yield _batch(s, min(s + 65536, partition.end), o.seed, o.users, o.urls, o.t0)


class _StreamReader(_Reader, DataSourceStreamReader):
    """A click arrives once the clock passes its ``ts``. Offsets follow from the
    clock alone, so a restarted stream goes on where its checkpoint ends."""

    def initialOffset(self):
        return {"offset": 0}

    def latestOffset(self):
        due = (time.time_ns() // 1_000_000 - self.o.t0) // 1000 + 1
        return {"offset": max(0, min(self.o.n, due))}

    def partitions(self, start, end):
        return self.split(start["offset"], end["offset"])

    def commit(self, end):
        pass


class StandInClicks(DataSource):
    @classmethod
    def name(cls):
        return "standin_clicks"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _Reader(_Options(self.options))

    def streamReader(self, schema):
        return _StreamReader(_Options(self.options))


def register(spark) -> None:
    spark.dataSource.register(StandInClicks)
