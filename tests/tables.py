"""Write small made-up tables in the shop's layout for tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from eventide.sources.tables import SCHEMAS

_ARROW = {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32(),
          "timestamp": pa.timestamp("us", tz="UTC")}


def write_table(folder, name: str, rows: list[tuple], schema_of: str | None = None) -> None:
    """Write ``rows`` as ``name``; a part of a table names the table whose schema it has."""
    fields = [(f.name, _ARROW[f.dataType.simpleString()]) for f in SCHEMAS[schema_of or name].fields]
    cols = list(zip(*rows)) if rows else [[] for _ in fields]
    arrays = []
    for (fname, typ), values in zip(fields, cols):
        if typ == _ARROW["timestamp"]:
            values = [None if v is None else dt.datetime.fromtimestamp(v / 1000, dt.timezone.utc)
                      for v in values]
        arrays.append(pa.array(list(values), type=typ))
    pq.write_table(pa.Table.from_arrays(arrays, names=[f for f, _ in fields]),
                   f"{folder}/{name}.parquet")


def clicks(folder, rows: list[tuple]) -> str:
    """rows: (seq, user, url, ts[, arrival_ms]); arrival defaults to ts."""
    full = [(r[0], r[1], r[2], r[3], r[4] if len(r) > 4 else r[3]) for r in rows]
    write_table(folder, "pageviews", full)
    return str(folder)
