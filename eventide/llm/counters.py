"""Count keys of a bounded range over a whole corpus."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from .words import in_parts

SLICES = 64


def sum_counters(df: DataFrame, keys: Callable[[pd.DataFrame], np.ndarray], size: int,
                 finish: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each key from 0 to ``size`` - 1 occurs, passed through ``finish``.

    ``keys`` names the keys of a part of ``df``. Each task keeps ``size``
    counters and sends them in compressed slices, which are summed in parallel,
    so neither memory nor what the driver gets grows with the corpus.
    ``size`` is a multiple of 64."""
    width = size // SLICES
    empty = finish(np.zeros(1, np.int64))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.uint32)
        for part in (p for b in batches for p in in_parts(b)):
            at, n = np.unique(keys(part), return_counts=True)
            total[at] += n.astype(np.uint32)
        for i, s in enumerate(total.reshape(SLICES, width)):
            if most := int(s.max()):
                kind = np.min_scalar_type(most)
                yield pd.DataFrame({"slice": [i], "width": [kind.itemsize], "counts": [zlib.compress(s.astype(kind).tobytes(), 1)]})

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(width, np.int64)
        for n, c in zip(rows["width"], rows["counts"]):
            total += np.frombuffer(zlib.decompress(c), f"u{n}")
        return pd.DataFrame({"slice": [key[0]], "counts": [zlib.compress(finish(total).tobytes(), 1)]})

    few = df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)
    parts = few.mapInPandas(count, "slice int, width int, counts binary")
    out = np.full((SLICES, width), empty[0], empty.dtype)
    for r in parts.groupBy("slice").applyInPandas(add, "slice int, counts binary").collect():
        out[r["slice"]] = np.frombuffer(zlib.decompress(r["counts"]), empty.dtype)
    return out.ravel()
