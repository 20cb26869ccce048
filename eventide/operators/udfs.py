"""Hooks for a caller's own Python logic, on the vectorised paths.

Scalar functions, predicates and key selectors run as Arrow-batched
``pandas_udf``s. Row expansions take an Arrow batch at a time. Aggregations take a
mergeable accumulator and run in two steps (per-task partial accumulators,
then a merge per key), so a hot key is folded in parallel and only
accumulators cross the shuffle. Window functions receive their rows as an
iterator of chunks, so a large window is never materialised at once.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import shuffle_partitions


def scalar(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a Series-to-Series function as a vectorised column function."""
    return F.pandas_udf(fn, return_type)


def map_with(df: DataFrame, fn, return_type: str, col: str, out: str) -> DataFrame:
    return df.withColumn(out, scalar(fn, return_type)(F.col(col)))


def filter_with(df: DataFrame, predicate, col: str) -> DataFrame:
    return df.where(scalar(predicate, "boolean")(F.col(col)))


def key_with(df: DataFrame, selector, return_type: str, col: str, out: str = "key") -> DataFrame:
    return df.withColumn(out, scalar(selector, return_type)(F.col(col)))


def expand_with(df: DataFrame, fn: Callable[[Any], Iterable[tuple]], col: str, out_schema: str) -> DataFrame:
    """Follow each row by the zero or more tuples that ``fn`` yields for its value
    of ``col`` (None for a null), with the columns of ``out_schema``."""
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name != col]
    rest, added = [k.split()[0] for k in kept], [c.split()[0] for c in out_schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = pdf[col].astype(object).where(pdf[col].notna(), None)
            found = [(i, *row) for i, value in enumerate(values) for row in fn(value)]
            if found:
                at, *new = zip(*found)
                yield pdf[rest].take(list(at)).reset_index(drop=True).assign(**dict(zip(added, map(list, new))))
    return df.mapInPandas(run, ", ".join([*kept, out_schema]))


class Accumulator(Protocol):
    """``create() -> acc``; ``add(acc, rows: DataFrame) -> acc``;
    ``merge(a, b) -> acc``; ``result(acc) -> dict`` of output columns."""

    def create(self) -> Any: ...

    def add(self, acc: Any, rows: pd.DataFrame) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, acc: Any) -> dict: ...


def _python_partitions(df: DataFrame) -> int:
    """An explicit partition count for Python stages. Adaptive execution
    would merge partitions that are small in bytes, which serialises Python
    work whose cost is per row and per key, not per byte."""
    return shuffle_partitions(df.sparkSession)


def _key_frame(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Add null-safe key columns (a null flag and a filled value per key) so
    that key changes can be found by plain comparison in pandas."""
    marks = []
    for i, k in enumerate(keys):
        df = (df.withColumn(f"_kn{i}", F.col(k).isNull())
              .withColumn(f"_kv{i}", F.coalesce(F.col(k).cast("string"), F.lit(""))))
        marks += [f"_kn{i}", f"_kv{i}"]
    return df, marks


def _segments(batches: Iterator[pd.DataFrame], marks: list[str]):
    """Split each sorted batch once into runs of equal key marks."""
    for pdf in batches:
        if not len(pdf):
            continue
        m = pdf[marks].to_numpy()
        cuts = np.flatnonzero((m[1:] != m[:-1]).any(axis=1)) + 1
        bounds = [0, *cuts.tolist(), len(pdf)]
        body = pdf.drop(columns=marks)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield tuple(m[a]), body.iloc[a:b]


def _runs(batches: Iterator[pd.DataFrame], keys: list[str], marks: list[str]):
    """Yield ``(key, chunks)`` for consecutive runs of equal keys in sorted
    batches; ``chunks`` streams the run's rows and may cross batches."""
    segs = _segments(batches, marks)
    cur = [next(segs, None)]
    while cur[0] is not None:
        mark, part = cur[0]
        nulls = mark[0::2]
        key = tuple(None if nulls[i] else part[k].iat[0] for i, k in enumerate(keys))

        def chunks(mark=mark):
            while cur[0] is not None and cur[0][0] == mark:
                piece = cur[0][1]
                cur[0] = next(segs, None)
                yield piece

        gen = chunks()
        yield key, gen
        for _ in gen:
            pass


def sorted_groups(df: DataFrame, keys: list[str],
                  fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                  out_schema: str) -> DataFrame:
    """Hand each key and its rows (as an iterator of chunks) to ``fn``,
    which yields pandas DataFrames or single output rows as dicts.

    Rows are clustered by key and sorted within each task, then streamed
    through ``mapInPandas``: a key's rows are never materialised at once,
    and a small group costs a slice of an Arrow batch rather than an Arrow
    round trip of its own, which is what makes many small groups cheap.
    """
    framed, marks = _key_frame(df, keys)
    arranged = framed.repartition(_python_partitions(df), *keys).sortWithinPartitions(*marks)
    return _map_runs(arranged, keys, marks, fn, out_schema)


def _map_runs(arranged: DataFrame, keys: list[str], marks: list[str], fn, out_schema: str) -> DataFrame:
    """Hand each run of equal keys within a task to ``fn``."""
    cols = [c.strip().split()[0] for c in out_schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Outputs are gathered into larger frames: one Arrow batch per key
        # would cost more than the work itself when groups are small.
        frames, rows = [], []

        def flush():
            if rows:
                frames.append(pd.DataFrame(rows, columns=cols))
                rows.clear()
            out = pd.concat(frames, ignore_index=True)
            frames.clear()
            return out

        size = 0
        for key, chunks in _runs(batches, keys, marks):
            for out in fn(key, chunks):
                if isinstance(out, dict):
                    rows.append(out)
                    size += 1
                else:
                    frames.append(out)
                    size += len(out)
            if size >= 8192:
                yield flush()
                size = 0
        if frames or rows:
            yield flush()

    return arranged.mapInPandas(run, out_schema)


def aggregate_with(df: DataFrame, keys: list[str], acc: Accumulator, out_schema: str) -> DataFrame:
    """Fold each group with ``acc``: partial accumulators per task, shuffled
    as bytes, merged per key. A task sorts its rows by key, so that it holds one
    accumulator at a time. ``out_schema`` lists the keys then the result columns."""
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in df.schema.fields if f.name in keys)

    def partial(key: tuple, chunks: Iterator[pd.DataFrame]) -> Iterator[dict]:
        total = acc.create()
        for rows in chunks:
            total = acc.add(total, rows)
        yield dict(zip(keys, key)) | {"_acc": pickle.dumps(total)}

    def final(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in parts:
            for blob in pdf["_acc"]:
                a = pickle.loads(blob)
                total = a if total is None else acc.merge(total, a)
        yield dict(zip(keys, key)) | acc.result(total)

    framed, marks = _key_frame(df, keys)
    partials = _map_runs(framed.sortWithinPartitions(*marks), keys, marks, partial, f"{key_schema}, _acc binary")
    return sorted_groups(partials, keys, final, out_schema)


def process_groups(df: DataFrame, keys: list[str],
                   fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   out_schema: str) -> DataFrame:
    """Hand each group's key and its rows (an iterator of chunks) to ``fn``."""
    return sorted_groups(df, keys, fn, out_schema)


class KeyedContext:
    """Per-key state and event-time timers for ``keyed_process``."""

    def __init__(self, key):
        self.key = key
        self.state: dict = {}
        self.timers: set[int] = set()
        self.watermark: int | None = None

    def register_timer(self, ts: int) -> None:
        self.timers.add(int(ts))


def keyed_process(df: DataFrame, keys: list[str], order: list[str], processor_factory,
                  out_schema: str, watermark_col: str | None = None) -> DataFrame:
    """Run a caller's per-key processor over each key's rows in ``order``.

    Rows are clustered by key and sorted within each task, then streamed
    through ``mapInPandas`` batch by batch, so no key is materialised.
    ``processor.process(row, ctx)`` and ``processor.on_timer(ts, ctx)``
    return lists of output tuples; timers fire when ``watermark_col``
    passes them and all remaining timers fire at the end of a key. A key's
    logic is sequential by nature, so one key runs in one task.
    """
    proc = processor_factory()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = [f.split()[0] for f in out_schema.split(",")]
        ctx = None
        out: list = []

        def fire(upto):
            due = sorted(t for t in ctx.timers if upto is None or t <= upto)
            for t in due:
                ctx.timers.discard(t)
                out.extend(proc.on_timer(t, ctx))

        for pdf in batches:
            for row in pdf.itertuples(index=False):
                k = tuple(None if pd.isna(x) else x for x in (getattr(row, c) for c in keys))
                if ctx is None or k != ctx.key:
                    if ctx is not None:
                        fire(None)
                    ctx = KeyedContext(k)
                if watermark_col is not None:
                    ctx.watermark = getattr(row, watermark_col)
                    if ctx.watermark is not None and not pd.isna(ctx.watermark):
                        fire(ctx.watermark)
                out.extend(proc.process(row, ctx))
            if out:
                yield pd.DataFrame(out, columns=cols)
                out = []
        if ctx is not None:
            fire(None)
        if out:
            yield pd.DataFrame(out, columns=cols)

    arranged = df.repartition(_python_partitions(df), *keys).sortWithinPartitions(*keys, *order)
    return arranged.mapInPandas(run, out_schema)
