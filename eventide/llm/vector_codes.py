"""Short codes for vectors: product quantization by exact integer k-means.

Vectors are cut into equal parts, and each part position has a codebook of its
own. In every round each part goes to its nearest entry, and entries move to the
mean of their parts. Between rounds a part remembers how near its own entry was
and how near the next best one, each with the round in which it was measured. All
codebooks so far are kept, so an entry's displacement since that round is known
as one norm of the summed moves, which is never longer than the moves' norms
added up. Only parts for which these bounds leave doubt are measured again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .common import staged, table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
#: Components stay within this size, so that squared distances fit in a bigint.
LARGEST = 2 ** 25
#: What a part remembers: its entry; the distance to it and the round of that;
#: the distance to the next best entry and the round of that.
MEMORY = np.dtype([("code", "u1"), ("own", "<f4"), ("own_at", "u1"), ("next", "<f4"), ("next_at", "u1")])
#: Distances are kept in single precision, rounded to the safe side by this much.
SLACK = 1e-6


@dataclass
class Codebooks:
    """All codebooks so far, one array (part, entry, component) per round."""

    history: list[np.ndarray] = field(default_factory=list)

    def displacements(self) -> tuple[np.ndarray, np.ndarray]:
        """By round, part and entry: how far the entry is now from where it was in
        that round, and how far the farthest moved of the others is."""
        now = self.history[-1]
        moved = np.stack([np.sqrt(((now - then).astype(float) ** 2).sum(-1)) for then in self.history])
        others = np.repeat(moved[..., None, :], moved.shape[-1], axis=-2)
        others[..., np.arange(moved.shape[-1]), np.arange(moved.shape[-1])] = 0
        return moved, others.max(-1)


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    return ((parts - entries) ** 2).sum(-1)


def assign(parts: np.ndarray, memory: np.ndarray | None, books: Codebooks) -> tuple[np.ndarray, int]:
    """Each part's nearest entry, ties to the lower index. ``parts`` has vector,
    part and component. Returns the new memory and how many parts were scanned."""
    now, book = len(books.history) - 1, books.history[-1]
    at = np.arange(parts.shape[1])
    if memory is None:
        memory = np.zeros(parts.shape[:2], MEMORY)
        doubt = np.ones(parts.shape[:2], bool)
    else:
        memory = memory.copy()
        moved, others = books.displacements()
        code = memory["code"]
        reach = memory["next"] - others[memory["next_at"], at, code]
        reach -= SLACK * (np.abs(reach) + memory["next"])
        doubt = memory["own"] + moved[memory["own_at"], at, code] >= reach
        v, p = np.nonzero(doubt)
        own = np.sqrt(squared(parts[v, p], book[p, code[v, p]])) * (1 + SLACK)
        memory["own"][v, p], memory["own_at"][v, p] = own, now
        doubt[v, p] = own >= reach[v, p]
    for p in at:
        v = np.flatnonzero(doubt[:, p])
        distances = np.stack([squared(parts[v, p], entry) for entry in book[p]], axis=1)
        best = distances.argmin(1)
        near = np.sqrt(distances[np.arange(len(v)), best])
        distances[np.arange(len(v)), best] = np.iinfo(np.int64).max
        memory[v, p] = np.rec.fromarrays(
            [best, near * (1 + SLACK), np.full(len(v), now), np.sqrt(distances.min(1)) * (1 - SLACK),
             np.full(len(v), now)], dtype=MEMORY)
    return memory, int(doubt.sum())


def sums_of(parts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """By part and entry: the number of parts and the sums of their components."""
    out = np.zeros((parts.shape[1], ENTRIES, parts.shape[2] + 1), np.int64)
    for p in range(parts.shape[1]):
        for entry in np.unique(codes[:, p]):
            chosen = parts[codes[:, p] == entry, p]
            out[p, entry] = [len(chosen), *chosen.sum(0)]
    return out


def as_parts(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as one array (vector, part, component), short ones filled with 0."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out.reshape(len(vectors), PARTS, width // PARTS)


def remembered(memories: pd.Series) -> np.ndarray | None:
    if memories.isna().any():
        return None
    return np.frombuffer(b"".join(memories), MEMORY).reshape(len(memories), PARTS)


def _round(books: Codebooks, width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Assign a task's vectors. Each batch gives its rows' memories, and one more
    row per codebook entry in use with the number and sums of its parts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if not len(b):
                continue
            parts = as_parts(b["v"], width)
            memory, _ = assign(parts, remembered(b["memory"]), books)
            yield pd.DataFrame({"uid": b["uid"], "memory": [m.tobytes() for m in memory], "entry": -1, "sums": None})
            sums = sums_of(parts, memory["code"]).reshape(PARTS * ENTRIES, -1)
            used = np.flatnonzero(sums[:, 0])
            yield pd.DataFrame({"uid": -1, "memory": None, "entry": used, "sums": list(sums[used])})
    return run


def _coded(books: Codebooks, width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if not len(b):
                continue
            parts = as_parts(b["v"], width)
            codes = assign(parts, remembered(b["memory"]), books)[0]["code"]
            errors = squared(parts, books.history[-1][np.arange(PARTS), codes]).sum(1)
            yield pd.DataFrame({"uid": b["uid"], "code": [c.tobytes().hex() for c in codes], "error": errors})
    return run


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Add to ``vectors`` a ``code``, two hexadecimal digits per part, and
    ``error``, the squared distance to what the code stands for. Also returns the
    codebooks (part, entry, component).

    ``vectors`` has id, v (whole numbers of at most ``LARGEST``) and columns of
    its own. The codebooks begin with the vectors of the smallest ids, ties by
    vector; a table of fewer vectors has as many entries. Vectors whose length
    isn't that of the longest, or no multiple of the parts, are filled with
    zeros. Repeated rows count each time. An empty table gives no rows.

    The vectors are shuffled once and then stay where they are; the parts'
    memories, about ten bytes each, travel to them in every round."""
    spark = vectors.sparkSession
    rows = staged(vectors.withColumn("uid", F.monotonically_increasing_id()), "vectors")
    width = -(-(rows.agg(F.max(F.size("v"))).first()[0] or 1) // PARTS) * PARTS
    first = rows.orderBy(F.asc_nulls_last("id"), "v").limit(ENTRIES).select("v").toPandas()["v"]
    books = Codebooks([as_parts(first, width).swapaxes(0, 1)])
    held = rows.select("uid", "v").repartition(shuffle_partitions(spark), "uid").persist()
    now = held.withColumn("memory", F.lit(None).cast("binary"))
    try:
        for _ in range(rounds if len(first) else 0):
            out = staged(now.mapInPandas(_round(books, width), "uid long, memory binary, entry int, sums array<long>"),
                         "round")
            added = [F.sum(F.get("sums", F.lit(i))) for i in range(width // PARTS + 1)]
            sums = np.zeros((PARTS * ENTRIES, len(added)), np.int64)
            for row in out.where("uid < 0").groupBy("entry").agg(F.array(*added).alias("sums")).collect():
                sums[row["entry"]] = row["sums"]
            sums = sums.reshape(PARTS, ENTRIES, -1)[:, :len(first)]
            count, total = sums[..., :1], sums[..., 1:]
            books.history.append(np.where(count, total // np.maximum(count, 1), books.history[-1]))
            now = held.join(out.where("uid >= 0").select("uid", "memory"), "uid")
        coded = staged(now.mapInPandas(_coded(books, width), "uid long, code string, error long"), "codes")
    finally:
        held.unpersist()
    return rows.join(coded, "uid").drop("uid"), books.history[-1]


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every vector, what it loses, and what its label loses in all.

    Vectors that are null or hold a null or non-finite component take no part."""
    whole = F.transform("embedding", lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, root, "embeddings", "vec_id", "label", "embedding").where(sound)
    coded, books = compress(vectors.select(F.col("vec_id").alias("id"), "label", whole.alias("v")))
    total = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(total, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
