"""Mix sources to target weights, in blocks of words.

The words of each source form one long line, cut into blocks of fixed length.
Output shards draw how many blocks they take from every source; the n-th
block drawn from a source is found through a pseudorandom permutation of its
block numbers, so no list of blocks is ever shuffled or held, and the blocks
are joined by number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD, in_order, row_key, running_start, table

WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MOST_REPEATS = 3
BLOCK = 256
SHARD_SLOTS, GROUP_SHARDS = 1024, 64


@dataclass(frozen=True)
class Share:
    """What the mix takes of one source, in words and in blocks."""

    source: str | None
    size: int
    target: float
    block: int

    @property
    def words(self) -> int:
        return min(round(self.target), MOST_REPEATS * self.size)

    @property
    def slots(self) -> int:
        """Whole passes over the source, then a part of one more."""
        if not self.size:
            return 0
        passes, rest = divmod(self.words, self.size)
        return passes * -(-self.size // self.block) + -(-rest // self.block)

    def locate(self, nth: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Block number and words to take for the n-th slots of this source. In
        every pass each full block comes once, in permuted order, and the
        short last block at the end; the last slot takes only what is still
        missing, so the source meets its target to the word."""
        full, per_pass = self.size // self.block, -(-self.size // self.block)
        turn, at = nth // per_pass, nth % per_pass
        block = at.copy()
        for t in np.unique(turn):
            inner = (turn == t) & (at < full)
            block[inner] = permuted(at[inner], full, seed + 7919 * int(t))
        left = self.words - turn * self.size - at * self.block
        return block, np.minimum(left, self.block)


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Map 0..n-1 one to one onto itself by a keyed Feistel network; results
    outside the range are mapped again until they fall inside."""
    half = ((max(n - 1, 1)).bit_length() + 1) // 2
    mask = np.uint64((1 << half) - 1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        x = out[todo]
        left, right = x >> np.uint64(half), x & mask
        for i in range(4):
            mixed = (right + np.uint64((key * 4 + i) % (1 << 61))) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo[todo] = out[todo] >= n
    return out.astype(np.int64)


def targets(sizes: list[int], weights: list[float], repeats: float = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; a target stops at ``repeats``
    times its size and the excess is shared again among the others."""
    left, open_, out = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        weight = sum(weights[i] for i in open_)
        share = {i: left * weights[i] / weight for i in open_}
        over = {i for i in open_ if share[i] > repeats * sizes[i]}
        for i in over or open_:
            out[i] = float(repeats * sizes[i]) if over else share[i]
        left -= sum(out[i] for i in over)
        open_ = open_ - over if over else set()
    return out


def slots(spark: SparkSession, shares: list[Share], seed: int) -> DataFrame:
    """The blocks of every output shard: shard, slot, src, block, take.

    A shard draws its source counts as a multinomial given the totals still to
    be placed, which makes the totals exact. Groups of shards get their part of
    the totals by proportion and are drawn independently, in any task."""
    totals = [s.slots for s in shares]
    groups = max(1, -(-sum(totals) // (SHARD_SLOTS * GROUP_SHARDS)))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in (int(g) for b in batches for g in b["id"]):
            rng = np.random.default_rng([seed, g])
            nth = np.array([t * g // groups for t in totals], np.int64)
            left = np.array([t * (g + 1) // groups for t in totals], np.int64) - nth
            shard = g * (GROUP_SHARDS + len(totals))
            while left.sum():
                counts = rng.multivariate_hypergeometric(left, min(SHARD_SLOTS, int(left.sum())))
                parts = []
                for i in np.flatnonzero(counts):
                    block, take = shares[i].locate(np.arange(nth[i], nth[i] + counts[i]), seed + 104729 * int(i))
                    parts.append(pd.DataFrame({"src": int(i), "block": block, "take": take}))
                out = pd.concat(parts)
                out.insert(0, "slot", rng.permutation(len(out)))
                out.insert(0, "shard", shard)
                yield out
                left, nth, shard = left - counts, nth + counts, shard + 1

    parts = min(groups, 4 * spark.sparkContext.defaultParallelism)
    return spark.range(0, groups, 1, parts).mapInPandas(
        draw, "shard long, slot long, src int, block long, take long")


@dataclass(frozen=True)
class Mix:
    """``lines``: every document's place in its source (doc_id, k, h, size,
    src, start). ``pieces``: the documents' parts in the mix (shard, slot, at,
    src, start, k, h, first, words), where ``first`` is the part's first word."""

    shares: list[Share]
    lines: DataFrame
    pieces: DataFrame


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block: int = BLOCK,
                seed: int = 17) -> Mix:
    """Mix ``docs`` (doc_id, text, source) so that the sources' words stand in
    the ratio of ``weights``, given to the sources in code point order, null
    last, and repeated; as many words as the corpus has.

    One row per source passes through the driver. Documents without words take
    no part; repeated rows count each. An empty table gives an empty mix."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", *row_key(), F.col("source").cast("string").alias("source"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    ordered = in_order(rows, ["source", "k", "h"], "mix")
    found = {r["source"]: r["n"] for r in ordered.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    goal = targets([found[s] for s in names], [weights[i % len(weights)] for i in range(len(names))])
    shares = [Share(s, found[s], t, block) for s, t in zip(names, goal)]
    numbers = spark.createDataFrame([(s, i) for i, s in enumerate(names)], "source string, src int")
    lines = (running_start(ordered, "size", ["k", "h"], "source")
             .join(F.broadcast(numbers.withColumnRenamed("source", "s")),
                   F.col("source").eqNullSafe(F.col("s"))).drop("s", "part"))
    end = F.col("start") + F.col("size")
    parts = (lines.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor((end - 1) / block))))
        .withColumn("from", F.greatest("start", F.col("block") * block))
        .select("src", "start", "k", "h", "size", "block", (F.col("from") - F.col("start")).alias("first"),
                (F.col("from") - F.col("block") * block).alias("at"),
                (F.least(end, (F.col("block") + 1) * block) - F.col("from")).alias("words")))
    pieces = (parts.join(slots(spark, shares, seed), ["src", "block"])
              .withColumn("words", F.least("words", F.col("take") - F.col("at"))).where("words > 0")
              .select("shard", "slot", "at", "src", "start", "k", "h", "first", "words", "size"))
    return Mix(shares, lines, pieces)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as text: the columns of ``docs``, one row for each part of a
    document that a block took, with the part's text and ``n_chars``."""
    pieces = mix_sources(docs, **options).pieces
    whole = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), *row_key())
             .dropDuplicates(["k", "h"]))
    words = F.regexp_extract_all(F.col("d.text"), F.lit(r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"),
                                 F.lit(0))
    part = F.when(F.col("words") == F.col("size"), F.col("d.text")).otherwise(
        F.array_join(F.slice(words, (F.col("first") + 1).cast("int"), F.col("words").cast("int")), ""))
    new = {"text": F.col("part"), "n_chars": F.length("part").cast("long")}
    return (pieces.join(whole, ["k", "h"]).withColumn("part", part)
            .select(*[new.get(c, F.col(f"d.`{c}`")).alias(c) for c in docs.columns]))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    mix = mix_sources(table(spark, root, "documents", "doc_id", "text", "source"))
    taken = mix.pieces.groupBy("src", "start").agg(F.sum("words").alias("taken")).withColumn("full", F.lit(True))
    shares = spark.createDataFrame([(i, s.size, float(s.target)) for i, s in enumerate(mix.shares)],
                                   "src int, source_size long, target double")
    return (mix.lines.withColumn("full", F.col("size") > 0).join(taken, ["src", "start", "full"], "left")
            .join(F.broadcast(shares), "src")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
