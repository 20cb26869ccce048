"""Exact similarity join of documents on word shingles.

Each document is the set of its distinct runs of five words. Two documents
link when their sets' Jaccard similarity is 0.8 or more. In any common order
of shingles, linked sets share a shingle among their first fifth; the order
puts rare shingles first, so few unlinked documents meet. Documents that meet,
directly or through others, form a group. Short bit rows tell most unlinked
ones of a group apart, which splits it. Within what remains the sets are stored
in a prefix tree, which is traversed once for all documents: partial overlaps
are shared along its paths, and subtrees that are too short or too different
are pruned. Equal sets are joined only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import row_key, staged, table
from .counters import sum_counters
from .graph import connected_components
from .words import coded_words, hash_words, in_parts

WORDS = 5
#: Least similarity in hundredths.
ALIKE = 80
#: The frequency sketch has 2**BITS counters of a byte, whatever the corpus. More
#: counters tell rare shingles apart better, so fewer unlinked documents meet.
BITS = 25
#: Sets that are joined in one task at a time.
BLOCK = 512
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles. Words are split at ASCII
    white space, A-Z in lower case; a text of fewer words than a shingle is one
    shingle, one without words has none."""
    codes, names, sizes = coded_words(texts)
    hashed = hash_words(names)[codes]
    rolled = np.zeros(max(0, len(hashed) - WORDS + 1), np.uint64)
    for i in range(WORDS):
        rolled = (rolled ^ hashed[i:i + len(rolled)]) * _MIX
        rolled ^= rolled >> np.uint64(32)
    out, at = [], 0
    for n in sizes.tolist():
        if n >= WORDS:
            out.append(np.unique(rolled[at:at + n - WORDS + 1]))
        else:
            own = hashlib.blake2b(hashed[at:at + n].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(own, np.uint64) if n else np.empty(0, np.uint64))
        at += n
    return out


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)


def log_level(counts: np.ndarray) -> np.ndarray:
    """Counts as one byte on a log scale."""
    return np.minimum(255, np.round(8 * np.log2(counts + 1.0))).astype(np.uint8)


def name_of(shingles: np.ndarray) -> bytes:
    """Names a set: only equal sets share it."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def parities(shingles: np.ndarray) -> bytes:
    """A row of bits, two to four per shingle: whether an odd number of shingles
    falls on each. The rows of two sets differ in no more bits than the sets do
    in shingles."""
    size = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).tobytes()


def folded(bits: np.ndarray, width: int) -> np.ndarray:
    """Rows of parities as if they had been made with ``width`` words of bits."""
    while bits.shape[1] > width:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


def likely_pairs(bits: list[bytes], size: np.ndarray, probe: np.ndarray, stored: np.ndarray,
                 alike: int = ALIKE) -> Iterator[tuple[int, int]]:
    """Pairs (probe, stored) that may be ``alike``; no pair that is gets lost."""
    width = np.array([len(b) // 8 for b in bits])
    rows = lambda at: np.frombuffer(b"".join(bits[i] for i in at), np.uint64).reshape(len(at), -1)
    for w in np.unique(width[probe]):
        ask = probe[width[probe] == w]
        for v in np.unique(width[stored]):
            held = stored[width[stored] == v]
            if 100 * min(size[ask].max(), size[held].max()) < alike * max(size[ask].min(), size[held].min()):
                continue
            known = folded(rows(held), min(w, v))
            for p, row in zip(ask, folded(rows(ask), min(w, v))):
                apart = np.maximum(np.bitwise_count(known ^ row).sum(1, dtype=np.int64), np.abs(size[held] - size[p]))
                near = (100 + alike) * apart <= (100 - alike) * (size[held] + size[p])
                yield from ((int(p), int(i)) for i in held[near] if i != p)


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document: its set's name, size and parities."""
    for part in (p for b in batches for p in in_parts(b)):
        sets = shingle_sets(part["text"].tolist())
        yield part[["doc_id", "k", "h"]].assign(set=[name_of(s) for s in sets], n=[len(s) for s in sets],
                                                 bits=[parities(s) for s in sets])


def _rarest(levels, alike: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per set: the rarest shingles, of which a linked set shares at least one.
    Every task names a set once, so copies of a text cannot pile up."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()  # no larger than the task's part of the input
        for part in (p for b in batches for p in in_parts(b)):
            rows = []
            for s in shingle_sets(part["text"].tolist()):
                name = name_of(s)
                if len(s) and name not in seen:
                    seen.add(name)
                    order = np.lexsort((s, levels.value[bucket(s)]))[:len(s) - -(-alike * len(s) // 100) + 1]
                    rows.append((name, len(s), s[order].view(np.int64)))
            yield pd.DataFrame(rows, columns=["set", "n", "first"])
    return run


def join_sets(sets: list[np.ndarray], probe: np.ndarray, stored: np.ndarray, alike: int = ALIKE) -> Iterator[tuple[int, int]]:
    """All pairs (probe, stored) of different sets that are ``alike`` hundredths
    similar. ``probe`` and ``stored`` are positions in ``sets``."""
    size = np.array([len(s) for s in sets])
    _, token, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # order: frequent shingles first, so that similar sets share long paths; those of one set never overlap
    rank = np.empty(len(df), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
    useful = int((df > 1).sum())
    paths = [np.sort(r[r < useful]) for r in np.split(rank[token], np.cumsum(size)[:-1])]
    # which probes hold a shingle
    holder = np.repeat(np.arange(len(probe)), [len(paths[p]) for p in probe])
    held = np.concatenate([paths[p] for p in probe]) if len(probe) else np.empty(0, np.int64)
    by = np.argsort(held, kind="stable")
    holder, ends = holder[by], np.searchsorted(held[by], np.arange(useful + 1))
    leaves = sorted(stored.tolist(), key=lambda i: paths[i].astype(">u4").tobytes())
    probe_size, kept = size[probe], np.array([len(paths[p]) for p in probe])
    stack = [(0, len(leaves), 0, np.zeros(len(probe), np.int64))]
    while stack:
        lo, hi, depth, overlap = stack.pop()
        if lo == hi:
            continue
        a, b = paths[leaves[lo]], paths[leaves[hi - 1]]
        same = min(len(a), len(b))
        differ = np.flatnonzero(a[depth:same] != b[depth:same])
        end = depth + int(differ[0]) if len(differ) else same
        run = a[depth:end]
        if len(run):
            count = ends[run + 1] - ends[run]
            at = np.arange(count.sum()) + np.repeat(ends[run] - np.cumsum(count) + count, count)
            overlap = overlap + np.bincount(holder[at], minlength=len(probe))
        while lo < hi and len(paths[leaves[lo]]) == end:  # sets that end here
            i = leaves[lo]
            hit = 100 * overlap >= alike * (probe_size + size[i] - overlap)
            yield from ((int(p), i) for p in probe[hit] if p != i)
            lo += 1
        if lo == hi:
            continue
        below = leaves[lo:hi]
        rest = max(len(paths[i]) for i in below) - end
        most = overlap + np.minimum(rest, kept - overlap)
        if not (100 * most >= alike * (probe_size + min(size[i] for i in below) - most)).any():
            continue
        token_here = np.array([paths[i][end] for i in below])
        cuts = [0, *(np.flatnonzero(np.diff(token_here)) + 1).tolist(), len(below)]
        stack += [(lo + x, lo + y, end, overlap) for x, y in zip(cuts, cuts[1:])]


def spanning(ids: np.ndarray, pairs: Iterator[tuple[int, int]]) -> pd.DataFrame:
    """The pairs, as ids, without those that connect nothing new."""
    parent = {i: i for i in ids.tolist()}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    out = []
    for p, q in pairs:
        a, b = root(int(ids[p])), root(int(ids[q]))
        if a != b:
            parent[a] = b
            out.append((int(ids[p]), int(ids[q])))
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _likely(alike: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pairs of one task's sets that may link."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        side = rows["side"].to_numpy()
        return spanning(rows["sid"].to_numpy(), likely_pairs(
            rows["bits"].tolist(), rows["n"].to_numpy(), np.flatnonzero(side != 2), np.flatnonzero(side != 1), alike))
    return run


def _links(alike: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links of one task's sets."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["set", "side"])
        sets, side = [np.frombuffer(s, np.uint64) for s in rows["shingles"]], rows["side"].to_numpy()
        return spanning(rows["sid"].to_numpy(), join_sets(sets, np.flatnonzero(side != 2), np.flatnonzero(side != 1), alike))
    return run


def _tasks(nodes: DataFrame, alike: int) -> DataFrame:
    """Split groups into tasks: (sid, task, side). Small groups share tasks.
    A large one is cut into blocks by set size, and every two blocks whose sizes
    allow a link make a task (side 1 and 2; side 0 joins with itself)."""
    shared = max(1, nodes.count() // BLOCK)
    order = Window.partitionBy("component").orderBy("n", "sid")
    nodes = staged(nodes.withColumn("block", F.floor((F.row_number().over(order) - 1) / BLOCK)), "blocks")
    blocks = nodes.groupBy("component", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    more = blocks.where("block > 0").select("component").distinct().withColumn("large", F.lit(True))
    large = blocks.join(more, "component")
    x, y = large.alias("x"), large.alias("y")
    pairs = (x.join(y, "component").where(f"x.block <= y.block and 100 * x.most >= {alike} * y.least")
             .select("component", F.col("x.block").alias("i"), F.col("y.block").alias("j"))
             .withColumn("task", F.concat_ws("-", "component", "i", "j")))
    sides = (pairs.select("component", F.col("i").alias("block"), "task", F.when(F.col("i") == F.col("j"), 0).otherwise(1).alias("side"))
             .unionByName(pairs.where("i < j").select("component", F.col("j").alias("block"), "task", F.lit(2).alias("side"))))
    small = (nodes.join(more, "component", "left_anti")
             .select("sid", F.pmod(F.hash("component"), F.lit(shared)).cast("string").alias("task"), F.lit(0).alias("side")))
    return small.unionByName(nodes.join(sides, ["component", "block"]).select("sid", "task", "side"))


def link_documents(docs: DataFrame, alike: int = ALIKE) -> DataFrame:
    """Per document: doc_id, its row key (k, h), n_shingles, component_id, the
    least doc_id that links lead to, and ``linked``, which names the group even
    where ids are missing.

    Null and empty texts have no shingles and no links; repeated texts are
    linked. Every pair of different sets that could link is compared exactly."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *row_key(), "text")
    levels = spark.sparkContext.broadcast(sum_counters(
        docs.select("text"), lambda b: bucket(np.concatenate(shingle_sets(b["text"].tolist()))), 1 << BITS, log_level))
    members = staged(texts.mapInPandas(_members, "doc_id long, k long, h long, set binary, n long, bits binary")
                     .withColumn("sid", F.xxhash64("set")), "members")
    filled = members.where("n > 0")
    # sets that share a shingle are chained by size; where sizes differ too much for a link, the chain
    # breaks, and no two sets on either side of the gap can link. The rarest shingles, a fifth of all, go
    # straight into the shuffle: reading the texts again is cheaper than writing them down first
    smaller = F.lag(F.struct("n", "sid")).over(Window.partitionBy("shingle").orderBy("n", "sid"))
    met = (texts.select("text").mapInPandas(_rarest(levels, alike), "set binary, n long, first array<long>")
           .select(F.xxhash64("set").alias("sid"), "n", F.explode("first").alias("shingle")).withColumn("smaller", smaller)
           .where(F.col("smaller.n") * 100 >= F.col("n") * alike))
    groups = connected_components(met.select(F.col("smaller.sid").alias("a"), F.col("sid").alias("b")))
    # one row for each different set that met another
    met_sets = staged(filled.select("set", "sid", "n", "k", "h", "bits").join(groups.withColumnRenamed("node", "sid"), "sid")
                      .groupBy("set", "sid", "n", "component").agg(F.min(F.struct("k", "h", "bits")).alias("row"))
                      .select("set", "sid", "n", "component", "row.*"), "met")
    likely = (met_sets.select("sid", "n", "bits").join(_tasks(met_sets.select("sid", "n", "component").distinct(), alike), "sid")
              .groupBy("task").applyInPandas(_likely(alike), "a long, b long"))
    closer = connected_components(likely).withColumnRenamed("node", "sid")
    chosen = staged(met_sets.drop("component", "bits").join(closer, "sid"), "chosen")
    # their texts are found by a small filter, then exactly
    wanted = spark.sparkContext.broadcast(sum_counters(
        chosen.select("h"), lambda b: bucket(b["h"].to_numpy()), 1 << BITS, lambda n: n > 0))

    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for part in in_parts(b[wanted.value[bucket(b["h"].to_numpy())]]):
                yield part[["k", "h"]].assign(shingles=[s.tobytes() for s in shingle_sets(part["text"].tolist())])

    sets = texts.select("k", "h", "text").mapInPandas(again, "k long, h long, shingles binary")
    tasks = _tasks(chosen.select("sid", "n", "component").distinct(), alike)
    # narrow rows are joined first, so that the sets cross the network as seldom as possible
    links = (chosen.select("set", "sid", "k", "h").join(tasks, "sid").join(sets, ["k", "h"])
             .select("task", "side", "sid", "set", "shingles")
             .groupBy("task").applyInPandas(_links(alike), "a long, b long"))
    linked = connected_components(links).withColumnRenamed("node", "sid")
    least = (filled.groupBy("sid").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
             .join(linked, "sid", "left").withColumn("component", F.coalesce("component", "sid")))
    whole = least.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("rows").alias("rows"))
    # only sets with company are looked up, in several salted copies: one text may make a third of all rows
    salts = 16
    found = (least.select("sid", "component").join(whole.where("rows > 1").select("component", "component_id"), "component")
             .select("sid", "component", "component_id", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    return (members.select("doc_id", "k", "h", "n", F.when(F.col("n") > 0, F.col("sid")).alias("sid"),
                           F.pmod(F.hash("k", "h"), F.lit(salts)).alias("salt"))
            .join(found, ["sid", "salt"], "left")
            .select("doc_id", "k", "h", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("component", "sid").alias("linked")))


def keep_one_of_each(docs: DataFrame, alike: int = ALIKE) -> DataFrame:
    """``docs`` with one document of each group of linked ones, that with the
    least id. Documents without shingles stay; a row repeated in id and text
    stays once."""
    found = link_documents(docs, alike)
    alone = F.when(F.col("n_shingles") == 0, F.struct("k", "h"))
    kept = (found.groupBy("linked", alone.alias("alone")).agg(F.min(F.struct("k", "h")).alias("row"))
            .select("row.k", "row.h"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), *row_key())
    return whole.join(kept, ["k", "h"]).dropDuplicates(["k", "h"]).select("d.*")


def shingle_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return link_documents(table(spark, root, "documents", "doc_id", "text")).select("doc_id", "n_shingles", "component_id")
