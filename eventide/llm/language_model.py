"""Hierarchical Pitman-Yor language model of a whole corpus.

Every word has a context restaurant that seats the words after it; all context
restaurants share one parent, whose own parent spreads over the vocabulary.
Seatings are sampled by Gibbs sweeps, and a text's probability is the average
of the samples' predictive probabilities.

Word pairs are dealt out by hash: by the word before if that is rare, else by
the word if that is rare, else by both. So a task holds whole restaurants of
rare contexts, and no frequent word fills a task. What tasks know of a word is
then summed by word and sent back to the tasks that hold it.

Blocks of documents name each of their pairs once, get one probability for
each, and add these up per document. So what is sent grows with the corpus,
whatever the number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir, shuffle_partitions
from .common import WORD, staged, table
from .labels import held_out
from .words import coded_words, hash_words, in_parts

#: Words known in every task, by rank; all others go by hash with this bit set.
FREQUENT, RARE = 1 << 15, np.uint64(1 << 63)
END = b"\n"
#: Discount and strength of the context restaurants and of their parent.
LOWER, UPPER, STRENGTH = 0.8, 0.6, 1.0
BURN_IN, SAMPLES = 1, 3
#: Bytes of text whose tokens one task holds.
TASK_BYTES = 6_000_000
#: Characters of text in a block of documents, but for its last document.
BLOCK = 3_000_000


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes first."""
    return pa.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = pa.decompress(data, n * size, "zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(size, n).T.copy().view(kind).ravel()


def dealt(code: np.ndarray, parts: int) -> np.ndarray:
    """The part of ``parts`` that each code falls in."""
    mixed = (code ^ (code >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat each dish's customers anew and return its tables. A customer opens
    a table with odds ``new_table`` against the customers seated less the
    discounts; beyond the first 16, customers come in growing parties that see
    the same odds."""
    tables, seated, party = np.minimum(customers, 1).astype(float), 1, 1
    while (open_ := np.flatnonzero(customers > seated)).size:
        party = 1 if seated < 16 else seated // 4
        here = np.minimum(customers[open_] - seated, party)
        odds = new_table[open_]
        chance = odds / (odds + np.maximum(seated - discount * tables[open_], 1e-9))
        tables[open_] += rng.binomial(here, np.clip(chance, 0, 1))
        seated += party
    return tables


def frequent_words(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent words, most frequent first, and how often
    they were counted. Every part of the input names its own candidates."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for b in batches for p in in_parts(b)):
            codes, names, _ = coded_words(part["text"].tolist(), END)
            n = np.bincount(codes, minlength=len(names))
            top = np.argsort(-n, kind="stable")[:FREQUENT // 8]
            yield pd.DataFrame({"word": hash_words([names[i] for i in top]).view(np.int64), "n": n[top]})

    found = (texts.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas())
    return found["word"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(float)


TOKENS = ("block long, slot int, n long, known long, codes binary, words binary, contexts binary, counts binary, "
          "docs binary, ids array<long>, sizes array<long>, held binary")
#: Most files that the grouped word pairs are written to.
MOST_FILES = 50_000


def in_blocks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """A frame in slices of about ``BLOCK`` characters of text."""
    before = np.cumsum([0, *(len(t or "") for t in rows["text"])])[:-1]
    cuts = np.flatnonzero(np.diff(before // BLOCK)) + 1
    return (rows.iloc[i:j] for i, j in zip([0, *cuts], [*cuts, len(rows)]))


def _tokens(frequent, slots: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Texts as packed word pairs: per block of documents, one row for every
    slot that names the slot's distinct words once, to which its distinct pairs
    point, and how often each is learned from; and one row (with a slot below 0)
    that lists the documents, and in ``docs`` those that hold each pair, in the
    order of slots, as often as ``counts`` says."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = frequent.value[0]
        by_hash = np.argsort(known)
        task = TaskContext.get().partitionId()
        for block, part in enumerate((p for b in batches for p in in_blocks(b) if len(p)), task << 36):
            found, names, sizes = coded_words(part["text"].tolist(), END)
            hashes = hash_words(names)
            at = by_hash[np.minimum(np.searchsorted(known, hashes, sorter=by_hash), len(known) - 1)]
            code, at = np.unique(np.where(known[at] == hashes, at.astype(np.uint64), hashes | RARE), return_inverse=True)
            word = at[found]
            context = np.append(at[names.index(END)], word[:-1])  # every text starts after an end
            held = part["held_out"].to_numpy(bool)
            order = np.argsort(word * len(code) + context, kind="stable")
            word, context = word[order], context[order]
            first = np.flatnonzero(np.append(True, (np.diff(word) != 0) | (np.diff(context) != 0)))
            learned = np.add.reduceat(np.repeat(~held, sizes)[order].astype(np.uint32), first, dtype=np.uint32)
            times, word, context = np.diff(np.append(first, len(order))), word[first], context[first]
            both = code[context] * np.uint64(FREQUENT) + code[word]
            slot = dealt(np.where(code[context] >= RARE, code[context], np.where(code[word] >= RARE, code[word], both)), slots)
            pairs = np.argsort(slot, kind="stable")
            first, times = first[pairs], times[pairs]
            doc = np.repeat(np.arange(len(part), dtype=np.uint32), sizes)[order]
            doc = doc[np.repeat(first - np.cumsum(times) + times, times) + np.arange(len(doc))]
            none = dict.fromkeys(["codes", "words", "contexts", "ids", "sizes", "held", "docs"])
            yield pd.DataFrame([none | {
                "block": block, "slot": -1 - task % slots, "n": len(pairs), "known": len(doc), "docs": pack(doc),
                "counts": pack(times.astype(np.uint32)), "ids": part["doc_id"].tolist(), "sizes": sizes.tolist(), "held": held.tobytes()}])
            rows = []
            for piece in np.split(pairs, np.flatnonzero(np.diff(slot[pairs])) + 1):
                here, at = np.unique(np.append(word[piece], context[piece]), return_inverse=True)
                at = at.astype(np.uint32)
                rows.append(none | {
                    "block": block, "slot": int(slot[piece[0]]), "n": len(piece), "known": len(here), "codes": pack(code[here]),
                    "words": pack(np.diff(at[:len(piece)], prepend=np.uint32(0))), "contexts": pack(at[len(piece):]),
                    "counts": pack(learned[piece])})
            yield pd.DataFrame(rows)
    return run


def grouped_by_slot(tokens: DataFrame, slots: int) -> DataFrame:
    """Write packed tokens once, in files by slot, so that every later job
    finds a slot's rows together and shuffles none of them."""
    spark, path = tokens.sparkSession, new_run_dir(tokens.sparkSession, "tokens")
    files = min(MOST_FILES, max(slots, shuffle_partitions(spark)))
    name = path.rsplit("/", 1)[1].replace("-", "_")
    (tokens.repartition(files, "slot").write.format("parquet").option("path", path)
     .bucketBy(files, "slot").saveAsTable(name))
    grouped = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name goes: files under a path of their own stay
    return grouped


def sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Every row of ``values`` summed by ``at``."""
    return np.array([np.bincount(at, v, size) for v in values])


class Slot:
    """One slot's word pairs of all blocks, and the pairs' seatings."""

    def __init__(self, rows: pd.DataFrame, often: np.ndarray, seed: int) -> None:
        n = rows["n"].to_numpy()
        codes = [unpack(c, k, np.uint64) for c, k in zip(rows["codes"], rows["known"])]
        join = lambda c, kind: [unpack(d, k, kind) for d, k in zip(rows[c], n)]
        self.words, word = np.unique(np.concatenate(
            [c[np.cumsum(at)] for c, at in zip(codes, join("words", np.uint32))]), return_inverse=True)
        self.contexts, context = np.unique(np.concatenate(
            [c[at] for c, at in zip(codes, join("contexts", np.uint32))]), return_inverse=True)
        pairs, self.pair = np.unique(word * len(self.contexts) + context, return_inverse=True)
        self.word, self.context = pairs // len(self.contexts), pairs % len(self.contexts)
        self.customers = np.bincount(self.pair, np.concatenate(join("counts", np.uint32)), len(pairs)).astype(np.int64)
        self.tables = self.seatings(often, np.random.default_rng(seed))

    def seatings(self, often: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Tables of every pair, per sample. Each sweep seats all pairs anew,
        given the tables that the last one left. Of frequent words the slot
        holds a part, so their tables are taken in proportion to all uses."""
        here = [np.bincount(at, self.customers, len(names)) for at, names in ((self.word, self.words), (self.context, self.contexts))]
        whole = [np.where(names < RARE, often[np.minimum(names, np.uint64(len(often) - 1)).astype(np.int64)], n)
                 for names, n in zip((self.words, self.contexts), here)]
        grown = [w / np.maximum(n, 1) for w, n in zip(whole, here)]
        tables, kept = np.minimum(self.customers, 1).astype(float), []
        for sweep in range(BURN_IN + SAMPLES):
            of_word = np.bincount(self.word, tables, len(self.words)) * grown[0]
            of_context = np.bincount(self.context, tables, len(self.contexts)) * grown[1]
            all_tables = max(often.sum() * tables.sum() / max(self.customers.sum(), 1), 1)
            odds = (STRENGTH + LOWER * of_context[self.context]) * of_word[self.word] / all_tables
            tables = seat(self.customers, odds, LOWER, rng)
            if sweep >= BURN_IN:
                kept.append(tables)
        return np.array(kept)

    def known(self) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """Customers and tables of the words, then of the frequent contexts."""
        values = np.vstack([self.customers, self.tables])
        yield False, self.words, sums(self.word, values, len(self.words))
        often = self.contexts < RARE
        yield True, self.contexts[often], sums(self.context, values, len(self.contexts))[:, often]


def parents(count: np.ndarray, tables: np.ndarray, seed: int) -> np.ndarray:
    """Tables of words in the parent restaurant, per sample; each table of a
    context is one customer there."""
    rng, seen = np.random.default_rng(seed), count > 0
    out = []
    for sent in tables.astype(np.int64):
        parent = np.ones(len(sent))
        for _ in range(BURN_IN + 1):
            parent = seat(sent, np.full(len(sent), UPPER * parent[seen].sum() / max(seen.sum(), 1)), UPPER, rng)
        out.append(parent * seen)
    return np.array(out)


#: Per block and slot, for each pair: how often its word is learned from (as changed bits, since a word's pairs
#: follow each other), and minus the pair's log10 probability, in steps of 1 / ``STEPS``.
STEPS = 2.0 ** 32
CHANCES = "block long, slot int, n long, counts binary, chances binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"


def add_up(docs: pd.DataFrame, chances: pd.DataFrame) -> pd.DataFrame:
    """Per document of a block: tokens, known tokens, sum of log10(count + 1), log10 probability."""
    block, chances = next(docs.itertuples()), chances.sort_values("slot")
    times, doc = unpack(block.counts, block.n, np.uint32), unpack(block.docs, block.known, np.uint32)
    values = [[unpack(d, n, np.int64) for d, n in zip(chances[c], chances["n"])] for c in ("counts", "chances")]
    count = np.repeat(np.concatenate([np.bitwise_xor.accumulate(v) for v in values[0]]), times)
    chance = np.repeat(np.concatenate(values[1]) / -STEPS, times)
    known, base, model = sums(doc, [count > 0, np.log10(count + 1.0), chance], len(block.sizes))
    return pd.DataFrame({"doc_id": pd.array(list(block.ids), "Int64"), "held_out": np.frombuffer(block.held, bool),
                         "n_tokens": block.sizes, "n_known": known.astype(np.int64), "base": base, "score": model})


#: Values of words on their way: ``part`` sums them, ``slot`` sent them or gets them back.
VALUES = "part int, slot int, context boolean, n long, codes binary, data binary"
#: In place of a slot: values for all tasks, and totals.
ALL, TOTALS = -1, -2


def _values(part: int, slot: int, context: bool, codes: np.ndarray, data: np.ndarray) -> dict:
    return {"part": part, "slot": slot, "context": context, "n": len(codes), "codes": pack(codes),
            "data": pack(data.astype(float).ravel())}


def _read(r) -> tuple[np.ndarray, np.ndarray]:
    rows = 1 + SAMPLES if r.slot != TOTALS else 2 + 2 * SAMPLES
    return unpack(r.codes, r.n, np.uint64), unpack(r.data, r.n * rows, float).reshape(rows, r.n)


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["part", "slot", "context", "n", "codes", "data"])


def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Sum what all slots know of one part's words. Every slot gets its rare
    words back: their customers, and per sample their discounted customers in
    the parent. Frequent words, frequent contexts and totals go to all."""
    out, part = [], int(key[0])
    for context, group in rows.groupby("context"):
        sent = [(r.slot, *_read(r)) for r in group.itertuples()]
        codes, at = np.unique(np.concatenate([c for _, c, _ in sent]), return_inverse=True)
        total = sums(at, np.hstack([v for *_, v in sent]), len(codes))
        if not context:
            parent = parents(total[0], total[1:], part)
            whole = [total[0].sum(), (total[0] > 0).sum(), *total[1:].sum(axis=1), *parent.sum(axis=1)]
            out.append(_values(part, TOTALS, False, np.zeros(1, np.uint64), np.array(whole, float)))
            total[1:] -= UPPER * parent
            for slot, c, _ in sent:
                c = c[c >= RARE]
                out.append(_values(part, slot, False, c, total[:, np.searchsorted(codes, c)]))
        often = codes < RARE
        out.append(_values(part, ALL, bool(context), codes[often], total[:, often]))
    return _frame(out)


def score_texts(texts: DataFrame) -> DataFrame:
    """Learn from the texts that are not ``held_out`` and score all of them.

    ``texts`` has doc_id, text and held_out. Returns doc_id, held_out, n_tokens
    (words and one end), n_known, train_tokens, base_score (add-one unigrams)
    and score, both as log10 probability of the whole text. Null texts are
    empty; repeated rows are scored each; an empty table gives none. Nothing in
    a held-out text changes another text's score. With no text to learn from,
    nothing is known and all scores are 0."""
    spark = texts.sparkSession
    learned_from = texts.where(~F.col("held_out"))
    frequent = frequent_words(learned_from.select("text"))
    if not len(frequent[0]):
        words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long") + 1
        return texts.select("doc_id", "held_out", words.alias("n_tokens"), *[F.lit(0).cast(t).alias(c) for c, t in (
            ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double"))])
    # Held-out texts bear on the cut into tasks only where they are most of the input.
    train, all_ = (df.agg(F.sum(F.octet_length("text"))).first()[0] or 0 for df in (learned_from, texts))
    slots = max(1, -(-train // TASK_BYTES), -(-all_ // (4 * TASK_BYTES)))
    meeting = min(slots, max(64, slots // 16))
    words = spark.sparkContext.broadcast(frequent)
    tokens = grouped_by_slot(texts.select("doc_id", "text", "held_out").mapInPandas(_tokens(words, slots), TOKENS), slots)
    pairs = tokens.where("slot >= 0").select("block", "slot", "n", "known", "codes", "words", "contexts", "counts")

    def learn(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for context, codes, values in Slot(rows, words.value[1], int(key[0])).known():
            part = dealt(codes, meeting)
            for p in np.unique(part):
                out.append(_values(int(p), int(key[0]), context, codes[part == p], values[:, part == p]))
        return _frame(out)

    learned = staged(pairs.groupBy("slot").applyInPandas(learn, VALUES).groupBy("part").applyInPandas(meet, VALUES), "words")
    often, totals = np.zeros((2, 1 + SAMPLES, FREQUENT)), 0.0
    for r in learned.where("slot < 0").toPandas().itertuples():
        codes, values = _read(r)
        if r.slot == TOTALS:
            totals = totals + values[:, 0]
        else:
            often[int(r.context)][:, codes.astype(np.int64)] = values
    train, vocabulary, sent, parent = int(totals[0]), int(totals[1]), totals[2:2 + SAMPLES], totals[2 + SAMPLES:]
    shared = spark.sparkContext.broadcast(often)

    def score(key: tuple, rows: pd.DataFrame, back: pd.DataFrame) -> pd.DataFrame:
        s = Slot(rows, words.value[1], int(key[0]))
        of_word = np.zeros((1 + SAMPLES, len(s.words)))
        of_context = sums(s.context, np.vstack([s.customers, s.tables]), len(s.contexts))
        for r in back.itertuples():
            codes, values = _read(r)
            of_word[:, np.searchsorted(s.words, codes)] = values
        for names, values, known in ((s.words, of_word, shared.value[0]), (s.contexts, of_context, shared.value[1])):
            values[:, names < RARE] = known[:, names[names < RARE].astype(np.int64)]
        chance = 0.0
        for j in range(SAMPLES):
            above = (of_word[1 + j] + (STRENGTH + UPPER * parent[j]) / (vocabulary + 1)) / (STRENGTH + sent[j])
            chance = chance + (s.customers - LOWER * s.tables[j] + (STRENGTH + LOWER * of_context[1 + j][s.context]) * above[s.word]) / (
                STRENGTH + of_context[0][s.context])
        count, chance = of_word[0][s.word].astype(np.int64), np.rint(np.log10(chance / SAMPLES) * -STEPS).astype(np.int64)
        return pd.DataFrame([{"block": block, "slot": int(key[0]), "n": len(at), "chances": pack(chance[at]),
                              "counts": pack(count[at] ^ np.append(0, count[at][:-1]))}
                             for block, at in zip(rows["block"], np.split(s.pair, np.cumsum(rows["n"])[:-1]))])

    chances = pairs.groupBy("slot").cogroup(learned.where("slot >= 0").groupBy("slot")).applyInPandas(score, CHANCES)
    docs = tokens.where("slot < 0").select("block", "n", "known", "counts", "docs", "ids", "sizes", "held")
    tasks = max(slots, shuffle_partitions(spark))
    by_block = [df.repartition(tasks, "block").groupBy("block") for df in (docs, chances)]
    scores = by_block[0].cogroup(by_block[1]).applyInPandas(add_up, SCORES)
    each = float(np.log10(train + vocabulary + 1))
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * each).alias("base_score"), "score")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of the corpus that has
    not seen the held-out fold."""
    docs = table(spark, root, "documents", "doc_id", "text")
    return score_texts(docs.withColumn("held_out", held_out(folds=7, fold=2)))
