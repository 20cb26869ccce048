"""Best-fit packing of token sequences.

Documents become token pieces of at most one sequence length. Packing runs in
bulk-synchronous rounds: pieces and gaps are sorted by size, the longest
pieces still open are matched with their successors among the gaps (the least
gap that holds them), ranks settle which piece goes to which gap, the gaps
shrink, and the next round begins. Lengths are bounded by the sequence
length, so a round handles all pieces of one length at once and its plan is a
few ranges of ranks; only counts per length reach the driver.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import NO_ID, in_order, row_key, running_start, staged, table

SEQUENCE = 2048
#: Ends every document.
END = 0
#: A task passes its pieces on once they hold this many ids.
HELD_IDS = 1_000_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def load_encoding(folder: str) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary of ``folder``. Its rank file gives the ids
    of ``byte_bpe_50k.json``, about four times as fast."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def encode_text(text: str, encoding: tiktoken.Encoding, folder: str) -> np.ndarray:
    """The text's ids. The fast library gives up on runs of white space over
    about half a million characters; the slower one takes over there."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        return np.array(library.encode(text, add_special_tokens=False).ids)


def cut(n: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens; only the first may be short."""
    first = n % most or most
    return [(0, first)] + [(s, most) for s in range(first, n, most)]


def token_pieces(docs: DataFrame, most: int, folder: str | None, with_ids: bool) -> DataFrame:
    """Tokenize whole texts (null: empty), end each with ``END`` and cut it. A
    missing id stays missing; a task holds the ids of few documents at a time."""
    columns = ["k", "h", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = "k long, h long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = folder or os.environ["TOKENIZER_DIR"]
        encoding, rows, held = load_encoding(path), [], 0
        for b in batches:
            for k, h, text in zip(b["k"], b["h"], b["text"]):
                ids = np.append(encode_text(text, encoding, path), END).astype("<u4")
                for i, (start, length) in enumerate(cut(len(ids), most)):
                    part = ids[start:start + length]
                    rows.append((k, h, i, start, length, zlib.crc32(part.tobytes()),
                                 *([part.astype("int32")] if with_ids else [])))
                held += len(ids)
                if held > HELD_IDS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)

    pieces = docs.select(*row_key(), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(encode, schema)
    return pieces.select(F.when(F.col("k") != NO_ID, F.col("k")).alias("doc_id"), *columns)


def plan_rounds(counts: dict[int, int], most: int) -> np.ndarray:
    """Best fit, longest pieces first, over all pieces of one length at a time.

    ``counts``: pieces per length. Returns rows (length, first rank, pieces per
    sequence, first sequence, offset), sorted: pieces of that length from that
    rank on fill the sequences from that number on, so many in each. Sequences
    with the same gap lie in ranges, kept in a list sorted by gap."""
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences
    opened, plan = 0, []
    for length in sorted((c for c in counts if counts[c]), reverse=True):
        rank, left, found = 0, counts[length], []
        while left:
            i = bisect.bisect_left(gaps, (length, -1, -1))  # the least gap that holds the length
            if i == len(gaps):
                each = most // length
                gaps.append((most, opened, -(-left // each)))
                opened += -(-left // each)
            gap, first, n = gaps.pop(i)
            each = gap // length
            full = min(n, left // each)
            plan.append((length, rank, each, first, most - gap))
            found += [(gap - each * length, first, full)] * (full > 0)
            rank, left = rank + full * each, left - full * each
            if full < n:
                if left and left < each:
                    found.append((gap - left * length, first + full, 1))
                    full, left = full + 1, 0
                if full < n:
                    found.append((gap, first + full, n - full))
            if not left:
                break
        for f in found:
            if f[0]:
                bisect.insort(gaps, f)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, most: int = SEQUENCE) -> DataFrame:
    """Give every piece (``length`` up to ``most``) its ``sequence_id`` and
    ``offset``. Pieces are range-sorted by length and numbered within it."""
    ordered = in_order(pieces.withColumn("one", F.lit(1)), ["length", "k", "h", "piece"], "pack")
    counts = {r["length"]: r["count"] for r in ordered.groupBy("length").count().collect()}
    plan = plan_rounds(counts, most)
    starts = list(map(tuple, plan[:, :2]))
    ranked = running_start(ordered.withColumnRenamed("start", "begin"), "one", ["k", "h", "piece"], "length")
    columns = [c for c in pieces.columns if c not in ("start", "doc_id")]  # pandas would make a float of a null id

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            at = [bisect.bisect_right(starts, x) - 1 for x in zip(b["length"], b["start"])]
            _, first, each, sequence, offset = plan[at].T if len(b) else np.empty((5, 0), np.int64)
            nth = b["start"].to_numpy() - first
            yield b[columns].assign(start=b["begin"], sequence_id=sequence + nth // each,
                                    offset=offset + nth % each * b["length"])

    fields = [f"{n} {t}" for n, t in pieces.select(*columns).dtypes] + ["start long", "sequence_id long", "offset long"]
    placed = ranked.select(*columns, "begin", "start").mapInPandas(place, ", ".join(fields))
    return placed.withColumn("doc_id", F.when(F.col("k") != NO_ID, F.col("k")))


def packed_sequences(docs: DataFrame, most: int = SEQUENCE, folder: str | None = None) -> DataFrame:
    """Training sequences of at most ``most`` ids: sequence_id, doc_ids, ids."""
    pieces = staged(token_pieces(docs, most, folder, with_ids=True)
                    .withColumn("uid", F.monotonically_increasing_id()), "pieces")
    placed = pack_pieces(pieces.drop("ids"), most).select("uid", "sequence_id", "offset")
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (pieces.select("uid", "doc_id", "ids").join(placed, "uid").groupBy("sequence_id")
            .agg(parts.alias("p"))
            .select("sequence_id", F.col("p.doc_id").alias("doc_ids"), F.flatten("p.ids").alias("ids")))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every token piece of every document lies in the packed sequences."""
    pieces = token_pieces(table(spark, root, "documents", "doc_id", "text"), SEQUENCE, None, with_ids=False)
    return pack_pieces(staged(pieces, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
