"""Token counts by byte-pair merging, without the tokens.

A text is split into words as its vocabulary's library splits it. A word starts
as one symbol per byte, in a linked list; a heap gives up the adjacent pair of
the lowest rank again and again, and the pair becomes one symbol. The word's
token count is its number of bytes less its number of merges, so no token ids
are ever made. Words repeat, so a worker remembers the counts of short ones.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import table

VOCABULARY = "byte_bpe_50k.json"
#: A text with more tokens than this does not fit the model's context.
LIMIT = 1024
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A worker remembers this many words, each of at most so many characters.
KNOWN_WORDS, KNOWN_LENGTH = 500_000, 40


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary file:
    visible Latin-1 characters stand for themselves, all other bytes take the
    code points from 256 on, in order."""
    spare = itertools.count(256)
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def merges_in(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges the symbols allow, the lowest rank first, ties to the
    left. Takes n log n steps for n symbols; ``symbols`` is used up."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(itertools.pairwise(symbols)) if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j == n or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has been merged since
        symbols[i] += symbols[j]
        symbols[j] = ""
        merges += 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (right := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (right, i))
        h = before[i]
        if h >= 0 and (left := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (left, h))
    return merges


class TokenCounter(dict):
    """Counts a text's tokens under a byte-level vocabulary file; as a
    dictionary, it maps words to their counts."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        pairs = content["model"]["merges"]
        self.ranks = {tuple(p.split(" ") if isinstance(p, str) else p): i for i, p in enumerate(pairs)}
        self.letters = byte_letters()
        special = [regex.escape(t["content"]) for t in content["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.library = Tokenizer.from_file(path).pre_tokenizer
        self.checked: set[str] = set()
        self.unlike: set[str] = set()

    def words(self, text: str) -> list[str]:
        """Split as the library does. Its Unicode tables may be older than the
        pattern's, so texts with a character that the two class differently are
        split by the library itself, which is slower."""
        if not text.isascii():
            characters = set(text)
            for c in characters - self.checked:
                self.checked.add(c)
                if (len(self.library.pre_tokenize_str("!" + c)) == 1) != bool(SPLIT.fullmatch("!" + c)):
                    self.unlike.add(c)
            if not self.unlike.isdisjoint(characters):
                return [text[start:end] for _, (start, end) in self.library.pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def count(self, text: str) -> int:
        """The text's tokens; a special token's string in it is one token."""
        plain = self.special.split(text)
        return len(plain) - 1 + sum(sum(map(self.__getitem__, self.words(part))) for part in plain)

    def __missing__(self, word: str) -> int:
        symbols = [self.letters[b] for b in word.encode("utf-8")]
        count = len(symbols) - merges_in(symbols, self.ranks)
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = count
        return count


@functools.lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The worker's counter for this file, loaded once."""
    return TokenCounter(path)


def token_count(text: Column, path: str | None = None) -> Column:
    """The number of tokens of a text column (null: 0), without begin, end or
    padding tokens. ``path`` names the vocabulary file on the workers; by
    default it is the 50k byte-level one in their ``TOKENIZER_DIR``."""
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return F.pandas_udf(count, "long")(F.coalesce(text, F.lit("")))


def with_token_counts(docs: DataFrame, limit: int = LIMIT, path: str | None = None) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit to every row of ``docs``.

    A null text counts as an empty one: 0 bytes and 0 tokens. Repeated rows and
    null ids stay as they are, columns of those three names are replaced, and an
    empty table gives an empty result. Long texts are counted whole, in n log n
    steps for the longest word."""
    return (docs.withColumns({"n_bytes": F.octet_length(F.coalesce("text", F.lit(""))).cast("long"),
                              "n_tokens": token_count(F.col("text"), path)})
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = table(spark, root, "documents", "doc_id", "text")
    return with_token_counts(docs).select("doc_id", "n_bytes", "n_tokens", "over_limit")
