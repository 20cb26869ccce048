"""Toxicity classifier on subword embeddings.

A word is the mean of the vectors of its character n-grams; a few successive
words average into a passage, which a linear softmax judges. N-gram vectors
and softmax are trained jointly, in numpy, from document labels: a document is
as toxic as its worst passage. Misspelt words share most n-grams with the
words they come from, so they need not be seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table
from .labels import held_out, labelled_sample

BUCKETS, DIMENSIONS = 1 << 16, 2
GRAMS = (2, 3, 4, 5)
#: Words in a passage.
PASSAGE = 1
#: Labelled documents to learn from, and the longest of them in characters.
TRAINING_ROWS, LONGEST = 3000, 3000
STEPS = 60
#: A text is as toxic as this many of its passages are on average, the worst ones.
WORST = 3
TOXIC = 0.3


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the words' character n-grams, and the word each belongs
    to. All words are hashed at once, as one row of code points."""
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.array([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), size)
    grams, owners, value = [], [], np.zeros(len(points), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        keep = len(points) - n + 1
        if keep < 1:
            break
        value = (value[:keep] + points[n - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(31)
        if n in GRAMS:
            inside = owner[:keep] == owner[n - 1:]
            grams.append((value[inside] % np.uint64(BUCKETS)).astype(np.int64))
            owners.append(owner[:keep][inside])
    return np.concatenate(grams), np.concatenate(owners)


def encode(texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Word numbers of all texts in a row, the distinct words, and where each
    text starts. Words are lower-case and split at white space."""
    parts = [t.lower().split() for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    coded = pa.array([w for p in parts for w in p], pa.string()).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), starts


def passages(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every passage, and its text. Passages never cross texts."""
    sizes = -(-np.diff(starts) // PASSAGE)
    text = np.repeat(np.arange(len(sizes)), sizes)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return starts[:-1][text] + nth * PASSAGE, text


def worst(odds: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks the ``WORST`` passages of each text with the highest odds."""
    order = np.lexsort((-odds, text))
    begin = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    rank = np.arange(len(text)) - np.repeat(begin, np.diff(np.append(begin, len(text))))
    out = np.empty(len(text), bool)
    out[order] = rank < WORST
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """``grams``: per n-gram bucket, its vector times the softmax weights of
    toxic less clean (the model is linear, so one number is enough to score)."""

    grams: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic, from its worst passage."""
        words, names, starts = encode(texts)
        grams, owner = subwords(names)
        value = np.bincount(owner, self.grams[grams], len(names)) / np.maximum(np.bincount(owner, minlength=len(names)), 1)
        first, text = passages(starts)
        out = np.full(len(texts), self.bias, float)
        if len(first):
            means = np.add.reduceat(value[words], first) / np.diff(np.append(first, len(words)))
            top = worst(means, text)
            count = np.bincount(text[top], minlength=len(texts))
            sums = np.bincount(text[top], means[top], len(texts))
            out += sums / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def train(texts: list[str], labels: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Fit n-gram vectors and softmax by Adam on all texts at once. At first all
    passages of a text share its label's gradient, then only the worst does."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.3, (DIMENSIONS, 2)), np.zeros(2)
    words, names, starts = encode(texts)
    first, text = passages(starts)
    if len(first) == 0 or len(np.unique(labels)) < 2:
        rate = float(np.mean(labels)) if len(labels) else 0.0
        return ToxicityModel(np.zeros(BUCKETS), float(np.log((rate + 1e-3) / (1 - rate + 1e-3))))
    grams, owner = subwords(names)
    per_word = np.bincount(owner, minlength=len(names))
    length = np.diff(np.append(first, len(words)))
    passage = np.repeat(np.arange(len(first)), length)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, weights, bias)]
    for step in range(1, STEPS + 1):
        word = np.stack([np.bincount(owner, vectors[grams, d], len(names)) for d in range(DIMENSIONS)], 1) / per_word[:, None]
        mean = np.add.reduceat(word[words], first) / length[:, None]
        logits = mean @ weights + bias
        odds = logits[:, 1] - logits[:, 0]
        share = worst(odds, text) if step > STEPS // 4 else np.ones(len(text))
        share = share / np.bincount(text, share, len(texts))[text]
        pooled = np.bincount(text, share * odds, len(texts))
        error = (1 / (1 + np.exp(-pooled)) - labels)[text] * share / len(texts)
        both = np.stack([-error, error], 1)
        back = (both @ weights.T / length[:, None])[passage]
        per = np.stack([np.bincount(words, back[:, d], len(names)) for d in range(DIMENSIONS)], 1) / per_word[:, None]
        slope = np.stack([np.bincount(grams, per[owner, d], BUCKETS) for d in range(DIMENSIONS)], 1)
        for p, g, (m, v) in zip((vectors, weights, bias), (slope, mean.T @ both, both.sum(0)), state):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``. Null and empty texts get the lowest
    score. A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.fillna("").tolist()
            parts = [shared.value.score(texts[i:i + 500]) for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.withColumn("score", score(F.col("text").cast("string")))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    sample = labelled_sample(docs, labels, "toxic", TRAINING_ROWS, LONGEST)
    return train(sample["text"].tolist(), sample["label"].to_numpy(float))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the
    held-out fold."""
    docs = table(spark, root, "documents", "doc_id", "text")
    model = fit_toxicity(docs, table(spark, root, "labels", "doc_id", "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
