"""Quality classifier by compression.

Two zstandard dictionaries hold good and bad labelled text. A text that the
good one compresses better is likely good: the difference of both compressed
sizes over the text's size, calibrated on labelled text that is in neither
dictionary, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table
from .labels import held_out, labelled_sample

TRAINING_ROWS = 6000
DICTIONARY = 1 << 17
#: Bytes of a text that go into a dictionary at a time.
PIECE = 256
#: Bytes compressed at a time, so that a dictionary matters all through a long text.
CHUNK = 1024
LEVEL = 9
GOOD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Raw-content dictionaries and the calibration's slope and offset."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def differences(self, texts: list[str]) -> np.ndarray:
        """(bad - good) compressed size over the size of each text; 0 if empty."""
        sizes = []
        for content in (self.good, self.bad):
            kind = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if content else None
            if kind:
                kind.precompute_compress(level=LEVEL)
            press = zstandard.ZstdCompressor(level=LEVEL, dict_data=kind, write_content_size=False,
                                             write_checksum=False, write_dict_id=False)
            sizes.append([sum(len(press.compress(raw[i:i + CHUNK])) for i in range(0, len(raw), CHUNK))
                          for raw in (t.encode("utf-8", "replace") for t in texts)])
        length = np.array([max(1, len(t.encode("utf-8", "replace"))) for t in texts], float)
        return (np.array(sizes[1], float) - np.array(sizes[0], float)) / length

    def score(self, texts: list[str]) -> np.ndarray:
        x = self.slope * self.differences(texts) + self.offset
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sampled_content(texts: list[str], seed: int = 4) -> bytes:
    """All texts if they fit the dictionary; else pieces from random places of
    texts drawn from the whole list, none twice before each was drawn once."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    if sum(map(len, raw)) + len(raw) <= DICTIONARY:
        return b"\n".join(raw)
    rng, n = np.random.default_rng(seed), DICTIONARY // (PIECE + 1)
    rounds = [rng.permutation(len(raw)) for _ in range(-(-n // len(raw)))]
    starts = ((raw[i], int(rng.integers(max(1, len(raw[i]) - PIECE + 1)))) for i in np.concatenate(rounds)[:n])
    return b"\n".join(text[at:at + PIECE] for text, at in starts)


def train(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Build the dictionaries from one half of the sample and calibrate by
    logistic regression on the other half. Without both labels, every text
    gets the share of good ones."""
    if len(np.unique(labels)) < 2:
        rate = float(np.mean(labels)) if len(labels) else 0.5
        return QualityModel(b"", b"", 0.0, float(np.log((rate + 1e-3) / (1 - rate + 1e-3))))
    half = np.arange(len(texts)) % 2 == 0
    pick = lambda keep: [t for t, k in zip(texts, keep) if k]
    model = QualityModel(sampled_content(pick(half & (labels == 1))), sampled_content(pick(half & (labels == 0))))
    x, y = model.differences(pick(~half)), labels[~half]
    scale = x.std() or 1.0
    design, w = np.stack([x / scale, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):  # Newton steps, lightly regularised
        p = 1 / (1 + np.exp(-design @ w))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        w -= np.linalg.solve(hessian, design.T @ (p - y) + 0.1 * w)
    return QualityModel(model.good, model.bad, float(w[0] / scale), float(w[1]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better text) to ``docs``. Null texts are
    empty and get the calibration's offset alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.fillna("").tolist()), dtype=float)

    return docs.withColumn("score", score(F.col("text").cast("string")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the
    held-out fold."""
    docs = table(spark, root, "documents", "doc_id", "text")
    sample = labelled_sample(docs, table(spark, root, "labels", "doc_id", "quality"), "quality", TRAINING_ROWS)
    model = train(sample["text"].tolist(), sample["label"].to_numpy(float))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
