"""Labelled text samples for the classifiers, and their held-out fold."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents whose id falls in this fold of ``FOLDS`` are never learned from.
FOLDS, HELD_OUT = 4, 2


def held_out(doc_id: str = "doc_id", folds: int = FOLDS, fold: int = HELD_OUT) -> Column:
    """Whether a document is in the held-out fold; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    longest: int = 20_000) -> pd.DataFrame:
    """At most ``rows`` labelled documents outside the held-out fold, as a
    frame of text and label. Only texts of up to ``longest`` characters teach,
    so the sample's size is bounded. Rows are picked by hash: reruns agree."""
    picked = (labels.where(F.col(label).isin(0, 1) & ~held_out())
              .select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(rows))
    found = (docs.select("doc_id", "text").where(F.length("text").between(1, longest))
             .join(F.broadcast(picked), F.col("doc_id") == F.col("id")).select("id", "text", "label"))
    return (found.orderBy(F.xxhash64("id", "text")).limit(rows).toPandas()
            .sort_values(["id", "text"]).reset_index(drop=True))
