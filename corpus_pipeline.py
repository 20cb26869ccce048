"""Prepare a text corpus for language-model training.

Each stage reads what the stage before it wrote: toxic documents go, one
document of each group of near copies stays, live-looking secrets are masked,
sources are mixed to target weights, and the result is packed into training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import staged, table
from eventide.llm.mixing import mixed_documents
from eventide.llm.near_copies import keep_one_of_each
from eventide.llm.packing import packed_sequences
from eventide.llm.secrets import redact_secrets
from eventide.llm.toxicity import TOXIC, fit_toxicity, score_toxicity

#: Words in the blocks that sources are mixed by; most documents fit into one.
MIX_BLOCK = 2048


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels", "doc_id", "toxic"))
    kept = score_toxicity(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), "text"), model)
    return kept.where(F.col("score") < TOXIC).select("d.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets that look live."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixed_documents(docs, block=MIX_BLOCK)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of fixed length."""
    return packed_sequences(docs)


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("secrets", mask_secrets),
          ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
