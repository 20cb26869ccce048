"""Winnowed document fingerprints.

A text is cut into short pieces; every run of ``GRAM`` pieces is hashed, and
of each window of ``WINDOW`` successive hashes the least is kept with its
position, the rightmost of equal ones. Any passage of ``GRAM + WINDOW - 1``
pieces that two texts share therefore leaves a common hash in both.
All steps are DataFrame functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import NO_ID, range_heads, row_key, table

#: Words; longer ones are cut, so text without white space has pieces too.
PIECE = r"[^\x20\x09-\x0D]{1,8}"
GRAM, WINDOW = 4, 8
#: Texts of about this size are put in order by one task; more ranges are of no use to it.
RANGE_BYTES, MOST_RANGES = 8 << 20, 20_000
_LOW = (1 << 31) - 1


def winnow(text: Column) -> Column:
    """Chosen hashes of a text as longs: 32 bits of hash, then 31 bits that
    fall with the position, so that the least long of a window is its least
    hash, rightmost on ties. A text shorter than a gram is one gram; an empty
    one has no hash. Positions count pieces from 0."""
    def entry(value: Column, at: Column) -> Column:
        return F.shiftleft(value.bitwiseAND(F.lit(0xFFFFFFFF)), 31).bitwiseOR(
            (F.lit(_LOW) - at).cast("long"))

    def grams(pieces: Column) -> Column:
        n = F.size(pieces) - GRAM
        return F.when(n < 0, F.array(entry(F.xxhash64(pieces), F.lit(0)))).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(0))), lambda i: entry(
                F.xxhash64(*[F.get(pieces, i + j) for j in range(GRAM)]), i)))

    def least(values: Column) -> Column:
        n = F.size(values) - WINDOW
        return F.when(n <= 0, F.array(F.array_min(values))).otherwise(F.array_distinct(
            F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(0)) + 1),
                        lambda i: F.array_min(F.slice(values, i, WINDOW)))))

    # transform over one element binds each step's result once, so that it is not computed again
    steps = F.array(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)))
    steps = F.transform(F.transform(steps, grams), least)
    return F.when(text.rlike(PIECE), steps[0]).otherwise(F.array().cast("array<bigint>"))


def hashes(marks: Column) -> Column:
    return F.array_distinct(F.transform(marks, lambda v: F.shiftright(v, 31)))


def as_text(marks: Column) -> Column:
    """``hash:position`` of every chosen gram, comma-joined in text order."""
    return F.array_join(F.transform(marks, lambda v: F.concat_ws(
        ":", F.hex(F.shiftright(v, 31)), (F.lit(_LOW) - v.bitwiseAND(F.lit(_LOW))).cast("string"))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two hash arrays; two empty ones are alike."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        both / (F.size(a) + F.size(b) - both)).cast("double")


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, whose last quarter
    is the beginning of the next document by id, and compare them.

    Null texts are empty, null ids come first and equal ids are ordered by text.
    Whole texts, and nothing derived from them, cross the network once, into
    ranges of successive ids; the last document of a range is followed by the
    first of the next. Ranges only spread the work."""
    docs = table(spark, root, "documents", "doc_id", "text")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *row_key())
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    heads = range_heads(docs.select("k", "h"), min(-(-size // RANGE_BYTES) or 1, MOST_RANGES)) or [(NO_ID, 0)]
    # which range a row lies in: the number of range heads up to its key
    bounds = F.from_json(F.lit(json.dumps([{"k": k, "h": h} for k, h in heads])), "array<struct<k: long, h: long>>")
    part = F.size(F.filter(bounds, lambda b: b <= F.struct("k", "h")))
    after = spark.createDataFrame([(k, h, i or len(heads)) for i, (k, h) in enumerate(heads)],
                                  "k long, h long, part int")
    first = (docs.join(F.broadcast(after), ["k", "h"]).dropDuplicates(["part"])
             .select("part", "text", hashes(winnow(F.col("text"))).alias("own")))
    first = first.select("part", F.col("text").alias("first_text"), F.col("own").alias("first_own"))
    in_range = Window.partitionBy("part").orderBy("k", "h")
    rows = (docs.withColumn("part", part).withColumn("next_text", F.lead("text").over(in_range))
            .withColumn("marks", winnow(F.col("text"))).withColumn("own", hashes(F.col("marks")))
            .withColumn("next_own", F.lead("own").over(in_range)).join(first, "part")
            .withColumn("next_text", F.coalesce("next_text", "first_text"))
            .withColumn("n_chars", F.length("text").cast("long")))
    edited = F.expr("concat(substring(text, 1, int(n_chars - n_chars div 4)), substring(next_text, 1, int(n_chars div 4)))")
    return (rows.withColumn("edited", edited).withColumn("edited_marks", winnow(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    as_text(F.col("marks")).alias("fingerprint"),
                    as_text(F.col("edited_marks")).alias("edited_fingerprint"),
                    likeness(F.col("own"), hashes(F.col("edited_marks"))).alias("near_edited"),
                    likeness(F.col("own"), F.coalesce("next_own", "first_own")).alias("near_next")))
