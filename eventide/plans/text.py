"""Word counts and line transforms over the free-text topic ``text_lines``.

Words are cut at every single separator character the way the shop's
original jobs did: trailing empty pieces are dropped, other empty pieces
kept, an empty line is one empty word, and nothing is trimmed or folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.fields import java_split
from eventide.operators.scan import Running, running
from eventide.sources.tables import read_table, records


def lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-null lines, one per record."""
    return records(spark, root, "text_lines", ["line"]).where(F.col("line").isNotNull())


def tokens(df: DataFrame, sep: str = " ", col: str = "line") -> DataFrame:
    """One row per token: ``seq, pos`` (1-based), ``token``."""
    return df.select("seq", F.posexplode(java_split(F.col(col), sep)).alias("_p", "token")) \
        .select("seq", (F.col("_p") + 1).cast("int").alias("pos"), "token")


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-separated token with its position."""
    return tokens(lines(spark, root)).withColumn("one", F.lit(1).cast("bigint"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each space-separated word over all lines."""
    return tokens(lines(spark, root)).groupBy(F.col("token").alias("word")) \
        .agg(F.count(F.lit(1)).alias("cnt"))


def comma_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each comma-separated, untrimmed token."""
    return tokens(lines(spark, root), ",").groupBy("token").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence with the word's count so far, in
    (seq, pos) order. Frequent words are numbered in parallel slices."""
    raw = read_table(spark, root, "text_lines", ["seq", "line"]).where(F.col("line").isNotNull())
    t = tokens(raw).withColumnRenamed("token", "word")
    return running(t, ["word"], ["seq", "pos"], {"cnt": Running("count")}) \
        .select("seq", "pos", "word", "cnt")


def case_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each line upper-cased, then lower-cased, then passed unchanged."""
    # Catalyst folds lower(upper(x)) into lower(x), which would skip the
    # full upper-case mapping (a sharp s becomes "SS", then "ss"); the empty
    # concat keeps both steps.
    upper = F.concat(F.upper("line"), F.lit(""))
    return lines(spark, root).select("seq", F.lower(upper).alias("text"))


def union_streams(spark: SparkSession, root: str) -> DataFrame:
    """The three raw text feeds merged into one, equal texts all kept."""
    feeds = [("click_lines", "value"), ("gauge_lines", "value"), ("text_lines", "line")]
    parts = [records(spark, root, t, [c]).select("seq", F.lit(t).alias("source"),
                                                 F.col(c).alias("text"))
             for t, c in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def connect_map(spark: SparkSession, root: str) -> DataFrame:
    """Text lines in upper case merged with sensor levels as decimal text."""
    t = lines(spark, root).select("seq", F.upper("line").alias("text"))
    g = (records(spark, root, "gauge_readings", ["vc"]).where(F.col("vc").isNotNull())
         .select("seq", F.col("vc").cast("string").alias("text")))
    return t.unionByName(g)
