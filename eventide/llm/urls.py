"""URL filter: host and path rules, and a classifier for the rest.

A logistic regression on hashed character n-grams of host and path learns
from a small table of labelled URLs and judges the URLs no rule fits. It runs
on Spark's DataFrame functions and DataFrame-based MLlib alone.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

#: (verdict, host, start of the path).
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]
SIZES = (3, 4, 5)
FEATURES = 1 << 14
#: Most labelled URLs of each label that the classifier learns from.
LABELLED = 4000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return (F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER), F.coalesce(path, F.lit("")))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null. A rule
    fits its host and all subdomains where the path starts with the rule's."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by the part they are from."""
    def of(part: Column, mark: str) -> list[Column]:
        s = F.concat(F.lit("<"), part, F.lit(">"))
        return [F.transform(F.sequence(F.lit(1), F.greatest(F.length(s) - n + 1, F.lit(1))),
                            lambda i, n=n: F.concat(F.lit(mark), F.substring(s, i, F.lit(n)))) for n in SIZES]
    return F.concat(*of(host, "h"), *of(path, "p"))


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]],
               keep: list[str]) -> DataFrame:
    """Return ``keep`` with host, path, rule, verdict and block_score.

    ``labelled`` has host, path and label (1: block). At most ``LABELLED``
    rows per label are used, chosen by hash, so reruns agree. With no row of a
    label, the classifier can't learn and the URLs no rule fits are allowed.
    Null and empty URLs are judged by their empty parts."""
    terms = HashingTF(numFeatures=FEATURES, inputCol="grams", outputCol="features", binary=True)
    picked = [labelled.where(F.col("label") == v).distinct()
              .orderBy(F.xxhash64("host", "path"), "host", "path").limit(LABELLED) for v in (0, 1)]
    sample = picked[0].unionByName(picked[1]).withColumn("grams", ngrams(F.col("host"), F.col("path")))
    sample = terms.transform(sample).select("features", F.col("label").cast("double").alias("label")).cache()
    host, path = url_parts(F.col("url"))
    rows = urls.select(*keep, host.alias("host"), path.alias("path"))
    try:
        if sample.select("label").distinct().count() < 2:
            rows = rows.withColumn("block_score", F.lit(0.0))
        else:
            model = LogisticRegression(regParam=0.001, maxIter=40).fit(sample)
            rows = model.transform(terms.transform(
                rows.withColumn("grams", ngrams(F.col("host"), F.col("path")))))
            rows = rows.withColumn("block_score", vector_to_array("probability")[1])
    finally:
        sample.unpersist()
    guess = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return (rows.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
            .select(*keep, "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce(F.col("fit.verdict"), guess).alias("verdict"), "block_score"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page. The URLs that a rule decides are the labelled
    table from which the classifier learns to judge all others."""
    pages = table(spark, root, "pages", "page_id", "url")
    host, path = url_parts(F.col("url"))
    ruled = (pages.select(host.alias("host"), path.alias("path"))
             .withColumn("fit", matching_rule(F.col("host"), F.col("path"), RULES)).where("fit is not null")
             .select("host", "path", (F.col("fit.verdict") == "block").cast("int").alias("label")))
    return judge_urls(pages, ruled, RULES, ["page_id"])
