"""Generated inputs derived from the tables: stand-in clicks and numbered
sequences, produced in parallel by Spark.

Stand-in clicks draw users and URLs uniformly from the distinct values
observed in ``pageviews``. The pools are numbered 0..n-1 with the bucketed
ordered scan (no task sees the whole pool), each generated row picks pool
positions from a seeded 64-bit hash of its id, and the names come back
through a join; so the output depends only on the parameters and the
input, not on how the work is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running


def indexed_pool(values: DataFrame, col: str, idx: str = "idx") -> DataFrame:
    """Distinct non-null values of ``col`` numbered 0..n-1 in a fixed order
    (by 64-bit hash, then value)."""
    d = (values.select(col).where(F.col(col).isNotNull()).distinct()
         .withColumn("_h", F.xxhash64(F.col(col))))
    n = running(d, [], ["_h", col], {"_n": Running("count")}, dedup=False)
    return n.select((F.col("_n") - 1).alias(idx), col)


def pick(gen_id: str, seed: int, salt: str, size: int):
    """A pool position in [0, size) from a seeded hash of the row id."""
    return F.pmod(F.xxhash64(F.col(gen_id), F.lit(seed), F.lit(salt)), F.lit(size))


def stand_in_clicks(spark: SparkSession, users: DataFrame, urls: DataFrame, n: int, seed: int,
                    t0: int) -> DataFrame:
    """``n`` clicks ``gen_id, user_name, url, ts`` with users and URLs drawn
    uniformly from the two pools and one click per second from ``t0``."""
    up = indexed_pool(users, "user_name")
    rp = indexed_pool(urls, "url")
    nu, nr = up.count(), rp.count()
    if nu == 0 or nr == 0:
        raise ValueError("empty user or URL pool")
    g = (spark.range(n).withColumnRenamed("id", "gen_id")
         .withColumn("_ui", pick("gen_id", seed, "user", nu))
         .withColumn("_ri", pick("gen_id", seed, "url", nr)))
    joined = (g.join(up.withColumnRenamed("idx", "_ui"), "_ui")
              .join(rp.withColumnRenamed("idx", "_ri"), "_ri"))
    return joined.select("gen_id", "user_name", "url",
                         (F.lit(t0) + F.col("gen_id") * 1000).alias("ts"))


def numbered_uuids(spark: SparkSession, n: int) -> DataFrame:
    """``idx, value`` with value = a random version-4 UUID, ``-->``, idx."""
    return spark.range(n).select(F.col("id").alias("idx"),
                                 F.concat(F.uuid(), F.lit("-->"), F.col("id").cast("string")).alias("value"))


def numbered_uuid_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """The same rows produced at a fixed rate by the ``rate`` source."""
    s = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return s.select(F.col("value").alias("idx"),
                    F.concat(F.uuid(), F.lit("-->"), F.col("value").cast("string")).alias("value"))
