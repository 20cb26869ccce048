"""Reports over the shop's clicks: the daily checkout funnel and the items that
are viewed together.

One user name, such as that of all guests, may hold a large share of the clicks.
Both reports cut such a user's work into parts that merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import time_slice
from eventide.operators.scan import BKT, bucketed
from eventide.operators.topk import top_k
from eventide.sources.tables import read_table, records

DAY = 86_400_000
STAGES = 4
#: A user with more items than this has them paired in as many parts as needed.
ITEMS_PER_PART = 500


def funnel_stage(url: str = "url") -> Column:
    """1 for an item page, 2 for the basket, 3 for the checkout, 4 for the
    confirmation, else 0."""
    page = F.substring_index(url, "?", 1)
    return (F.when(page.startswith("/item/"), 1).when(page == "/basket", 2).when(page == "/checkout", 3)
            .when(page == "/checkout/confirm", 4).otherwise(0))


def checkout_funnel_daily(spark: SparkSession, root: str, n_buckets: int | None = None) -> DataFrame:
    """Users per day who went through the stages up to each one, in order.

    What a stretch of clicks does to a user is a small table: from each stage
    reached before it, the stage reached after it. Stretches are summed up on
    their own, and tables are then applied in the order of time, so a user with
    very many clicks is read by many tasks."""
    clicks = (records(spark, root, "pageviews", ["user_name", "url", "ts"])
              .where("user_name is not null and url is not null").withColumn("stage", funnel_stage()))
    start = F.array(*[F.lit(s) for s in range(STAGES + 1)])

    def step(reached: Column, click: Column) -> Column:
        return F.transform(reached, lambda s: F.when(click["stage"] == s + 1, s + 1).otherwise(s))

    keys = [time_slice("ts", DAY).alias("day"), "user_name"]
    staged = F.when(F.col("stage") > 0, F.struct("ts", "seq", "stage"))
    stretches = (bucketed(clicks, "ts", n_buckets).groupBy(*keys, BKT)
                 .agg(F.aggregate(F.array_sort(F.collect_list(staged)), start, step).alias("after")))
    in_order = F.array_sort(F.collect_list(F.struct(BKT, "after")))
    users = stretches.groupBy("day", "user_name").agg(
        F.aggregate(in_order, F.lit(0), lambda s, stretch: F.get(stretch["after"], s)).alias("reached"))
    days = users.groupBy("day").agg(*[F.count_if(F.col("reached") >= s).alias(f"s{s}") for s in range(1, STAGES + 1)])
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"s{s}").alias("users")) for s in range(1, STAGES + 1)])
    return days.select("day", F.inline(rows))


def items_viewed_together(spark: SparkSession, root: str, k: int = 10, items_per_part: int = ITEMS_PER_PART) -> DataFrame:
    """For every item, the ``k`` others with the most viewers in common.

    Each user's items are paired once in either order. A user with many items has
    them dealt to parts, and every part meets every other in a task of its own.
    Pairs are counted before they are shuffled."""
    item = F.regexp_extract("url", r"^/item/([0-9]+)(?:\?(?s:.*))?\z", 1)
    views = (read_table(spark, root, "pageviews", ["user_name", "url"]).select("user_name", item.alias("item"))
             .where("user_name is not null and item <> ''").distinct())
    parts = (views.groupBy("user_name").agg(F.ceil(F.count("*") / items_per_part).cast("int").alias("parts"))
             .select(F.col("user_name").alias("user"), "parts"))
    dealt = (views.join(parts, F.col("user_name") == F.col("user"))
             .withColumn("part", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = dealt.select("user", F.col("part").alias("a"), every.alias("b"), "item")
    right = dealt.select("user", every.alias("a"), F.col("part").alias("b"), F.col("item").alias("other"))
    common = (left.join(right, ["user", "a", "b"]).where(F.col("item") < F.col("other"))
              .groupBy("item", "other").agg(F.count("*").alias("common")))
    both = common.unionByName(common.select(F.col("other").alias("item"), F.col("item").alias("other"), "common"))
    ranked = top_k(both, ["item"], [F.desc("common"), F.asc("other")], k, spread_on="other")
    return ranked.select("item", F.col("rk").cast("int").alias("rk"), "other", "common")
