"""Ranges of ordered scans, count windows and the stand-in click stream."""

from pyspark.sql import functions as F

from eventide.operators.scan import bucket_bounds, with_bucket
from eventide.operators.udfs import keyed_process
from eventide.plans.running import count_window_sliding
from eventide.sources import standin
from eventide.streaming.runner import to_files

from tests.tables import clicks


def test_ranges_are_balanced_on_skewed_values(spark):
    skewed = spark.range(200_000).select(F.exp(F.col("id") / 10_000).cast("long").alias("v"), "id")
    skewed = skewed.withColumn("v", F.col("v") * 1000 + F.col("id") % 1000)
    bounds = bucket_bounds(skewed, "v", 20)
    sizes = [r["count"] for r in with_bucket(skewed, "v", bounds).groupBy("_bkt").count().collect()]
    assert len(sizes) == 20 and max(sizes) < 1.5 * 200_000 / 20
    assert bucket_bounds(skewed.where("false"), "v", 20) == []


def test_count_windows_with_gaps_between_them(spark, tmp_path):
    root = clicks(tmp_path, [(i, "a", "/", i) for i in range(1, 12)])
    got = count_window_sliding(spark, root, size=2, slide=5).orderBy("n").collect()
    assert [(r.n, r.first_seq, r.last_seq, r.cnt) for r in got] == [(5, 4, 5, 2), (10, 9, 10, 2)]


class Numbering:
    """Numbers the rows of each key."""

    def process(self, row, ctx):
        ctx.state["n"] = ctx.state.get("n", 0) + 1
        return [(row.seq, ctx.state["n"])]

    def on_timer(self, ts, ctx):
        return []


def test_a_null_number_is_one_key(spark):
    rows = spark.createDataFrame([(1, None), (2, None), (3, 5), (4, None)], "seq long, k long")
    got = keyed_process(rows, ["k"], ["seq"], Numbering, "seq long, n long").collect()
    assert {(r.seq, r.n) for r in got} == {(1, 1), (2, 2), (3, 1), (4, 3)}


def test_a_restarted_click_stream_repeats_nothing(spark, tmp_path):
    standin.register(spark)

    def run(n):
        stream = (spark.readStream.format("standin_clicks").option("n", n).option("users", 5)
                  .option("urls", 7).load())
        to_files(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        return [r.gen_id for r in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert sorted(run(3000)) == list(range(3000))
    assert sorted(run(5000)) == list(range(5000))
