"""Word counts over plain text files, bounded and streamed."""

from pyspark.sql import functions as F

from eventide.plans.text import tokens
from eventide.sources.text import read_lines, stream_lines
from eventide.streaming.runner import to_files


def _write(path, lines):
    # made-up text for the test
    path.write_text("\n".join(lines))


def test_word_count_over_a_text_file(spark, tmp_path):
    words = ["spark" if i == 1 else "flume" if i == 2 else "flink" for i in range(7)]
    _write(tmp_path / "test.txt", [f"test txt hello {w}" for w in words])
    counts = dict(tokens(read_lines(spark, str(tmp_path / "test.txt")))
                  .groupBy("token").count().collect())
    assert counts == {"test": 7, "txt": 7, "hello": 7, "flink": 5, "spark": 1, "flume": 1}


def test_streamed_lines_count_like_the_file(spark, tmp_path):
    src, run = tmp_path / "in", tmp_path / "run"
    src.mkdir()
    _write(src / "a.txt", ["a b", "a  b  ", ""])
    _write(src / "b.txt", ["  ", "b,c"])
    lines = stream_lines(spark, str(src)).withColumn("seq", F.lit(0).cast("long"))
    to_files(tokens(lines).select("token"), f"{run}/out", f"{run}/chk")
    got = dict(spark.read.parquet(f"{run}/out").groupBy("token").count().collect())
    assert got == {"a": 2, "b": 2, "": 1, "b,c": 1}
