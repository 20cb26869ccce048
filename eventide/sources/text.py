"""Plain text files as line records.

``read_lines`` reads files as a bounded set of lines; ``stream_lines``
watches a folder and streams the lines of each new file (with
``availableNow`` it reads what is there and ends).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``seq, line`` for every line of the text files under ``path``;
    ``seq`` is unique and increases along each file split."""
    df = spark.read.text(path).withColumnRenamed("value", "line")
    return df.select(F.monotonically_increasing_id().alias("seq"), "line")


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``line`` and ``file`` for each line of new text files in ``folder``."""
    r = spark.readStream.format("text")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(folder).select(F.col("value").alias("line"), F.input_file_name().alias("file"))
