"""Several outputs from one pass: rows carry a route column and are written
with ``partitionBy``, so each route lands in its own folder without
re-reading the input once per route. Writers refuse an existing path
rather than replace it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_routes(df: DataFrame, route_col: str, path: str, fmt: str = "parquet") -> str:
    df.write.partitionBy(route_col).format(fmt).save(path)
    return path


def read_route(spark: SparkSession, path: str, route_col: str, route: str,
               schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one route back; the folder filter prunes the other routes. With a
    ``schema``, which leaves out ``route_col``, an output without rows reads
    as an empty table."""
    reader = spark.read.format(fmt).option("basePath", path)
    if schema:
        reader = reader.schema(f"{schema}, {route_col} string")
    return reader.load(path).where(F.col(route_col) == route).drop(route_col)


def write_labelled_text(df: DataFrame, route_col: str, line_col: str, path: str) -> str:
    """Write each route's lines as text files under ``<route_col>=<route>``."""
    df.select(route_col, line_col).write.partitionBy(route_col).text(path)
    return path
