"""Declared schemas and readers for the event tables.

Every table carries ``seq``, the record's position in one arrival order
shared by all feeds. Redelivered copies repeat a row exactly, so "one row
per record" means one row per distinct ``seq``. Schemas are declared, never
inferred, so a reader fails fast on drift instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I, _TS = T.LongType(), T.StringType(), T.IntegerType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "pageviews": _schema(("seq", _L), ("user_name", _S), ("url", _S), ("ts", _L),
                         ("arrival_ts", _TS)),
    "click_lines": _schema(("seq", _L), ("received_at", _TS), ("value", _S)),
    "gauge_readings": _schema(("seq", _L), ("sensor_id", _S), ("vc", _I), ("ts", _L),
                              ("arrival_ts", _TS)),
    "gauge_lines": _schema(("seq", _L), ("received_at", _TS), ("value", _S)),
    "control_lines": _schema(("seq", _L), ("received_at", _TS), ("channel", _S),
                             ("value", _S)),
    "app_pay_lines": _schema(("seq", _L), ("received_at", _TS), ("value", _S)),
    "psp_pay_lines": _schema(("seq", _L), ("received_at", _TS), ("value", _S)),
    "text_lines": _schema(("seq", _L), ("received_at", _TS), ("line", _S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table with its declared schema, projecting ``columns`` so
    that only they are read from Parquet."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def records(spark: SparkSession, root: str, name: str,
            columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``seq``: redelivered copies removed.

    Copies are equal in every column, so a ``distinct`` over the projected
    columns (which include ``seq``) removes exactly the copies. It runs as a
    hash aggregate with a map-side step, so a record delivered many times
    collapses before the shuffle; ``dropDuplicates(["seq"])`` would plan a
    sort-based aggregate, since ``first()`` over strings cannot be hashed.
    """
    cols = columns if columns is None or "seq" in columns else ["seq", *columns]
    return dedup_seq(read_table(spark, root, name, cols))


def dedup_seq(df: DataFrame) -> DataFrame:
    """Drop redelivered copies of a projection that includes ``seq``."""
    return df.distinct()


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a file stream, whether it is one file or a folder of part
    files. A stream takes a single file only where its path is a pattern, so the
    last letter is written as one."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
