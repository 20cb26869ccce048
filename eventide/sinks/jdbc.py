"""Idempotent upserts into a relational table over JDBC.

Spark's JDBC writer only inserts. ``JdbcUpsert`` is a ``foreachBatch``
function: it keeps the last row per key in the micro-batch, writes it to a
staging table with Spark's JDBC writer (``batchsize`` rows per round trip),
then replaces the target rows in one statement on the driver's connection
and drops the staging table. The statement is ``MERGE`` (SQL standard) or
``REPLACE INTO`` (MySQL). A failed batch is retried; because the merge
replaces by key, a retry or a replayed batch leaves one row per key.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class JdbcUpsert:
    def __init__(self, url: str, table: str, keys: list[str], properties: dict[str, str] | None = None,
                 dialect: str = "merge", batch_rows: int = 5, retries: int = 5,
                 order_col: str | None = None):
        self.url, self.table, self.keys = url, table, keys
        self.props = dict(properties or {})
        self.dialect, self.batch_rows, self.retries = dialect, batch_rows, retries
        self.order_col = order_col

    def statement(self, cols: list[str], staging: str) -> str:
        if self.dialect == "replace":
            names = ", ".join(cols)
            return f"REPLACE INTO {self.table} ({names}) SELECT {names} FROM {staging}"
        on = " AND ".join(f"t.{k} = s.{k}" for k in self.keys)
        sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in self.keys)
        names = ", ".join(cols)
        vals = ", ".join(f"s.{c}" for c in cols)
        upd = f" WHEN MATCHED THEN UPDATE SET {sets}" if sets else ""
        return (f"MERGE INTO {self.table} t USING {staging} s ON ({on}){upd} "
                f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({vals})")

    def _execute(self, spark, sql: str) -> None:
        jvm = spark._jvm
        props = jvm.java.util.Properties()
        for k, v in self.props.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            st = conn.createStatement()
            st.executeUpdate(sql)
            st.close()
        finally:
            conn.close()

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if self.order_col:
            w = Window.partitionBy(*self.keys).orderBy(F.col(self.order_col).desc())
            df = df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
        else:
            df = df.dropDuplicates(self.keys)
        staging = f"{self.table}_stage_{int(batch_id)}"
        opts = {**self.props, "batchsize": str(self.batch_rows)}
        for attempt in range(self.retries + 1):
            try:
                df.write.mode("overwrite").jdbc(self.url, staging, properties=opts)
                self._execute(spark, self.statement(df.columns, staging))
                self._execute(spark, f"DROP TABLE {staging}")
                return
            except Exception:
                if attempt == self.retries:
                    raise
                time.sleep(attempt + 1)
