"""Ingest jobs: raw topic lines to typed records, bad lines quarantined.

Each job parses once and writes both outputs in the same pass: the rows
carry a route (``valid`` or ``quarantine``) and are written partitioned by
it under a fresh folder in the work folder. The valid route is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.parse import parse_clicks, parse_payments, parse_readings
from eventide.session import new_run_dir
from eventide.sinks.files import read_route, write_routes
from eventide.sources.tables import records


def _route(parsed: DataFrame, keep: list[str], quarantine: list[str]) -> DataFrame:
    route = F.when(F.col("_valid"), F.lit("valid")).otherwise(F.lit("quarantine"))
    cols = list(dict.fromkeys([*keep, *quarantine]))
    out = parsed.withColumn("route", route)
    # A valid row keeps its parsed fields, a quarantined one its raw text.
    for c in cols:
        if c in quarantine and c not in keep:
            out = out.withColumn(c, F.when(~F.col("_valid"), F.col(c)))
    return out.select(*cols, "route")


def ingest(spark: SparkSession, parsed: DataFrame, name: str, keep: list[str],
           quarantine: list[str]) -> tuple[DataFrame, DataFrame]:
    """Write valid and quarantined rows in one pass; return both outputs."""
    path = write_routes(_route(parsed, keep, quarantine), "route", new_run_dir(spark, name))
    valid = read_route(spark, path, "route", "valid").select(*keep)
    bad = read_route(spark, path, "route", "quarantine").select(*quarantine)
    return valid, bad


def click_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    """``user,url,ts`` click lines to typed clicks; bad lines quarantined."""
    parsed = parse_clicks(records(spark, root, "click_lines", ["value"]))
    valid, _ = ingest(spark, parsed, "click_lines_ingest", ["seq", "user_name", "url", "ts"],
                      ["seq", "value"])
    return valid


def gauge_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    """``id,vc,ts`` reading lines to typed readings; bad lines quarantined."""
    parsed = parse_readings(records(spark, root, "gauge_lines", ["value"]))
    valid, _ = ingest(spark, parsed, "gauge_lines_ingest", ["seq", "id", "vc", "ts"],
                      ["seq", "value"])
    return valid


def payment_records(spark: SparkSession, root: str) -> DataFrame:
    """Both payment feeds parsed, tagged with their side, with ``_valid``."""
    app = parse_payments(records(spark, root, "app_pay_lines", ["value"]), "app")
    psp = parse_payments(records(spark, root, "psp_pay_lines", ["value"]), "psp")
    return app.unionByName(psp)


def payment_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    """App payments and provider confirmations to typed, trimmed records."""
    valid, _ = ingest(spark, payment_records(spark, root), "payment_lines_ingest",
                      ["seq", "side", "order_id", "event_type", "provider", "ts"],
                      ["side", "seq", "value"])
    return valid
