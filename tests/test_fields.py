"""Splitting, trimming, strict parsing and record rendering."""

from pyspark.sql import functions as F

from eventide.functions.fields import is_bigint_text, is_int_text, java_split, strip_ctrl
from eventide.functions.records import click_json, event_text
from eventide.functions.time import floor_to, minute_bucket


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_split_drops_trailing_empty_pieces(spark):
    cases = {"a  b  ": ["a", "", "b"], " a": ["", "a"], "": [""], "  ": [], "a b": ["a", "b"],
             "a\n ": ["a\n"], None: None}
    for text, want in cases.items():
        assert _one(spark, java_split(F.col("v"), " "), text) == want, text


def test_split_on_commas(spark):
    assert _one(spark, java_split(F.col("v"), ","), "a,,b,,") == ["a", "", "b"]
    assert _one(spark, java_split(F.col("v"), ","), ",,,") == []
    assert _one(spark, java_split(F.col("v"), ","), "x,\r") == ["x", "\r"]


def test_strip_removes_control_characters(spark):
    assert _one(spark, strip_ctrl("v"), "\t a b \r\n") == "a b"
    assert _one(spark, strip_ctrl("v"), " a") == " a"


def test_strict_integers(spark):
    # made-up values for the test, several deliberately malformed
    ok = {"12": True, "+12": True, "-3": True, "007": True, " 1": False, "1 ": False,
          "12.5": False, "": False, "1\r": False, "1\n": False, "abc": False,
          "9223372036854775807": True, "9223372036854775808": False}
    for text, want in ok.items():
        assert _one(spark, is_bigint_text(F.col("v")), text) is want, repr(text)
    assert _one(spark, is_int_text(F.col("v")), "2147483648") is False
    assert _one(spark, is_int_text(F.col("v")), "2147483647") is True


def test_click_json_omits_nulls_and_keeps_unicode(spark):
    df = spark.createDataFrame([("Zoë", None, 5)], "user_name string, url string, ts long")
    assert df.select(click_json()).first()[0] == '{"ts":5,"user":"Zoë"}'
    assert df.select(event_text()).first()[0] == "Event(user=Zoë, url=null, ts=5)"


def test_floor_and_minute_bucket(spark):
    df = spark.createDataFrame([(-1,), (9999,), (10000,)], "ts long")
    assert [r[0] for r in df.select(floor_to("ts", 10000)).collect()] == [-10000, 0, 10000]
    t = spark.createDataFrame([("2026-03-01 23:59:59.999",)], "s string") \
        .select(F.to_timestamp("s").alias("t"))
    assert t.select(minute_bucket("t")).first()[0] == "2026-03-01 23-59"
