"""Renderings of click and reading records as JSON and as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def click_json(user: str = "user_name", url: str = "url", ts: str = "ts") -> Column:
    """A click as ``{"ts":..,"url":..,"user":..}``: keys in alphabetical
    order, no spaces, null-valued keys left out, non-ASCII kept."""
    return F.to_json(F.struct(F.col(ts).alias("ts"), F.col(url).alias("url"),
                              F.col(user).alias("user")))


def sensor_json(sid: str = "id", ts: str = "ts", vc: str = "vc") -> Column:
    """A reading as ``{"id":..,"ts":..,"vc":..}``."""
    return F.to_json(F.struct(F.col(sid).alias("id"), F.col(ts).alias("ts"),
                              F.col(vc).alias("vc")))


def _show(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def event_text(user: str = "user_name", url: str = "url", ts: str = "ts") -> Column:
    """``Event(user=.., url=.., ts=..)`` with null printed as ``null``."""
    return F.concat(F.lit("Event(user="), _show(F.col(user)), F.lit(", url="),
                    _show(F.col(url)), F.lit(", ts="), _show(F.col(ts)), F.lit(")"))
