"""Column expressions shared by the jobs; all run inside the JVM."""

from eventide.functions.fields import (
    field_at, is_bigint_text, is_int_text, java_split, strip_ctrl, to_bigint, to_int,
)
from eventide.functions.records import click_json, sensor_json, event_text
from eventide.functions.time import (
    epoch_ms, floor_to, minute_bucket, utc_day_start,
)

__all__ = [
    "field_at", "is_bigint_text", "is_int_text", "java_split", "strip_ctrl", "to_bigint", "to_int",
    "click_json", "sensor_json", "event_text", "epoch_ms", "floor_to", "minute_bucket",
    "utc_day_start",
]
