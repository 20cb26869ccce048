"""Generated inputs: stand-in clicks and numbered UUID rows."""

import math
import re

from eventide.sources.generate import stand_in_clicks
from tests.tables import clicks


def test_stand_in_clicks_reject_empty_pools(spark):
    empty = spark.createDataFrame([], "user_name string, url string")
    try:
        stand_in_clicks(spark, empty, empty, 10, 1, 0)
    except ValueError:
        return
    raise AssertionError("expected a ValueError")
