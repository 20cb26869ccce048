"""As-of join of a data feed to a control feed on arrival order.

Each data record takes the control record with the largest ``seq`` below
its own. Both feeds are unioned, and the latest control record, ``seq`` first,
is a prefix maximum from the bucketed ordered scan, so no task ever holds the
whole stream and no join follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running


def asof_control(data: DataFrame, control: DataFrame, value_cols: list[str],
                 ctl_seq: str = "ctl_seq") -> DataFrame:
    """Add ``ctl_seq`` and ``value_cols`` of the latest earlier control row
    (all null when there is none). Copies in either feed are removed by the
    scan's own shuffle."""
    row = F.struct(F.col("seq").alias(ctl_seq), *value_cols)
    both = data.unionByName(control.select("seq", row.alias("_ctl")), allowMissingColumns=True)
    scanned = running(both, [], ["seq"], {"_latest": Running("max", "_ctl", inclusive=False)})
    return scanned.where(F.col("_ctl").isNull()).select(*data.columns, "_latest.*")
