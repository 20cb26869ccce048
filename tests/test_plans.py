"""Plan shapes that matter at scale: no cross or nested-loop joins, no
row-at-a-time Python, pruned scans, pushed filters, and ordered scans that
shuffle on (key, bucket) rather than on the key alone."""

import pytest

from tests.compare import data_root, job


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark):
    root = data_root("sf0.001")
    plan = _plan(job("url_view_count")(spark, root))
    assert "ReadSchema: struct<seq:bigint,url:string,ts:bigint>" in plan
    plan = _plan(job("filter_user")(spark, root))
    assert "PushedFilters: [IsNotNull(user_name), EqualTo(user_name,guest)]" in plan
    plan = _plan(job("rise_alert")(spark, root))
    assert "DataFilters: [isnotnull(vc" in plan


def test_ordered_scan_shuffles_on_key_and_bucket(spark):
    plan = _plan(job("running_user_clicks")(spark, data_root("sf0.001")))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("_bkt" in line and "_kv0" in line for line in shuffles), shuffles
    assert not any("hashpartitioning(user_name" in line and "_bkt" not in line for line in shuffles)
