"""Large tables keep tasks small, and a stream's steps run once per micro-batch."""

import pytest

from eventide.operators import scan
from eventide.sinks.keyed_table import KeyedTable
from eventide.streaming.runner import STATE_STORE
from tests.compare import job
from tests.tables import clicks

#: Made-up clicks.
CLICKS = [(i, ["Ann", None, "guest"][i % 3], f"/{i % 4}", i * 5_000) for i in range(600)]


def plan(df):
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("name", [
    "user_sessions",
    "user_session_stats",
    "running_url_clicks",
    "count_window_sliding",
])
def test_few_shuffle_partitions_do_not_make_large_tasks(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    root, key = clicks(tmp_path, CLICKS), "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        assert ", 6), REPARTITION_BY_NUM" in plan(job(name)(spark, root))
    finally:
        spark.conf.set(key, old)


def test_late_rows_keep_their_state_on_disk(spark, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, STATE_STORE.replace("RocksDBStateStoreProvider", "HDFSBackedStateStoreProvider"))
    try:
        job("late_rows_stream")(spark, clicks(tmp_path, CLICKS[:9]), f"{tmp_path}/run")
        assert spark.conf.get(key) == STATE_STORE
    finally:
        spark.conf.set(key, STATE_STORE)


def test_the_newest_attempt_is_found_without_sorting_all_rows(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", ["id"])
    for n in (3, 5):
        table.write_batch(spark.range(n), 0)
    rows = table.read_all(spark, "id long")
    assert sorted(r["id"] for r in rows.collect()) == list(range(5))
    assert "SortAggregate" not in plan(rows)


def test_rows_for_the_two_partitions_travel_sorted(spark, tmp_path):
    parts = job("user_partition")(spark, clicks(tmp_path, CLICKS))
    assert [{r["part"] for r in rows} for rows in parts.rdd.glom().collect()] == [{0}, {1}]
    assert "Sort [user_name" in parts._jdf.queryExecution().sparkPlan().toString()
