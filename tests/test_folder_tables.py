"""Stream jobs over tables that are folders of part files."""

import pytest

from eventide.plans import outputs, streams
from eventide.sources.tables import read_table

JOBS = {
    "click_table_upsert": (outputs.click_table_upsert, ["pageviews"]),
    "gauge_line_alerts": (streams.gauge_line_alerts, ["gauge_lines"]),
    "union_watermarked": (streams.union_watermarked, ["pageviews", "click_lines"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_folder_gives_the_rows_of_the_single_file(spark, data_dir, tmp_path, name):
    job, tables = JOBS[name]
    root = f"{data_dir}/sf0.001"
    for t in tables:
        read_table(spark, root, t).repartition(4).write.parquet(f"{tmp_path}/{t}.parquet")
    whole, parts = job(spark, root), job(spark, str(tmp_path))
    assert whole.count() == parts.count() > 0


def test_records_read_late_are_kept(spark, data_dir, tmp_path):
    """Copies go, but no record that is far behind the newest one."""
    from eventide.sources.tables import stream_table
    from eventide.streaming.runner import to_files
    rows = read_table(spark, f"{data_dir}/sf0.001", "pageviews")
    rows.repartition(4).write.parquet(f"{tmp_path}/pageviews.parquet")
    stream = stream_table(spark, str(tmp_path), "pageviews", max_files_per_trigger=1).dropDuplicates(["seq"])
    to_files(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert spark.read.parquet(f"{tmp_path}/out").count() == rows.select("seq").distinct().count()
