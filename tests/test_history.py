"""The click history holds every record once, in the right output, over several
files and a stop in the middle. The lines are made up, many deliberately malformed."""

from eventide.plans import history
from tests.tables import write_table

JSON = ['{"ts":5,"url":"/a","user":" Ann "}', '{"ts":-1}', ' {"user":null,"ts":9223372036854775807} ']
COMMA = [" Bob ,/b, 7 ,more", "u,/c,86400000,,", '{"ts":1},x,3']
NEITHER = [None, "", "u,/a", "u,/a,1.5", '{"ts":1.0}', '{"ts":"1"}', '{"ts":1,"user":5}', '{"ts":1} x', '{"ts":1},{"ts":2}',
           '{"ts":1}],[{}', '{"ts":9223372036854775808}', '{"ts":1,"url":"a\tb"}', "[1]", "{'ts':1}"]


def test_every_record_is_in_one_output(spark, tmp_path):
    for name in ("pageviews", "click_lines"):
        (tmp_path / "in" / f"{name}.parquet").mkdir(parents=True)
    values, run = JSON + COMMA + NEITHER, f"{tmp_path}/run"
    for i in range(3):
        part = [(n, n, v) for n, v in enumerate(values) if n % 3 == i]
        write_table(tmp_path / "in" / "click_lines.parquet", f"part-{i}", part + part[:2], "click_lines")
        write_table(tmp_path / "in" / "pageviews.parquet", f"part-{i}", [(100 + i, None, "/t", -1, 1)] * 2, "pageviews")
        # files that arrive later are added to the same history
        got = history.click_history_build(spark, f"{tmp_path}/in", run_dir=run, files_per_batch=1).collect()
    clicks = {r["seq"]: tuple(r)[1:] for r in got}
    assert len(got) == len(clicks) == len(JSON) + len(COMMA) + 3
    assert [clicks[i] for i in range(6)] == [
        ("json", " Ann ", "/a", 5, 0), ("json", None, None, -1, -1), ("json", None, None, 2 ** 63 - 1, (2 ** 63 - 1) // history.DAY),
        ("line", "Bob", "/b", 7, 0), ("line", "u", "/c", history.DAY, 1), ("line", '{"ts":1}', "x", 3, 0)]
    assert clicks[100] == ("table", None, "/t", -1, -1)
    other = history.read_history(spark, f"{run}/history", history.UNREADABLE).collect()
    assert sorted((r["seq"], r["value"]) for r in other) == list(enumerate(NEITHER, len(JSON + COMMA)))


def test_a_day_is_read_alone(spark, tmp_path):
    write_table(tmp_path, "pageviews", [(i, "u", "/", i * history.DAY, 1) for i in range(5)])
    write_table(tmp_path, "click_lines", [])
    history.click_history_build(spark, str(tmp_path), run_dir=f"{tmp_path}/run")
    day = history.read_history(spark, f"{tmp_path}/run/history", history.CLICKS).where("day = 3")
    assert [r["seq"] for r in day.collect()] == [3]
    assert "PartitionFilters: [isnotnull(output" in day._jdf.queryExecution().toString()
