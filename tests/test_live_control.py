"""Live control feeds give the rows of the batch jobs, however the two feeds are
cut into files and wherever the stream stops."""

import random
import time

import pytest

from eventide.plans import control
from tests.tables import write_table

BASE = 1_772_600_000_000


def folders(tmp_path, name, column_rows, parts):
    folder = tmp_path / f"{name}.parquet"
    folder.mkdir()
    for i in range(parts):
        write_table(folder, f"part-{i}", column_rows[i * len(column_rows) // parts:(i + 1) * len(column_rows) // parts], name)
        time.sleep(.02)  # a file stream reads the oldest file first


@pytest.fixture
def root(tmp_path):
    """Made-up readings, lines and controls in one arrival order, copies included.
    The control feed comes in fewer files, so it runs ahead of the others."""
    draw, readings, lines, controls, now = random.Random(8), [], [], [], BASE
    for seq in range(300):
        now += draw.choice([0, 0, 5, 2_000, 90_000])
        kind = draw.randrange(5)
        if kind < 2:
            readings.append((seq, draw.choice(["a", "b"]), draw.choice([None, 3, 12, 30]), 1, now))
        elif kind < 4:
            lines.append((seq, now, draw.choice([None, "x y", ""])))
        else:
            controls.append((seq, now, draw.choice(["limit", "mode"]), draw.choice([None, "1", " 1", "20", "abc"])))
    twice = lambda rows: sorted(rows + rows[::7], key=lambda r: r[0])
    folders(tmp_path, "gauge_readings", twice(readings), 6)
    folders(tmp_path, "text_lines", twice(lines), 6)
    folders(tmp_path, "control_lines", twice(controls), 3)
    return str(tmp_path)


@pytest.mark.parametrize("job", ["dynamic_threshold", "mode_switch"])
def test_live_control_equals_the_batch_job(spark, root, job):
    got = getattr(control, f"{job}_stream")(spark, root, files_per_batch=1)
    want = getattr(control, job)(spark, root)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_data_without_any_control(spark, tmp_path):
    folders(tmp_path, "gauge_readings", [(1, "a", 5, 1, BASE), (2, "a", 50, 1, BASE)], 1)
    folders(tmp_path, "control_lines", [], 1)
    got = control.dynamic_threshold_stream(spark, str(tmp_path)).collect()
    assert sorted((r["seq"], r["lim"], r["passed"]) for r in got) == [(1, 10, True), (2, 10, False)]
