"""Per-key state functions for ``applyInPandasWithState``.

Each function receives a key, the key's rows of one micro-batch (possibly
unordered and in several chunks) and its ``GroupState``; it sorts the rows
by ``seq``, continues from the stored state, updates it and yields output
rows. State travels with the rows, so there is no round trip per state
access. Order across micro-batches comes from the source.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd


def _sorted_rows(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    chunks = list(rows)
    pdf = pd.concat(chunks, ignore_index=True) if len(chunks) > 1 else chunks[0]
    return pdf.sort_values("seq", kind="stable")


PREVIOUS_LEVEL_STATE = "vc int"
ALERT_SCHEMA = "seq long, id string, vc int, prev_vc int"


def previous_level_alert(key, rows, state) -> Iterator[pd.DataFrame]:
    """Alert on a reading strictly above the same sensor's previous one.
    State: the sensor's last level. Rows ``seq, id, vc``."""
    pdf = _sorted_rows(rows)
    prev = pdf["vc"].shift(1).astype("float64")
    if state.exists:
        prev.iloc[0] = state.get[0]
    alert = prev.notna() & (prev < pdf["vc"])
    state.update((int(pdf["vc"].iloc[-1]),))
    out = pdf.loc[alert, ["seq", "id", "vc"]].copy()
    out["prev_vc"] = prev[alert].astype("int32")
    yield out


ORDER_HISTORY_STATE = "lines array<string>"
HISTORY_SCHEMA = "seq long, order_id string, history array<string>"


def order_history(key, rows, state) -> Iterator[pd.DataFrame]:
    """Each line with all lines of its order so far. State: the order's
    lines. Rows ``seq, order_id, value``."""
    lines = sorted((line for r in rows for line in zip(r["seq"].tolist(), r["value"].tolist())), key=itemgetter(0))
    before = list(state.get[0]) if state.exists else []
    seen = before + [value for _, value in lines]
    state.update((seen,))
    yield pd.DataFrame({"seq": [seq for seq, _ in lines], "order_id": key[0],
                        "history": [seen[:len(before) + i] for i in range(1, len(lines) + 1)]})


#: Rows with lists that are handed over at a time.
CHUNK = 5_000
SENSOR_STATS_STATE = "n long, total long, levels array<int>, top3 array<int>"
STATS_SCHEMA = ("seq long, sensor_id string, vc int, total long, mean double, "
                "levels array<int>, top3 array<int>")


def sensor_running_stats(key, rows, state) -> Iterator[pd.DataFrame]:
    """Per sensor: total and mean so far, sorted distinct levels so far and
    the kept top-three list (arrival order up to three readings, then the
    three largest ascending). Rows ``seq, sensor_id, vc``. The lists of a busy
    sensor's rows take far more room than the rows, so they leave in chunks."""
    seq, vc = (np.concatenate(c) for c in zip(*[(r["seq"].to_numpy(), r["vc"].to_numpy()) for r in rows]))
    order = np.argsort(seq, kind="stable")
    n, total, levels, top = state.get if state.exists else (0, 0, [], [])
    levels, top = list(levels), list(top)
    for start in range(0, len(order), CHUNK):
        part = order[start:start + CHUNK]
        level_lists, top_lists = [], []
        for v in vc[part].tolist():
            if v not in levels:
                levels = sorted([*levels, v])
            level_lists.append(levels)
            top = [*top, v] if len(top) < 3 else sorted([*top, v])[1:]
            top_lists.append(top)
        totals, counts = total + vc[part].astype("int64").cumsum(), n + np.arange(1, len(part) + 1)
        n, total = int(counts[-1]), int(totals[-1])
        yield pd.DataFrame({"seq": seq[part], "sensor_id": key[0], "vc": vc[part], "total": totals,
                            "mean": totals / counts, "levels": level_lists, "top3": top_lists})
    state.update((n, total, levels, top))


WAITING_STATE = "seq long, side string"
MATCH_SCHEMA = "order_id string, app_seq long, psp_seq long, first_side string"


def payment_matcher(key, rows, state) -> Iterator[pd.DataFrame]:
    """One-to-one matching per order: at most one waiting record (the other
    side matches and consumes it, the same side replaces it); unmatched
    records wait without time limit. Rows ``seq, order_id, side``."""
    pdf = _sorted_rows(rows)
    wait = tuple(state.get) if state.exists else None
    out = []
    for seq, side in zip(pdf["seq"].tolist(), pdf["side"].tolist()):
        if wait is not None and wait[1] != side:
            app, psp = (wait[0], seq) if wait[1] == "app" else (seq, wait[0])
            out.append((key[0], app, psp, wait[1]))
            wait = None
        else:
            wait = (seq, side)
    if wait is None:
        state.remove()
    else:
        state.update(wait)
    yield pd.DataFrame(out, columns=["order_id", "app_seq", "psp_seq", "first_side"])
