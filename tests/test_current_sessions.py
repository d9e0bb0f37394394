"""Sessions kept current by micro-batches: late events merge sessions, restarts and repeats change nothing."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from eventloom.streaming.current_sessions import current_sessions_stream, merge_events, session_table

EVENTS = "source STRING, key STRING, seq BIGINT, ts_us BIGINT, correlationId STRING, field STRING"
FIELDS = {"created": "someField1", "shipped": "someField2", "invoiced": "someField3"}
GAP = 60_000_000
DAY = 86_400_000_000


def expected(events):
    """Sessions by one ordered scan per key, with each source's latest value by time and sequence number."""
    found, last = {}, {}
    for source, key, seq, t, cid, value in sorted(events, key=lambda e: (e[1], e[3], e[2])):
        if key not in last or t - last[key]["end"] > GAP:
            last[key] = found[key, t] = {}
        last[key] |= {"end": t, "correlationId": cid, FIELDS[source]: value}
    return {(k, s, v["end"], v["correlationId"], *(v.get(f) for f in FIELDS.values())) for (k, s), v in found.items()}


def stored(table):
    return [(r.key, r.start_us, r.end_us, *(r[v] and r[v].value for v in ("correlationId", *FIELDS.values()))) for r in table.read().collect()]


def test_sessions_merge_in_any_order_of_arrival(spark, tmp_path):
    rng = random.Random(3)
    events = []
    for seq in range(400):  # one key has most events, near midnights, so that sessions cross slices
        t = rng.randrange(4) * DAY + rng.randrange(-40, 40) * GAP // 2
        events.append((rng.choice(list(FIELDS)), rng.choice("aaab"), seq, 20_000 * DAY + t, rng.choice(["x", None]), rng.choice(["v", "w", None])))
    rng.shuffle(events)
    table = session_table(spark, str(tmp_path / "table"))
    for i in range(0, 400, 80):
        for _ in range(1 + (i == 160)):  # a batch that is repeated after a stop
            merge_events(table, spark.createDataFrame(events[i : i + 80], EVENTS), GAP)
        rows = stored(table)
        assert len(rows) == len(set(rows)) and set(rows) == expected(events[: i + 80])


def test_slices_out_of_reach_keep_their_files(spark, tmp_path):
    table = session_table(spark, str(tmp_path / "table"))
    merge_events(table, spark.createDataFrame([("created", "a", i, i * DAY + 5, "x", "v") for i in range(4)], EVENTS), GAP)
    before = table._current()
    merge_events(table, spark.createDataFrame([("shipped", "a", 9, 2 * DAY + 6, "x", "w")], EVENTS), GAP)
    after = table._current()
    assert [s for s in after if after[s] != before[s]] == [2]
    merge_events(table, spark.createDataFrame([("created", "a", 10, 2 * DAY + 100 * GAP, "x", "far")], EVENTS), GAP)
    after = table._current()
    assert sorted(r[1] for r in stored(table)) == [5, DAY + 5, 2 * DAY + 5, 2 * DAY + 100 * GAP, 3 * DAY + 5]
    merge_events(table, spark.createDataFrame([], EVENTS), GAP)
    assert table._current() == after
