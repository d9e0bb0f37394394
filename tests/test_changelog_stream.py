"""The streaming session changelog: arrival-order merging, and an end-to-end stream run."""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd
from eventloom.streaming.changelog import apply_events, session_changelog_stream

FIELDS = {"created": "someField1", "shipped": "someField2", "invoiced": "someField3"}


def _events(rows):
    return pd.DataFrame(rows, columns=["seq", "t_ms", "source", "correlationId", "field"])


def _replay(changes):
    table = {}
    for seq, op, s, e, *vals in changes:
        if op == "delete":
            table.pop((s, e), None)
        else:
            table[(s, e)] = tuple(vals)
    return table


def test_bridge_event_merges_two_sessions_keeping_the_earliest_value():
    sessions = []
    changes = []
    for row in [(1, 0, "created", "k", "old"), (2, 100000, "created", "k", "new"), (3, 50000, "shipped", "k", "s")]:
        changes += apply_events(sessions, _events([row]), 60000, FIELDS)
    ops = [c[1] for c in changes]
    assert ops == ["upsert", "upsert", "delete", "delete", "upsert"]
    assert changes[-1][2:] == (0, 100000, "k", "old", "s", None)
    assert _replay(changes) == {(0, 100000): ("k", "old", "s", None)}


def test_session_scenario_in_arrival_order():
    rows = [(k + 1, 0, "created", str(k), f"{k} field1") for k in range(8)]
    rows += [(9 + k, 10000 * (k + 1), "shipped", str(k), f"{k} field2") for k in range(8)]
    rows += [(17 + i, 10000 * (8 - k), "invoiced", str(k), f"{k} field3") for i, k in enumerate(reversed(range(8)))]
    tables = {}
    for k in range(8):
        sessions = []
        ev = _events([r for r in rows if r[3] == str(k)])
        tables[k] = _replay(apply_events(sessions, ev, 60000, FIELDS))
    assert sum(len(t) for t in tables.values()) == 10
    assert tables[6] == {(0, 70000): ("6", "6 field1", "6 field2", "6 field3")}
    assert tables[0] == {(0, 10000): ("0", "0 field1", "0 field2", None), (80000, 80000): ("0", None, None, "0 field3")}


def test_a_busy_key_costs_no_scan_of_its_sessions_per_event():
    n = 40_000
    sessions, rows = [], [(i, 100_000 * i, "created", "k", "v") for i in range(n)]
    began = time.process_time()
    changes = apply_events(sessions, _events(rows), 60_000, FIELDS)
    assert time.process_time() - began < 15
    assert [s[0] for s in sessions] == [100_000 * i for i in range(n)] and len(changes) == n
