"""Repairs and reports against the jobs and laws that define them, on tables with odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from frames import data_root
from eventloom.operators.nearest import nearest_events
from eventloom.plans import log_jobs, matches, orders, repairs, reports

W = 60_000_000


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def joined(spark, d):
    return log_jobs.correlate_by_join(spark, d).collect()


def late_positions(spark, d):
    return {(r.topic, r.partition, r.offset) for r in log_jobs.late_log_records(spark, d).collect()}


def test_late_matches_are_those_with_a_late_record(spark, d, joined):
    late = late_positions(spark, d)
    want = Counter()
    for r in joined:
        flags = tuple((topic, *r[i : i + 2]) in late for topic, i in (("order-created", 1), ("order-shipped", 3), ("order-invoiced", 5)))
        want[(*r, *flags)] += any(flags)
    assert sum(want.values()) > 0
    assert Counter(map(tuple, repairs.late_match_backfill(spark, d).collect())) == +want


def test_repairs_turn_sessions_without_late_events_into_all(spark, d):
    late = late_positions(spark, d)
    events = log_jobs.usable_events(spark, d)
    rows = [r for r in events.collect() if (r.topic, r.partition, r.offset) not in late]
    table = {tuple(r[:3]): tuple(r[3:]) for r in log_jobs.event_sessions(spark.createDataFrame(rows, events.schema)).collect()}
    changes = repairs.late_session_repair(spark, d).collect()
    assert changes and len({tuple(r[:3]) for r in changes}) == len(changes)
    for r in changes:
        if r.op == "delete":
            del table[tuple(r[:3])]
        else:
            assert table.get(tuple(r[:3])) != tuple(r[4:])
            table[tuple(r[:3])] = tuple(r[4:])
    assert table == {tuple(r[:3]): tuple(r[3:]) for r in log_jobs.correlate_by_session(spark, d).collect()}


def test_daily_progress_counts_orders_once(spark, d, joined):
    shipped, done, days = defaultdict(list), {}, defaultdict(list)
    for r in joined:
        at = (r.created_partition, r.created_offset)
        done[at] = min(r.ts, done.get(at, r.ts))
    events = log_jobs.usable_events(spark, d).collect()
    for e in events:
        if e.source == "shipped":
            shipped[e.key].append(e.ts)
    for e in events:
        if e.source == "created":
            near = any(abs((s - e.ts).total_seconds()) <= 60 for s in shipped[e.key])
            end = done.get((e.partition, e.offset))
            days[e.ts.date()].append((near, None if end is None else (end - e.ts).total_seconds() * 1000))
    found = {r.day: r for r in reports.daily_order_progress(spark, d).collect()}
    assert set(found) == set(days)
    for day, rows in days.items():
        took = [t for _, t in rows if t is not None]
        assert tuple(found[day])[1:4] == (len(rows), sum(near for near, _ in rows), len(took))
        assert found[day].mean_completion_ms == (pytest.approx(sum(took) / len(took)) if took else None)


def test_completion_of_a_busy_key(spark):
    """Events close together, many at one time, against all combinations."""
    rng = random.Random(5)
    events = [(rng.choice(["created", "shipped", "invoiced"]), rng.choice("aab"), rng.randrange(40) * W // 4) for _ in range(260)]
    want = Counter()
    of = lambda source, key: [t for s, k, t in events if (s, k) == (source, key)]
    for s, k, a in events:
        if s == "created":
            pairs = [max(a, b) for b in of("shipped", k) if abs(a - b) <= W]
            want[k, a, bool(pairs), min((max(m, c) for m in pairs for c in of("invoiced", k) if abs(c - m) <= W), default=None)] += 1
    table = spark.createDataFrame(events, "source string, key string, t_us long")
    found = reports.order_completion(table, W)
    assert Counter((r.key, r.t_us, r.shipped, r.done_us) for r in found.collect()) == want


def test_nearest_events_include_both_ends(spark):
    points = spark.createDataFrame([("a", 100), ("a", 115), ("b", 100), ("a", 89), ("a", 126)], "key string, t_us long")
    events = spark.createDataFrame([("a", 90), ("a", 100), ("a", 125)], "key string, t_us long")
    found = {(r.key, r.t_us): (r.before, r.after) for r in nearest_events(points, events, 10).collect()}
    assert found == {("a", 100): (100, None), ("a", 115): (None, 125), ("b", 100): (None, None), ("a", 89): (None, 90), ("a", 126): (125, None)}


def test_every_match_lies_in_one_complete_session(spark, d):
    full = matches.full_order_matches(spark, d).collect()
    created = {r.seq: r.ts for r in spark.read.parquet(os.path.join(d, "created_events.parquet")).collect()}
    want = {}
    for s in orders.complete_sessions(spark, d).collect():
        inside = [m for m in full if m.key == s.key and s.session_start <= created[m.created_seq] <= s.session_end]
        same = any((m.someField1, m.someField2, m.someField3) == (s.someField1, s.someField2, s.someField3) for m in inside)
        want[tuple(s[:3])] = len(inside), same
    found = reports.join_session_reconciliation(spark, d).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == want and len(found) == len(want)
    assert sum(r.matches for r in found) == len(full) > 0


def test_events_of_one_busy_key_are_looked_up_in_many_tasks(spark):
    rows = [("busy", i, i == 5) for i in range(2000)] + [("calm", i, False) for i in range(50)]
    events = spark.createDataFrame(rows, "key STRING, offset BIGINT, late BOOLEAN")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repairs._events_of_late_keys(events).groupBy("key", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert {r.key for r in found} == {"busy"} and sum(r["count"] for r in found) == 2000
    assert max(r["count"] for r in found) < 1000
