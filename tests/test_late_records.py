"""Repairs after late records, on a small made-up log with copies, odd keys and values that can't be decoded."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from eventloom.operators.log_checks import late_records
from eventloom.plans import log_jobs, repairs
from eventloom.sources.event_log import LOG_SCHEMA, ORDER_TOPICS

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DAY = 86_400
CREATED, SHIPPED, INVOICED = range(3)
# Source, second and key. Those of partition 1 come after a record of day 10, which makes them late.
ON_TIME = [
    (CREATED, 0, "ends"), (SHIPPED, 60, "ends"), (CREATED, 0, "apart"), (SHIPPED, 60, "apart"), (CREATED, 5, ""), (SHIPPED, 6, ""),
    (CREATED, 7, None), (SHIPPED, 8, None), (CREATED, 0, "on time"), (SHIPPED, 1, "on time"), (INVOICED, 2, "on time"),
    (CREATED, 0, "bad"), (SHIPPED, 0, "bad"), (CREATED, 5 * DAY, "ends"), (SHIPPED, 5 * DAY, "ends"), (INVOICED, 5 * DAY, "ends"),
]
LATE = [(INVOICED, 120, "ends"), (INVOICED, 121, "apart"), (INVOICED, 7, ""), (INVOICED, 9, None), (INVOICED, 1, "bad"), *((s, 40, "all late") for s in range(3))]


@pytest.fixture(scope="module")
def d(spark, tmp_path_factory):
    rows = []
    first = [(s, 10 * DAY, "last") for s in range(3)]
    for partition, events in enumerate((ON_TIME, first + LATE)):
        for offset, (source, second, key) in enumerate(events):
            topic, (_, field) = list(ORDER_TOPICS.items())[source]
            value = json.dumps({"correlationId": key, field: f"{key} {offset}", "timestamp": 0})
            broken = key == "bad" and partition == 1  # on purpose
            at = BASE + dt.timedelta(seconds=second)
            rows.append((topic, partition, offset, at, None if key is None else key.encode(), value[: 9 if broken else None].encode()))
    folder = str(tmp_path_factory.mktemp("late"))
    spark.createDataFrame(rows + rows[::3], LOG_SCHEMA).repartition(3).write.parquet(os.path.join(folder, "event_log.parquet"))
    return folder


@pytest.fixture(scope="module")
def late(spark, d):
    return {(r.topic, r.partition, r.offset) for r in log_jobs.late_log_records(spark, d).collect()}


def test_late_matches_come_from_records_near_late_ones(spark, d, late, monkeypatch):
    given, new_matches = [], repairs.new_matches
    monkeypatch.setattr(repairs, "new_matches", lambda events, within: given.append(events) or new_matches(events, within))
    found = Counter(map(tuple, repairs.late_match_backfill(spark, d).collect()))
    want = Counter()
    for r in log_jobs.correlate_by_join(spark, d).collect():
        flags = tuple((topic, *r[i : i + 2]) in late for topic, i in zip(ORDER_TOPICS, (1, 3, 5)))
        want[(*r, *flags)] += any(flags)
    assert found == +want and {r[0] for r in found} == {"ends", "", "all late"}
    events = Counter(r.key for r in given[0].collect())
    assert events == {"ends": 3, "apart": 2, "": 3, "all late": 3, "bad": 2}


def test_only_sessions_with_late_events_are_computed_again(spark, d, late, monkeypatch):
    events = log_jobs.usable_events(spark, d)
    rows = [r for r in events.collect() if (r.topic, r.partition, r.offset) not in late]
    wrong = log_jobs.event_sessions(spark.createDataFrame(rows, events.schema)).collect()
    right = {tuple(r[:3]): tuple(r[3:]) for r in log_jobs.event_sessions(events).collect()}
    given, event_sessions = [], repairs.event_sessions
    monkeypatch.setattr(repairs, "event_sessions", lambda events: given.append(events) or event_sessions(events))
    found = Counter(map(tuple, repairs.late_session_repair(spark, d).collect()))
    wrong = {tuple(r[:3]): tuple(r[3:]) for r in wrong}
    want = [(*k, "upsert", *v) for k, v in right.items() if wrong.get(k) != v] + [(*k, "delete", *[None] * 4) for k in wrong if k not in right]
    assert found == Counter(want) and {r[3] for r in found} == {"upsert", "delete"}
    assert Counter(r.key for r in given[0].collect()) == {"ends": 3, "apart": 1, "": 3, "all late": 3}


def test_lateness_sends_each_record_once(spark, d):
    """Chunks of a partition are summed up before anything is sent."""
    records = spark.read.parquet(os.path.join(d, "event_log.parquet"))
    plan = late_records(records, DAY * 1_000_000)._jdf.queryExecution().optimizedPlan().toString()
    summary = plan[plan.index("Aggregate") :]
    assert "Window" not in summary
    whole, parts = (late_records(records, DAY * 1_000_000, n).collect() for n in (1_000_000, 2))
    assert sorted(map(tuple, whole)) == sorted(map(tuple, parts)) and len(whole) == len(LATE)
