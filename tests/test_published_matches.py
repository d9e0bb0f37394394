"""Published logs are read back whole, and matches published by micro-batches survive stops and repeats."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from frames import data_root
from eventloom.plans import log_jobs, publishing
from eventloom.sources import event_log as log
from eventloom.sources.publish import append_to_log, numbered, publish_results, result_records
from eventloom.streaming import matches

RESULTS = "key STRING, ts TIMESTAMP, correlationId STRING, someField1 STRING, someField2 STRING, someField3 STRING"


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "odd")


def results(spark, rows):
    return spark.createDataFrame([(k, None, "c", v, None, "") for k, v in rows], RESULTS).withColumn("ts", F.lit("2026-06-01").cast("timestamp"))


def test_every_published_record_is_read_back(spark, tmp_path):
    path = str(tmp_path / "log")
    runs = [[("a", "same")] * 5 + [(None, "v"), ("", "v")], [], [("a", "same")] * 3 + [(str(i), "v") for i in range(40)]]
    for run, rows in enumerate(runs):
        for _ in range(2):  # a run that is repeated publishes nothing again
            append_to_log(result_records(results(spark, rows).repartition(6)), path, run)
    found = log.read_event_log(spark, path, [log.RESULT_TOPIC]).collect()
    assert Counter(None if r.key is None else r.key.decode() for r in found) == Counter(k for rows in runs for k, _ in rows)
    for p in {r.partition for r in found}:
        assert sorted(r.offset for r in found if r.partition == p) == list(range(sum(r.partition == p for r in found)))
    first = {(r.partition, r.offset) for r in log.read_event_log(spark, f"{path}/batch=0", [log.RESULT_TOPIC]).collect()}
    assert all((p, o - 1) in first for p, o in first if o)


def test_numbering_moves_no_records(spark):
    """Only counts are shuffled, so a log costs no more than its own size to publish."""
    records = result_records(results(spark, [(str(i), "v") for i in range(50)]).repartition(4))
    plan = numbered(records, records)._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Window" in line and "value" in line for line in plan.splitlines()) and "strategy=broadcast" in plan


def test_results_published_at_once_have_positions(spark, tmp_path):
    publish_results(results(spark, [("a", "v")] * 5), str(tmp_path / "log"))
    assert log.read_event_log(spark, str(tmp_path / "log"), [log.RESULT_TOPIC]).count() == 5


def test_a_topic_read_back_is_decoded_once(spark, tmp_path):
    path = str(tmp_path / "log")
    append_to_log(result_records(results(spark, [("a", "v"), ("a", "v"), (None, None), ("", "")])), path, 0)
    published = log.read_event_log(spark, path, [log.RESULT_TOPIC])
    found = publishing._decoded_results(published)
    assert "from_json" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert Counter((r.key, r.correlationId, r.someField1) for r in found.collect()) == {("a", "c", "v"): 2, (None, "c", None): 1, ("", "c", ""): 1}
    broken = published.withColumn("value", F.lit("{").cast("binary"))  # on purpose
    with pytest.raises(Exception, match="undecodable result record: not_json"):
        publishing._decoded_results(broken).count()


def test_appended_runs_hold_all_matches(spark, d):
    columns = ["key", "ts", "correlationId", "someField1", "someField2", "someField3"]
    found = publishing.append_results_log(spark, d)
    want = Counter(map(tuple, log_jobs.correlate_by_join(spark, d).select(*columns).collect()))
    assert Counter(map(tuple, found.select(*columns).collect())) == want and want


def test_matches_are_published_once_whatever_is_repeated(spark, d, tmp_path):
    """The log in three micro-batches by offset, with copies across them; one micro-batch runs again after a loss."""
    out = str(tmp_path / "out")
    records = spark.read.schema(log.LOG_SCHEMA).parquet(os.path.join(d, "event_log.parquet")).where(F.col("topic").isin(*log.ORDER_TOPICS))
    step = records.agg(F.max("offset")).first()[0] // 3 + 1
    parts = [records.where(F.floor(F.col("offset") / step) == i) for i in range(3)]
    parts[2] = parts[2].union(parts[1].limit(20))
    for i in (0, 1, 1, 2):
        matches.publish_batch(parts[i], out, i)
    rows = matches.read_match_outputs(spark, out).collect()
    final, published = (Counter((r.key, r.ts, r.record) for r in rows if r.output == name) for name in ("final", "published"))
    assert final == published
    positions = log_jobs.JOIN_RESULT_COLUMNS
    late = {(r.topic, r.partition, r.offset) for r in log_jobs.late_log_records(spark, d).collect()}
    on_time = lambda r: not {("order-created", *r[1:3]), ("order-shipped", *r[3:5]), ("order-invoiced", *r[5:7])} & late
    want = Counter(tuple(r) for r in log_jobs.correlate_by_join(spark, d).collect() if on_time(r))
    found = Counter(map(tuple, spark.read.parquet(os.path.join(out, "final")).select(*positions).collect()))
    assert want == found and want
    bad = log_jobs.quarantine_bad_records(spark, d)
    assert spark.read.parquet(os.path.join(out, "quarantine")).select(*log.POSITION).distinct().count() == bad.count()
