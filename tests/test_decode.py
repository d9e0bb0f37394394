"""Strict decoding of JSON payloads: the case table, and agreement with a brute-force decoder."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from frames import data_root
from eventloom.functions.json import REASONS, decode_json
from eventloom.operators.log_checks import decode_outcomes
from eventloom.plans import log_jobs
from eventloom.sources import event_log as log
from json_reference import decode

TS = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

# (value, expected outcome, correlationId, someField1, payload_timestamp) for topic order-created.
CASES = [
    (None, "null_payload", None, None, None),
    (b"", "null_payload", None, None, None),
    (b"null", "null_payload", None, None, None),
    (b" \t\n ", "not_json", None, None, None),
    (b"{}", "ok", None, None, 0),
    (b'{"correlationId":5,"timestamp":7}', "ok", "5", None, 7),
    (b"{bad", "not_json", None, None, None),
    (b'{"correlationId":"1","someField1":"cut', "not_json", None, None, None),
    (b'[{"timestamp":1}]', "not_object", None, None, None),
    (b'"text"', "not_object", None, None, None),
    (b'{"zzz":1}', "unknown_field", None, None, None),
    (b'{"someField2":"other topic"}', "unknown_field", None, None, None),
    (b"{'timestamp':1}", "not_json", None, None, None),
    (b'{"timestamp":"7"}', "bad_type", None, None, None),
    (b'{"timestamp":7.9}', "bad_type", None, None, None),
    (b'{"correlationId":true}', "bad_type", None, None, None),
    (b'{"correlationId":{"id":1}}', "bad_type", None, None, None),
    (b'{"someField1":{"a": 1, "b": [2, 3]}}', "ok", None, '{"a":1,"b":[2,3]}', 0),
    (b'{"someField1":"  keep  spaces\\ttab "}', "ok", None, "  keep  spaces\ttab ", 0),
    ('{"someField1":"café \U0001F4E6"}'.encode(), "ok", None, "café \U0001F4E6", 0),
    (b'{"someField1":"raw\ttab"}', "not_json", None, None, None),
    (b'{"correlationId":"1","timestamp":1} trailing', "not_json", None, None, None),
    (b'{"correlationId":null,"someField1":null,"timestamp":null}', "ok", None, None, 0),
    (b'{"timestamp":12345678901234567890}', "bad_type", None, None, None),
    (b'{"correlationId":"first","correlationId":"last"}', "ok", "last", None, 0),
    (b'{"someField1":{"a":1,"a":2},"correlationId":"1"}', "ok", "1", '{"a":1,"a":2}', 0),
    (b'{"correlationId":1.0}', "ok", "1.0", None, 0),
    (b'{"correlationId":1.50,"someField1":1E2}', "ok", "1.50", "1E2", 0),
    (b'{"correlationId":12345678901234567890}', "ok", "12345678901234567890", None, 0),
    (b'{"someField1":{"b":1,"a":2}}', "ok", None, '{"b":1,"a":2}', 0),
    (b'{"someField1":"{ \\"kept\\" : 1 }"}', "ok", None, '{ "kept" : 1 }', 0),
    (b'{"timestamp":1.0}', "bad_type", None, None, None),
    (b'{"correlationId":NaN}', "not_json", None, None, None),
]


def _log_of(spark, values, topic="order-created"):
    rows = [(topic, 0, i, TS, b"k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, log.LOG_SCHEMA)


def _outcomes(df: pd.DataFrame) -> list[tuple]:
    out = []
    for r in df.sort_values("offset").itertuples():
        o = r.reason if r.reason is not None else ("null_payload" if r.payload_null else "ok")
        ts = None if pd.isna(r.payload_timestamp) else int(r.payload_timestamp)
        out.append((o, r.correlationId, r.field, ts))
    return out


def test_case_table(spark):
    decoded = log.decode_log(_log_of(spark, [c[0] for c in CASES])).toPandas()
    assert _outcomes(decoded) == [c[1:] for c in CASES]


def test_fail_mode_raises_on_first_bad_record(spark):
    bad = log.ingest_events(log.decode_log(_log_of(spark, [b"{}", b"{bad"])), on_error="fail")
    with pytest.raises(Exception, match="undecodable record"):
        bad.collect()
    good = log.ingest_events(log.decode_log(_log_of(spark, [b"{}", None])), on_error="fail")
    assert good.count() == 2


def test_agrees_with_brute_force_on_odd_log(spark):
    d = os.path.join(data_root(), "odd")
    raw = pd.read_parquet(os.path.join(d, "event_log.parquet"))
    raw = raw[raw.topic.isin(list(log.ORDER_TOPICS))].drop_duplicates(["topic", "partition", "offset"])
    want = {(r.topic, r.partition, r.offset): decode(r.topic, r.value) for r in raw.itertuples()}
    got = log_jobs._decoded(spark, d).toPandas()
    assert len(got) == len(want)
    for r, o in zip(got.sort_values("offset").itertuples(), _outcomes(got)):
        assert o == want[(r.topic, r.partition, r.offset)], (r.topic, r.partition, r.offset)


def test_ingest_and_quarantine_partition_the_records(spark):
    d = os.path.join(data_root(), "odd")
    total = log_jobs.read_event_log(spark, d).count()
    good = log_jobs.ingest_events(spark, d).count()
    bad = log_jobs.quarantine_bad_records(spark, d)
    assert good + bad.count() == total
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= set(REASONS)
    counts = log_jobs.decode_error_counts(spark, d).toPandas()
    assert counts.records.sum() == total


def test_usable_and_mismatch_follow_the_decoded_table(spark):
    d = os.path.join(data_root(), "odd")
    dec = log_jobs._decoded(spark, d).toPandas()
    ok = dec[dec.reason.isna() & ~dec.payload_null.astype(bool) & dec.key.notna()]
    usable = log_jobs.usable_events(spark, d).toPandas()
    assert len(usable) == len(ok)
    assert set(usable.source) <= {"created", "shipped", "invoiced"}
    mism = log_jobs.key_payload_mismatches(spark, d).toPandas()
    expect = ok[ok.correlationId.isna() | (ok.correlationId != ok.key)]
    assert sorted(zip(mism.topic, mism.offset)) == sorted(zip(expect.topic, expect.offset))


def test_outcome_counts_on_a_small_log(spark):
    values = [b"{}", None, b"{bad", b"[1]", b'{"x":1}', b'{"timestamp":"1"}', b"{}"]
    c = decode_outcomes(log.decode_log(_log_of(spark, values))).toPandas()
    assert dict(zip(c.outcome, c.records)) == {"ok": 2, "null_payload": 1, "not_json": 1, "not_object": 1,
                                               "unknown_field": 1, "bad_type": 1}


@pytest.mark.parametrize("value", ['{"correlationId":"a"}] junk', '{"correlationId":"a"}]', '{"correlationId":"a"},{}', '{"correlationId":"a"}}'])
def test_text_after_the_payload_is_an_error(spark, value):
    # made-up broken payloads
    rows = spark.createDataFrame([("order-created", value)], "topic string, value string")
    out = decode_json(rows, "value", log.ORDER_SCHEMAS, selector="topic")
    assert out.first().reason == "not_json"


@pytest.mark.parametrize("action", [lambda df: df.select("offset").collect(), lambda df: df.count()])
def test_failing_mode_fails_whatever_is_selected(spark, action):
    rows = spark.createDataFrame([("order-created", 0, 7, "{broken")], "topic string, partition int, offset long, value string")
    rows = rows.selectExpr("*", "timestamp'2024-01-01' AS timestamp", "CAST('k' AS binary) AS key")
    with pytest.raises(Exception, match="undecodable record order-created/0/7"):
        action(log.ingest_events(log.decode_log(rows), on_error="fail"))
