"""Publishing as keyed JSON logs and reading back: explicit nulls, and exact round trips."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from frames import data_root
from eventloom.plans import matches, publishing

FIELDS = ["correlationId", "someField1", "someField2", "someField3"]


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "odd")


def _utc_ms(ts) -> int:
    return int(pd.Timestamp(ts).tz_localize("UTC").value // 1_000_000) if pd.Timestamp(ts).tzinfo is None else int(
        pd.Timestamp(ts).value // 1_000_000)


def test_created_events_log(spark, d):
    log = publishing.publish_created_events(spark, d).toPandas()
    src = pd.read_parquet(os.path.join(d, "created_events.parquet")).drop_duplicates("seq").set_index("seq")
    assert sorted(log.offset) == sorted(src.index)
    assert set(log.topic) == {"order-created"}
    for r in log.itertuples():
        s = src.loc[r.offset]
        value = json.loads(r.value.decode("utf-8"))
        assert list(value) == ["correlationId", "someField1", "timestamp"]
        assert value["correlationId"] == s.correlationId and value["someField1"] == s.someField1
        assert value["timestamp"] == _utc_ms(s.ts) == _utc_ms(r.timestamp)
        assert (r.key is None and s.key is None) or r.key.decode("utf-8") == s.key


def test_created_events_round_trip(spark, d):
    got = publishing.event_log_roundtrip(spark, d).toPandas().set_index("offset").sort_index()
    src = pd.read_parquet(os.path.join(d, "created_events.parquet")).drop_duplicates("seq").set_index("seq").sort_index()
    assert list(got.index) == list(src.index)
    for col, src_col in (("key", "key"), ("correlationId", "correlationId"), ("field", "someField1")):
        assert got[col].tolist() == src[src_col].where(src[src_col].notna(), None).tolist()
    assert [_utc_ms(t) for t in got.ts] == [_utc_ms(t) for t in src.ts]
    assert got.payload_timestamp.tolist() == [_utc_ms(t) for t in src.ts]


def test_result_log_writes_nulls_and_round_trips(spark, d):
    log = publishing.publish_join_results(spark, d).toPandas()
    full = matches.full_order_matches(spark, d).toPandas()
    assert len(log) == len(full)
    for v in log.value:
        assert list(json.loads(v.decode("utf-8"))) == FIELDS
    back = publishing.results_roundtrip(spark, d).toPandas()

    def rows(df):
        return sorted(map(str, zip(df.key, [_utc_ms(t) for t in df.ts], *[df[f] for f in FIELDS])))

    assert rows(back) == rows(full)
