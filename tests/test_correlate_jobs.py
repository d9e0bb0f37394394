"""The two whole correlation jobs against brute-force versions over the usable events."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from frames import data_root
from eventloom.plans import log_jobs

RANK = {"created": 0, "shipped": 1, "invoiced": 2}
W = 60_000_000


@pytest.fixture(scope="module")
def usable(spark):
    d = os.path.join(data_root(), "odd")
    u = log_jobs.usable_events(spark, d).toPandas()
    u["t"] = u.ts.map(lambda x: int(pd.Timestamp(x).value // 1000))
    return d, u


def _us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def test_correlate_by_session_matches_brute_force(spark, usable):
    d, u = usable
    u = u.assign(rank=u.source.map(RANK)).sort_values(["key", "t", "rank", "partition", "offset"])
    want = {}
    for key, evs in u.groupby("key", sort=False):
        cur = None
        for r in evs.itertuples():
            if cur is None or r.t - cur[1] > W:
                cur = [r.t, r.t, None, None, None, None]
                want[(key, r.t)] = cur
            cur[1] = r.t
            cur[2] = r.correlationId
            cur[3 + RANK[r.source]] = r.field
    got = log_jobs.correlate_by_session(spark, d).toPandas()
    got = {(r.key, _us(r.session_start)): [_us(r.session_start), _us(r.session_end), r.correlationId, r.someField1,
                                            r.someField2, r.someField3] for r in got.itertuples()}
    assert got == want


def test_correlate_by_join_matches_brute_force(spark, usable):
    d, u = usable
    a, b, c = (u[u.source == s] for s in ("created", "shipped", "invoiced"))
    ab = a.merge(b, on="key", suffixes=("_a", "_b"))
    ab = ab[(ab.t_b - ab.t_a).abs() <= W]
    ab["m"] = ab[["t_a", "t_b"]].max(axis=1)
    abc = ab.merge(c.rename(columns={c_: f"{c_}_c" for c_ in c.columns if c_ != "key"}), on="key")
    abc = abc[(abc.t_c - abc.m).abs() <= W]
    want = sorted(
        (r.key, r.partition_a, r.offset_a, r.partition_b, r.offset_b, r.partition_c, r.offset_c, r.correlationId_a,
         r.field_a, r.field_b, r.field_c, max(r.m, r.t_c)) for r in abc.itertuples()
    )
    got = log_jobs.correlate_by_join(spark, d).toPandas()
    got = sorted(
        (r.key, r.created_partition, r.created_offset, r.shipped_partition, r.shipped_offset, r.invoice_partition,
         r.invoice_offset, r.correlationId, r.someField1, r.someField2, r.someField3, _us(r.ts)) for r in got.itertuples()
    )
    assert len(got) == len(want) and [tuple(map(str, g)) for g in got] == [tuple(map(str, w)) for w in want]
