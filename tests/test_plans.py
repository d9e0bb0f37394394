"""Physical plans: equi-joins (never nested loops), no Python in batch jobs, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from frames import data_root
from eventloom.plans import activity, log_jobs, matches, orders, session_tables

BATCH_JOBS = [
    orders.order_sessions, orders.latest_per_key, activity.user_activity_sessions, matches.full_order_matches,
    matches.user_view_click_purchase_chains, matches.order_ship_date_pairs, session_tables.session_changelog,
    session_tables.merge_session_partials, log_jobs.usable_events, log_jobs.late_log_records,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_nested_loops_or_python(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan


def test_interval_join_keys_include_time_bucket(spark):
    plan = _plan(matches.order_shipment_pairs(spark, os.path.join(data_root(), "sf0.001")))
    assert "_band_bucket" in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_scans_are_pruned_and_filtered(spark):
    plan = _plan(orders.latest_per_key(spark, os.path.join(data_root(), "sf0.001")))
    schemas = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert schemas and all("timestamp:" not in s for s in schemas)
    assert "IsNotNull(key)" in plan
    ev = _plan(matches.user_view_click_pairs(spark, os.path.join(data_root(), "sf0.001")))
    assert "value:" not in "".join(ln for ln in ev.splitlines() if "ReadSchema" in ln)
    assert "EqualTo(event_type,view)" in ev or "In(event_type" in ev
