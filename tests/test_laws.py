"""Laws between jobs: stitched day partials give the same sessions as sessions computed directly."""

from __future__ import annotations

import os

import pytest

from frames import data_root
from eventloom.plans import activity, orders, session_tables


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_daily_stitching_keeps_order_session_bounds(spark, scale):
    d = os.path.join(data_root(), scale)
    stitched = session_tables.daily_sessions_stitched(spark, d).select("key", "session_start", "session_end")
    direct = orders.order_sessions(spark, d).select("key", "session_start", "session_end")
    assert stitched.exceptAll(direct).count() == 0 and direct.exceptAll(stitched).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_user_daily_stitching_keeps_user_session_bounds(spark, scale):
    d = os.path.join(data_root(), scale)
    stitched = session_tables.user_daily_sessions_stitched(spark, d)
    direct = activity.user_activity_sessions(spark, d).select("user_id", "start_us", "end_us")
    bounds = stitched.select("user_id", "start_us", "end_us")
    assert bounds.exceptAll(direct).count() == 0 and direct.exceptAll(bounds).count() == 0
    multi = stitched.where("partials > 1").count()
    assert multi > 0 or scale == "odd"
