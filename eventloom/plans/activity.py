"""Session jobs over user activity: views, clicks and purchases of one user.

The ``events`` table binds to the order model as key = ``user_id``, time = ``ts``
(zone-less, read as UTC) and payload = ``props``; view, click and purchase play
order-created, shipped and invoiced. Every row counts, repeats included. Sessions
use a 6-hour gap; "latest" means the largest ``(ts, event_id)`` and, among rows
equal in both, the largest ``props``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.sessions import session_cogroup
from eventloom.sources.event_tables import ACTIVITY_FIELDS, activity_events

GAP_US = 6 * 3_600_000_000  # 6-hour inactivity gap, inclusive


def _order():
    """Order of a user's rows: (ts, event_id), then props for rows equal in both."""
    return [F.col("ts_us"), F.col("event_id"), F.col("field")]

COLUMNS = ["user_id", "start_us", "end_us", "someField1", "someField2", "someField3"]


def user_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user session with a 6-hour gap, the latest view, click and purchase payloads."""
    ev = activity_events(spark, data_dir)
    s = session_cogroup(ev, ["user_id"], "ts_us", GAP_US, ACTIVITY_FIELDS, _order(), id_col=None)
    return s.select(*COLUMNS)


def user_activity_complete_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User sessions whose latest view, click and purchase payloads are all present."""
    s = user_activity_sessions(spark, data_dir)
    return s.where(F.col("someField1").isNotNull() & F.col("someField2").isNotNull() & F.col("someField3").isNotNull())
