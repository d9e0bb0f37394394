"""Session jobs over the three decoded order tables (created, shipped, invoiced).

Every job takes ``(spark, data_dir)``: the folder holding ``created_events``,
``shipped_events`` and ``invoice_events`` as Parquet. Cleaning is the same for
all: rows equal in ``seq`` are copies of one event and count once, rows with a
null key are dropped, and keys compare as exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.sessions import latest_per_source, session_cogroup, sessionize, with_session_times
from eventloom.session import fresh_dir, stored
from eventloom.sources.event_tables import ORDER_FIELDS, order_events, order_source

GAP_US = 60_000_000  # 60-second inactivity gap, inclusive


def _order():
    """Order of events within a key: "latest" means the largest (ts, seq)."""
    return [F.col("ts_us"), F.col("seq")]

SESSION_COLUMNS = ["key", "session_start", "session_end", "correlationId", "someField1", "someField2", "someField3"]
COUNTS = {"created": "created", "shipped": "shipped", "invoiced": "invoiced"}


def source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each key's order-created events alone, with the number of events in each."""
    ev = order_source(spark, data_dir, "created")
    s = sessionize(ev, ["key"], "ts_us", GAP_US, order=["seq"], copies_of="seq")
    return with_session_times(s).select("key", "session_start", "session_end", "events")


def all_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over the union of all three sources, with per-source event counts."""
    s = session_cogroup(
        order_events(spark, data_dir), ["key"], "ts_us", GAP_US, {}, _order(), id_col=None, counts=COUNTS, copies_of="seq"
    )
    return with_session_times(s).select("key", "session_start", "session_end", "created", "shipped", "invoiced")


def _order_sessions_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = session_cogroup(
        order_events(spark, data_dir), ["key"], "ts_us", GAP_US, ORDER_FIELDS, _order(), counts=COUNTS, copies_of="seq"
    )
    return with_session_times(s)


def order_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One combined record per key and 60-second session, incomplete sessions included; written to ``out_dir``.

    someField1/2/3 hold the latest created/shipped/invoice value of the session
    (a later null erases an earlier value); correlationId is the latest event's.
    """
    sessions = _order_sessions_with_counts(spark, data_dir).select(*SESSION_COLUMNS)
    return stored(sessions, out_dir or fresh_dir(spark, "order-sessions"))


def complete_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions holding at least one order, one shipment and one invoice event."""
    s = _order_sessions_with_counts(spark, data_dir)
    return s.where((F.col("created") > 0) & (F.col("shipped") > 0) & (F.col("invoiced") > 0)).select(*SESSION_COLUMNS)


def incomplete_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions lacking an event of at least one source, flagged by which sources occurred."""
    s = _order_sessions_with_counts(spark, data_dir)
    s = s.withColumn("has_created", F.col("created") > 0).withColumn("has_shipped", F.col("shipped") > 0)
    s = s.withColumn("has_invoice", F.col("invoiced") > 0)
    return s.where(~(F.col("has_created") & F.col("has_shipped") & F.col("has_invoice"))).select(
        "key", "session_start", "session_end", "has_created", "has_shipped", "has_invoice",
        "correlationId", "someField1", "someField2", "someField3",
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold all events of each key into the latest value per source and the latest time.

    Copies need no removal here: the fold takes a maximum, which repeats ignore.
    """
    ev = order_events(spark, data_dir)
    out = latest_per_source(ev, ["key"], ORDER_FIELDS, _order(), last_time=("last_us", F.col("ts_us")))
    return out.select(
        "key", "correlationId", "someField1", "someField2", "someField3",
        F.timestamp_micros("last_us").alias("last_ts"),
    )
