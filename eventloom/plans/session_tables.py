"""Jobs that maintain session tables: stitching daily partials, upserts, changelogs and replay.

Inputs are the order event tables, ``session_partials`` (combined session
records written by earlier daily runs, cut at midnight) and ``session_changes``
(a changelog of a session table). Jobs that write tables take an ``out_dir``
(by default a fresh folder under the session's checkpoint directory).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.time import as_timestamp, utc_day, utc_micros
from eventloom.operators.changelog import replay_changes, session_changelog as changelog_of
from eventloom.operators.sessions import session_cogroup
from eventloom.operators.stitch import merge_sessions
from eventloom.plans import activity, orders
from eventloom.session import fresh_dir, materialize, stored
from eventloom.sources.event_tables import ACTIVITY_FIELDS, ORDER_FIELDS, activity_events, order_events, read_table

GAP_US = orders.GAP_US
VALUES = ["correlationId", "someField1", "someField2", "someField3"]


def _partials(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_table(spark, data_dir, "session_partials")
    return p.select(
        "key",
        utc_micros(p, "session_start").alias("start_us"),
        utc_micros(p, "session_end").alias("end_us"),
        "load_day",
        *VALUES,
    )


def _stitched(df: DataFrame) -> DataFrame:
    return df.select(
        "key", as_timestamp("start_us").alias("session_start"), as_timestamp("end_us").alias("session_end"),
        "partials", *VALUES,
    )


def merge_session_partials(
    spark: SparkSession, data_dir: str, prefer: str = "earliest", out_dir: str | None = None
) -> DataFrame:
    """Stitch partial session records from daily runs into whole sessions, written to ``out_dir``.

    Partials of a key within 60 s of each other (overlap counts) are merged,
    transitively. Each value is the first non-null one in order of
    (session_start, load_day, session_end), ties to the smallest value;
    ``prefer="latest"`` takes the last non-null one, ties to the largest.
    Identical reloaded rows count once.
    """
    order = [F.col("start_us"), F.col("load_day"), F.col("end_us")]
    s = merge_sessions(_partials(spark, data_dir), ["key"], "start_us", "end_us", GAP_US, VALUES, order, prefer)
    return stored(_stitched(s), out_dir or fresh_dir(spark, "stitched-sessions"))


def merge_session_partials_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch partial session records, keeping the latest non-null value per field."""
    return merge_session_partials(spark, data_dir, prefer="latest")


def _day_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """order_sessions computed from each UTC day's events alone (sessions cut at midnight)."""
    ev = order_events(spark, data_dir).withColumn("day", utc_day("ts_us"))
    s = session_cogroup(ev, ["key", "day"], "ts_us", GAP_US, ORDER_FIELDS, orders._order(), copies_of="seq")
    return s.select("key", "day", "start_us", "end_us", *VALUES)


def daily_sessions_stitched(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill sessions day by day, then stitch the day partials across midnight.

    Day partials are written per day (partitioned by ``day``), read back and
    merged with a 60 s gap, the earliest non-null value winning (ties by
    (session_start, session_end), then the smallest value). Writes and returns
    the stitched table.
    """
    out_dir = out_dir or fresh_dir(spark, "daily-sessions")
    days = os.path.join(out_dir, "day_partials")
    _day_partials(spark, data_dir).write.mode("errorifexists").partitionBy("day").parquet(days)
    parts = spark.read.parquet(days)
    order = [F.col("start_us"), F.col("end_us")]
    s = merge_sessions(parts.drop("day"), ["key"], "start_us", "end_us", GAP_US, VALUES, order, drop_copies=False)
    path = os.path.join(out_dir, "stitched")
    _stitched(s).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def sessions_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge newly computed sessions into the stored session table.

    Stored rows are ``session_partials`` (identical rows once); new rows are the
    sessions of the event tables, ranked after stored rows of equal start. All
    are merged as partials (60 s gap, transitively, earliest non-null value);
    stored sessions touched by no new row are merged only with each other. The
    whole new table is written as a new version (merged rows replace the rows
    they absorb) and returned.
    """
    out_dir = out_dir or fresh_dir(spark, "sessions-upsert")
    stored = _partials(spark, data_dir).withColumn("_origin", F.lit(0))
    # The new batch of sessions is computed once and stored, then merged.
    new = materialize(orders.order_sessions(spark, data_dir).select(
        "key", F.unix_micros("session_start").alias("start_us"), F.unix_micros("session_end").alias("end_us"),
        F.lit(None).cast("date").alias("load_day"), *VALUES, F.lit(1).alias("_origin"),
    ))
    order = [F.col("start_us"), F.col("_origin"), F.col("load_day"), F.col("end_us")]
    # Reloaded copies of stored rows are dropped inside the merge's own scan; a
    # new row never equals a stored one (they differ in _origin).
    s = merge_sessions(stored.unionByName(new), ["key"], "start_us", "end_us", GAP_US, VALUES, order)
    path = os.path.join(out_dir, "sessions")
    _stitched(s).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def session_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the 60-second session table: per event one upsert and at most one delete."""
    ev = order_events(spark, data_dir)
    c = changelog_of(ev, ["key"], "ts_us", GAP_US, ORDER_FIELDS, orders._order(), "seq", copies_of="seq")
    return c.select(
        "key", "seq", "op", as_timestamp("start_us").alias("session_start"), as_timestamp("end_us").alias("session_end"),
        *VALUES,
    )


def user_session_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the 6-hour user session table: one upsert per row, deletes of superseded windows."""
    ev = activity_events(spark, data_dir)
    c = changelog_of(ev, ["user_id"], "ts_us", activity.GAP_US, ACTIVITY_FIELDS, activity._order(), "event_id",
                     id_col=None)
    return c.select("user_id", "event_id", "op", "start_us", "end_us", "someField1", "someField2", "someField3")


def user_daily_sessions_stitched(spark: SparkSession, data_dir: str) -> DataFrame:
    """User sessions computed per UTC day, then day partials stitched across midnight with a 6-hour gap."""
    ev = activity_events(spark, data_dir).withColumn("day", utc_day("ts_us"))
    parts = session_cogroup(ev, ["user_id", "day"], "ts_us", activity.GAP_US, ACTIVITY_FIELDS, activity._order(),
                            id_col=None)
    fields = ["someField1", "someField2", "someField3"]
    order = [F.col("start_us"), F.col("end_us")]
    s = merge_sessions(parts.drop("day"), ["user_id"], "start_us", "end_us", activity.GAP_US, fields, order,
                       drop_copies=False)
    return s.select("user_id", "start_us", "end_us", "partials", *fields)


def replay_session_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Materialise the session table described by ``session_changes``; writes and returns it."""
    ch = read_table(spark, data_dir, "session_changes")
    t = replay_changes(ch, ["key", "session_start", "session_end"], "change_seq", VALUES)
    path = os.path.join(out_dir or fresh_dir(spark, "replay"), "sessions")
    t.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
