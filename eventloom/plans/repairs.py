"""Repairs after late records: what they add to the matches and change in the sessions of the log."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.deltas import match_columns, new_matches
from eventloom.operators.intervals import default_chunk, with_group_start
from eventloom.operators.joins import interval_join
from eventloom.operators.log_checks import late_records
from eventloom.plans.log_jobs import GAP_US, JOIN_RESULT_COLUMNS, LATENESS_US, SESSION_COLUMNS, event_sessions
from eventloom.session import fresh_dir, materialize, remove_folder, stored
from eventloom.sources import event_log as log
from eventloom.sources.event_tables import table_path

PARTS = 64  # of a key's events

def _events_near_late(spark: SparkSession, data_dir: str, near: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Usable events that late records may concern and whether their record is ``late`` in its partition.

    ``near`` picks them from all records, given the late ones. Both come as position, ``key`` and time in
    ``us``, so that whole records are sent and decoded only if they are picked.
    """
    path, folder = table_path(data_dir, "event_log"), fresh_dir(spark, "late-records")
    records = log.read_event_log(spark, path, dedupe=False)
    places = records.select(*log.POSITION, F.col("key").cast("string").alias("key"), F.unix_micros("timestamp").alias("us"))
    # As stored tables their sizes are known, so a short list doesn't make Spark send all records to it.
    late = stored(late_records(records, LATENESS_US).select(*log.POSITION), os.path.join(folder, "late"))
    late_places = stored(places.join(late, log.POSITION, "left_semi").distinct(), os.path.join(folder, "places"))
    picked = stored(near(places, late_places).select(*log.POSITION).distinct(), os.path.join(folder, "picked"))
    # Computed before decoding, as Spark would decode all records to leave out unusable ones before the join.
    picked = materialize(log.read_event_log(spark, path).join(picked, log.POSITION, "left_semi"))
    events = log.usable(log.decode_log(picked)).join(late.withColumn("late", F.lit(True)), log.POSITION, "left")
    events = materialize(events.withColumn("late", F.coalesce("late", F.lit(False))))
    remove_folder(spark, folder)
    return events


def _in_reach_of_matches(records: DataFrame, late: DataFrame) -> DataFrame:
    """Records that may share a match with a late one. All events of a match lie within two bands."""
    late = late.select(F.col("key").alias("late_key"), F.col("us").alias("late_us"))
    return interval_join(records, late, [("key", "late_key")], "us", "late_us", 2 * GAP_US, 4 * GAP_US, how="left_semi")


def _in_late_sessions(records: DataFrame, late: DataFrame) -> DataFrame:
    """Records that may share a session with a late one: all of a key's records with no longer gap between them.

    Records that can't be decoded count as well here, so a session may be taken with others but is never cut.
    """
    # One key may hold a third of all records. They are spread by time, in the chunks that the search for gaps uses.
    chunk = F.floor(F.col("us") / F.lit(default_chunk(GAP_US)))
    records = records.join(late.select("key").distinct(), "key", "left_semi").repartition("key", chunk)
    runs = materialize(with_group_start(records, ["key"], "us", "us", GAP_US))
    late_runs = runs.join(late.select("key", "us"), ["key", "us"], "left_semi").select("key", "group_start").distinct()
    return runs.join(late_runs, ["key", "group_start"], "left_semi")


def late_match_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every order match that involves a late record, ready to be published after the others.

    A join with bounded lateness may have lost exactly these. Matches among records that came in time
    aren't formed again.
    """
    events = _events_near_late(spark, data_dir, _in_reach_of_matches).withColumn("us", F.unix_micros("ts")).withColumnRenamed("late", "new")
    found = match_columns(new_matches(events, GAP_US)[1])
    flags = {"a_new": "created_late", "b_new": "shipped_late", "c_new": "invoice_late"}
    return stored(found.withColumnsRenamed(flags).select(*JOIN_RESULT_COLUMNS, *flags.values()), out_dir or fresh_dir(spark, "late-matches"))


def _events_of_late_keys(events: DataFrame) -> DataFrame:
    """All events of the keys that have a late one.

    One key may hold a third of all events, so each key is looked up in ``PARTS`` parts by offset.
    """
    keys = events.where("late").select("key").distinct().withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    parts = events.withColumn("_part", F.pmod("offset", F.lit(PARTS)).cast("int"))
    return parts.join(keys, ["key", "_part"], "left_semi").drop("_part")


def late_session_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deletes and upserts that correct a session table built without the late events.

    Only sessions with a late event are computed, once with these events and once without.
    """
    events = _events_of_late_keys(_events_near_late(spark, data_dir, _in_late_sessions))
    names, values = SESSION_COLUMNS[:3], SESSION_COLUMNS[3:]
    right = event_sessions(events).select(*names, F.struct(*values).alias("new"))
    wrong = event_sessions(events.where("not late")).select(*names, F.struct(*values).alias("old"))
    both = right.join(wrong, names, "full").where(~F.col("new").eqNullSafe(F.col("old")))
    changes = both.select(*names, F.when(F.col("new").isNull(), "delete").otherwise("upsert").alias("op"), *(F.col(f"new.{v}") for v in values))
    return stored(changes.select("key", "session_start", "session_end", "op", *values), out_dir or fresh_dir(spark, "session-repair"))
