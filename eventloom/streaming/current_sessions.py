"""A table of current sessions, changed in place as events arrive.

The stored table is the state of the job. A session keeps the latest value of each source with its
time and sequence number, so sessions merge in any order, and an event that arrives twice changes
nothing. Each micro-batch reads only the slices of time that its events can reach, merges them with
the events and replaces these slices. Nothing is dropped, however late it is, and open sessions are
in the table like closed ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.functions.time import MICROS_PER_DAY, as_timestamp
from eventloom.operators.intervals import TwoPhase, link_and_aggregate
from eventloom.sources.event_tables import ORDER_FIELDS
from eventloom.sources.slices import SlicedTable
from eventloom.streaming.common import FILES, ORDER_TABLE_SCHEMAS, file_stream, start

VALUES = ("correlationId", *ORDER_FIELDS.values())
_LATEST = "STRUCT<ts_us: BIGINT, seq: BIGINT, value: STRING>"
SCHEMA = ", ".join(["key STRING", "start_us BIGINT", "end_us BIGINT", *(f"{v} {_LATEST}" for v in VALUES)])


def _as_sessions(events: DataFrame) -> DataFrame:
    """Each event as a session of its own."""
    latest = lambda value: F.struct("ts_us", "seq", F.col(value).alias("value"))
    own = [F.when(F.col("source") == source, latest("field")).alias(field) for source, field in ORDER_FIELDS.items()]
    return events.select("key", F.col("ts_us").alias("start_us"), F.col("ts_us").alias("end_us"), latest("correlationId").alias("correlationId"), *own)


def merge_events(table: SlicedTable, events: DataFrame, gap_us: int) -> None:
    """Add events to the sessions in ``table``: they open, extend and join sessions.

    Only the slices of the events and those with sessions within ``gap_us`` of one are read and replaced.
    """
    slices = events.groupBy(F.floor(F.col("ts_us") / table.width_us)).agg(F.min("ts_us"), F.max("ts_us")).collect()
    near = {*table.slices_near((low - gap_us, high + gap_us) for _, low, high in slices), *(s for s, _, _ in slices)}
    rows = table.read(near).unionByName(_as_sessions(events))
    merged = link_and_aggregate(rows, ["key"], "start_us", "end_us", gap_us, [TwoPhase(v, F.max(v).alias(v), "max") for v in VALUES])
    merged = merged.select("key", F.col("group_start").alias("start_us"), F.col("group_end").alias("end_us"), *VALUES)
    if slices:
        table.replace(near, merged)


def session_table(spark: SparkSession, folder: str, width_us: int = MICROS_PER_DAY) -> SlicedTable:
    """The stored sessions in ``folder``; ``width_us`` is the width of its slices, the same for all its life."""
    return SlicedTable(spark, folder, SCHEMA, width_us)


def read_current_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The sessions as of the last complete micro-batch, open and incomplete ones included."""
    rows = session_table(spark, folder).read()
    return rows.select("key", as_timestamp("start_us").alias("session_start"), as_timestamp("end_us").alias("session_end"), *(F.col(v)["value"].alias(v) for v in VALUES))


def current_sessions_stream(
    spark: SparkSession, folders: Mapping[str, str], table: str, checkpoint: str, gap_us: int = 60_000_000, follow: bool = False, files_per_trigger: int = FILES
) -> StreamingQuery:
    """Keep the sessions of three event streams in the folder ``table``, readable all the time.

    ``folders`` maps created, shipped and invoiced to their event-table folders. With ``follow``, the
    query runs until it is stopped; otherwise it has used up its input when this returns.
    """
    sources = [
        file_stream(spark, folders[source], ORDER_TABLE_SCHEMAS[source], files_per_trigger).where(F.col("key").isNotNull()).select(
            F.lit(source).alias("source"), "key", "seq", F.unix_micros("ts").alias("ts_us"), "correlationId", F.col(field).alias("field")
        )
        for source, field in ORDER_FIELDS.items()
    ]
    stored = session_table(spark, table)
    writer = reduce(DataFrame.unionByName, sources).writeStream.option("checkpointLocation", checkpoint)
    return start(writer.foreachBatch(lambda events, _: merge_events(stored, events, gap_us)), follow)
