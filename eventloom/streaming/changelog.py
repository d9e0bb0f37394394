"""The session changelog as a stream: upserts and deletes emitted as events arrive.

Spark's native session windows emit a session only once it has closed, so an
always-current changelog keeps its own state: per key, the list of open
sessions ``[start, end]`` with their values. Each micro-batch's events of a key
are applied in arrival order (``seq``):

* the sessions within ``gap`` of the event are merged into one; for each value
  the earliest session's non-null value wins (sessions taken oldest first);
* the event then sets the id and its own source's field, nulls included;
* a ``delete`` is emitted for every merged session whose window changes, and one
  ``upsert`` for the new window with its values.

The open sessions after each micro-batch are a table of their own. The next one
sorts them in front of its events by key, and tasks go through these rows in
order, so no key costs a call or has to fit in memory: a task holds the open
sessions of one key. State is released once event time passes a session's end
plus the gap by the lateness; later events of that key open new sessions. Events
behind the watermark are dropped before they reach the state.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.session import materialize
from eventloom.sources.event_tables import ORDER_FIELDS
from eventloom.sources.slices import read_batches, read_last_batch, write_batch
from eventloom.streaming.common import DEFAULT_LATENESS, ORDER_TABLE_SCHEMAS, file_stream, microseconds, run

OUTPUT_SCHEMA = (
    "key STRING, seq BIGINT, op STRING, session_start TIMESTAMP, session_end TIMESTAMP, "
    "correlationId STRING, someField1 STRING, someField2 STRING, someField3 STRING"
)
VALUE_NAMES = ("correlationId", "someField1", "someField2", "someField3")
# Open sessions have no source and no seq; the values of an event are its id and its own field.
ROW_SCHEMA = "key STRING, seq BIGINT, op STRING, start_ms BIGINT, end_ms BIGINT, correlationId STRING, someField1 STRING, someField2 STRING, someField3 STRING"
OPEN = "open"


def apply_event(sessions: list[list], seq: int, t: int, slot: int, event_id: str | None, value: str | None, gap_ms: int) -> list[tuple]:
    """Apply one event to a key's open sessions, which are sorted and lie more than ``gap_ms`` apart.

    A session is ``[start_ms, end_ms, correlationId, someField1, someField2, someField3]`` and ``slot`` the
    place of the event's own field in it. Returns the changes ``(seq, op, start_ms, end_ms, *values)``.
    """
    last = bisect_right(sessions, t + gap_ms, key=lambda s: s[0])
    first = last
    while first and sessions[first - 1][1] >= t - gap_ms:
        first -= 1
    near = sessions[first:last]
    merged = [min(t, near[0][0]), max(t, near[-1][1])] if near else [t, t]
    merged += [next((s[i] for s in near if s[i] is not None), None) for i in range(2, 6)]
    merged[2], merged[slot] = event_id, value
    sessions[first:last] = [merged]
    out = [(seq, "delete", s[0], s[1], None, None, None, None) for s in near if not (s[0] == merged[0] == t and s[1] == merged[1] == t)]
    return [*out, (seq, "upsert", *merged)]


def apply_events(sessions: list[list], events: pd.DataFrame, gap_ms: int, fields: Mapping[str, str]) -> list[tuple]:
    """Apply events (columns seq, t_ms, source, correlationId, field) to open sessions in place, by ``seq``."""
    slots = {source: 2 + VALUE_NAMES.index(out) for source, out in fields.items()}
    out = []
    for e in events.sort_values("seq").itertuples(index=False):
        out += apply_event(sessions, int(e.seq), int(e.t_ms), slots[e.source], _none(e.correlationId), _none(e.field), gap_ms)
    return out


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _changes(gap_ms: int, fields: Mapping[str, str], closed_before: int | None):
    """Goes through rows sorted by key, open sessions first, and yields changes and the sessions left open."""
    slots = {source: 2 + VALUE_NAMES.index(out) for source, out in fields.items()}
    names = ["key", "seq", "op", "start_ms", "end_ms", *VALUE_NAMES]

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n in ("seq", "start_ms", "end_ms") else pa.string()) for n in names])
        frame = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        key, sessions, out = None, [], []

        def left_open() -> list[tuple]:
            return [(key, None, OPEN, *s) for s in sessions if closed_before is None or s[1] + gap_ms >= closed_before]

        for batch in batches:
            for k, seq, op, start, end, *values in zip(*(c.to_pylist() for c in batch.columns)):
                if k != key:
                    out += left_open()
                    key, sessions = k, []
                if op == OPEN:
                    sessions.append([start, end, *values])
                else:
                    out += [(k, *change) for change in apply_event(sessions, seq, start, slots[op], values[0], values[1], gap_ms)]
                if len(out) >= 10_000:
                    yield frame(out)
                    out = []
        out += left_open()
        if out:
            yield frame(out)

    return fn


def session_changelog_stream(
    spark: SparkSession,
    folders: Mapping[str, str],
    out: str,
    checkpoint: str,
    gap_ms: int = 60_000,
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Changelog of the session table over the three order streams, appended to ``out``.

    ``folders`` maps created, shipped and invoiced to their event-table folders.
    """
    ev = None
    for src in ORDER_FIELDS:
        df = file_stream(spark, folders[src], ORDER_TABLE_SCHEMAS[src]).where(F.col("key").isNotNull()).select(
            F.lit(src).alias("source"), "key", "seq", "ts", "correlationId", F.col(ORDER_FIELDS[src]).alias("field")
        )
        ev = df if ev is None else ev.unionByName(df)
    ev = ev.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["seq"])
    t_ms, none = F.unix_millis("ts"), F.lit(None).cast("string")
    ev = ev.select("key", "seq", F.col("source").alias("op"), t_ms.alias("start_ms"), t_ms.alias("end_ms"), "correlationId",
                   F.col("field").alias("someField1"), none.alias("someField2"), none.alias("someField3"))
    state, late_ms = os.path.join(checkpoint, "sessions"), microseconds(spark, lateness) // 1000

    def write(events: DataFrame, batch: int) -> None:
        sessions = read_last_batch(spark, state, ROW_SCHEMA, batch)
        # The session with the latest event is always open.
        latest = sessions.agg(F.max("end_ms")).first()[0]
        rows = events.unionByName(sessions).repartition("key").sortWithinPartitions("key", F.col("seq").asc_nulls_first(), "start_ms")
        rows = materialize(rows.mapInArrow(_changes(gap_ms, dict(ORDER_FIELDS), None if latest is None else latest - late_ms), ROW_SCHEMA))
        times = [F.timestamp_millis(f"{side}_ms").alias(f"session_{side}") for side in ("start", "end")]
        write_batch(rows.where(F.col("op") != OPEN).select("key", "seq", "op", *times, *VALUE_NAMES), out, batch)
        write_batch(rows.where(F.col("op") == OPEN), state, batch)

    run(ev.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(checkpoint, "query")))
    return read_batches(spark, out, OUTPUT_SCHEMA)
