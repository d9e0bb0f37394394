"""Sessions over one or several event sources, and the fold of a key's events into one record.

* ``cogroup_streams``: tag each source and union them, so one shuffle serves all
  sources (PySpark's ``cogroup`` takes two inputs and runs Python).
* ``session_cogroup``: one combined record per key and session; a session is a
  maximal run of events each at most ``gap`` after the previous one (inclusive),
  measured across all sources. Each source's field holds the value of its latest
  event in the session, a null value included; ``correlationId`` is that of the
  session's latest event.
* ``latest_per_source``: the same fold over all of a key's events, no sessions.

Events are given in the *events shape*: key columns, an epoch-microsecond time,
a ``source`` tag, a tie-breaking order and the payload columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.time import as_timestamp
from eventloom.operators.intervals import (
    TwoPhase,
    count_where,
    latest_where,
    link_and_aggregate,
)


def cogroup_streams(frames: Mapping[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Union differently shaped sources under a ``source`` tag (missing columns become null)."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(source_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no sources given")
    return out


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    ts_us: str,
    gap_us: int,
    aggs: Sequence[TwoPhase] = (),
    order: Sequence[Column | str] = (),
    chunk_us: int | None = None,
    copies_of: str | None = None,
) -> DataFrame:
    """Split each key's events into sessions; one row per session with ``start_us``, ``end_us``, ``events``."""
    out = link_and_aggregate(events, keys, ts_us, ts_us, gap_us, aggs, order, chunk_us, copies_of)
    return out.withColumnRenamed("group_start", "start_us").withColumnRenamed("group_end", "end_us").withColumnRenamed(
        "parts", "events"
    )


def source_aggregates(
    fields: Mapping[str, str],
    order: Sequence[Column],
    source_col: str = "source",
    value_col: str = "field",
    id_col: str | None = "correlationId",
    counts: Mapping[str, str] | None = None,
) -> list[TwoPhase]:
    """Aggregates of the combined record: latest value per source, latest id, optional per-source counts.

    ``fields`` maps a source tag to its output column; ``counts`` maps a source
    tag to a count column.
    """
    aggs = [
        latest_where(out, F.col(value_col), order, F.col(source_col) == F.lit(src)) for src, out in fields.items()
    ]
    if id_col is not None:
        aggs.insert(0, latest_where(id_col, F.col(id_col), order))
    for src, out in (counts or {}).items():
        aggs.append(count_where(out, F.col(source_col) == F.lit(src)))
    return aggs


def session_cogroup(
    events: DataFrame,
    keys: Sequence[str],
    ts_us: str,
    gap_us: int,
    fields: Mapping[str, str],
    order: Sequence[Column],
    source_col: str = "source",
    value_col: str = "field",
    id_col: str | None = "correlationId",
    counts: Mapping[str, str] | None = None,
    chunk_us: int | None = None,
    copies_of: str | None = None,
) -> DataFrame:
    """One combined record per key and session, incomplete sessions included.

    ``order`` (columns of the events) decides which event is latest; it should
    start with the event time and end with a unique tie-breaker.
    """
    aggs = source_aggregates(fields, order, source_col, value_col, id_col, counts)
    return sessionize(events, keys, ts_us, gap_us, aggs, order=order[1:], chunk_us=chunk_us, copies_of=copies_of)


def latest_per_source(
    events: DataFrame,
    keys: Sequence[str],
    fields: Mapping[str, str],
    order: Sequence[Column],
    source_col: str = "source",
    value_col: str = "field",
    id_col: str | None = "correlationId",
    last_time: tuple[str, Column] | None = None,
) -> DataFrame:
    """Fold all events of each key into one wide record of the latest value per source.

    A plain hash aggregation: partial aggregation on the map side keeps a hot key
    down to one row per input partition before the shuffle.
    """
    aggs = source_aggregates(fields, order, source_col, value_col, id_col)
    extra = [F.max(last_time[1]).alias(last_time[0])] if last_time else []
    out = events.groupBy(*keys).agg(*[a.partial for a in aggs], *extra)
    return out.select(
        *keys, *[a.finish(F.col(a.name)).alias(a.name) for a in aggs], *([last_time[0]] if last_time else [])
    )


def with_session_times(df: DataFrame, start_us: str = "start_us", end_us: str = "end_us") -> DataFrame:
    """Replace microsecond bounds by ``session_start`` / ``session_end`` timestamps."""
    return df.withColumn("session_start", as_timestamp(start_us)).withColumn("session_end", as_timestamp(end_us))
