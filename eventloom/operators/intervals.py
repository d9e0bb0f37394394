"""Linking of time intervals per key into gap-separated groups, without hot-key tasks.

Sessions, the stitching of partial sessions and the session changelog all need
the same ordered scan: sort a key's intervals by start, keep the running maximum
end, and open a new group when an interval starts more than ``gap`` after it.
Written as one window over ``PARTITION BY key`` that scan puts every row of a key
into one task, and a single key may hold a third of all rows.

Here the scan is split in two levels:

1. Rows are cut into time chunks (``floor(start / chunk)``). A window over
   ``(key, chunk)`` finds *local groups* inside each chunk. Rows of a hot key
   spread over as many tasks as it has chunks.
2. One summary row per ``(key, chunk)`` (its largest end and the start of its last
   local group) goes through a window over ``key``. That window holds at most
   ``time span / chunk`` rows per key, however many events the key has. From the
   running maximum end of earlier chunks it decides which local groups continue
   the group open at the chunk's start and which open their own.

The result is exact: the same groups as the single ordered scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import materialize

CHUNK = "_chunk"
LOCAL = "_local_start"
PREV_END = "_prev_end"
GROUP = "_group_start"
CARRY_END = "_carry_end"


def default_chunk(gap_us: int) -> int:
    """Chunk width: four gaps, an hour at least. Few groups cross chunks, and a busy key spreads over many."""
    return max(4 * gap_us, 3_600_000_000)


def mark_local_groups(
    rows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_us: int,
    chunk_us: int,
    order: Sequence[Column | str] = (),
    copies_of: str | None = None,
) -> DataFrame:
    """Level 1: tag each row with its chunk, local group start and the running end before it.

    ``order`` breaks ties of ``(start, end)``. With ``copies_of``, rows repeating
    the previous row's value of that column (identical exported copies, adjacent
    in this order) are dropped in the same pass, so no separate shuffle is spent
    on de-duplication.
    """
    rows = rows.withColumn(CHUNK, F.floor(F.col(start) / F.lit(chunk_us)).cast("bigint"))
    order_cols = [F.col(start), F.col(end), *[F.col(o) if isinstance(o, str) else o for o in order]]
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    if copies_of is not None:
        rows = rows.withColumn("_copy", F.lag(copies_of).over(w).eqNullSafe(F.col(copies_of)))
        rows = rows.where(~F.col("_copy")).drop("_copy")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(PREV_END, F.max(end).over(before))
    opens = F.col(PREV_END).isNull() | ((F.col(start) - F.col(PREV_END)) > F.lit(gap_us))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(LOCAL, F.max(F.when(opens, F.col(start))).over(upto))


def assign_groups(local: DataFrame, keys: Sequence[str], gap_us: int) -> DataFrame:
    """Level 2: give each local group (columns ``_ls``, ``_le``) its global group start.

    Adds ``_group_start`` and ``_carry_end``: the largest end of all earlier
    chunks of the key (null in its first chunk), which is the end of the group
    a continuing local group attaches to.
    """
    summary = local.groupBy(*keys, CHUNK).agg(F.max("_le").alias("_E"), F.max("_ls").alias("_L"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(CARRY_END, F.max("_E").over(before))
    opener = F.when(
        F.col(CARRY_END).isNull() | ((F.col("_L") - F.col(CARRY_END)) > F.lit(gap_us)), F.col("_L")
    )
    summary = summary.withColumn("_opener", opener)
    summary = summary.withColumn("_O", F.last("_opener", ignorenulls=True).over(before))
    joined = local.join(summary.select(*keys, CHUNK, CARRY_END, "_O"), on=[*keys, CHUNK], how="inner")
    continues = F.col(CARRY_END).isNotNull() & ((F.col("_ls") - F.col(CARRY_END)) <= F.lit(gap_us))
    return joined.withColumn(GROUP, F.when(continues, F.col("_O")).otherwise(F.col("_ls"))).drop("_O")


@dataclass(frozen=True)
class TwoPhase:
    """An aggregate computed per local group, then merged across the groups of a session.

    ``partial`` aggregates rows; ``merge`` (``"sum"``, ``"max"`` or ``"min"``)
    combines partial values; ``finish`` maps the merged value to the output.
    """

    name: str
    partial: Column
    merge: str
    finish: Callable[[Column], Column] = lambda c: c

    def merged(self) -> Column:
        fn = {"sum": F.sum, "max": F.max, "min": F.min}[self.merge]
        return fn(self.name).alias(self.name)


def count_where(name: str, cond: Column | None = None) -> TwoPhase:
    c = F.lit(1) if cond is None else F.when(cond, F.lit(1))
    return TwoPhase(name, F.count(c).alias(name), "sum")


def latest_where(name: str, value: Column, order: Sequence[Column], cond: Column | None = None) -> TwoPhase:
    """Value of the row with the largest ``order`` among rows meeting ``cond``; a null value is kept."""
    s = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], value.alias("v"))
    return TwoPhase(name, F.max(s if cond is None else F.when(cond, s)).alias(name), "max", lambda c: c["v"])


def first_nonnull(name: str, value: Column, order: Sequence[Column], last: bool = False) -> TwoPhase:
    """First (or last) non-null value in ``order``; ties of ``order`` go to the smallest (largest) value."""
    s = F.when(value.isNotNull(), F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], value.alias("v")))
    fn, merge = (F.max, "max") if last else (F.min, "min")
    return TwoPhase(name, fn(s).alias(name), merge, lambda c: c["v"])


def with_group_start(rows: DataFrame, keys: Sequence[str], start: str, end: str, gap_us: int, chunk_us: int | None = None) -> DataFrame:
    """Add ``group_start`` to each interval: the start of the group that it is linked to.

    With a gap of 0 and intervals that lie apart, each row between the ends of an interval gets the
    start of that interval, however long it is.
    """
    marked = materialize(mark_local_groups(rows, keys, start, end, gap_us, chunk_us or default_chunk(gap_us)))
    local = marked.groupBy(*keys, CHUNK, LOCAL).agg(F.min(start).alias("_ls"), F.max(end).alias("_le"))
    groups = assign_groups(local, keys, gap_us).select(*keys, CHUNK, LOCAL, F.col(GROUP).alias("group_start"))
    return marked.join(groups, [*keys, CHUNK, LOCAL]).select(*rows.columns, "group_start")


def link_and_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_us: int,
    aggs: Sequence[TwoPhase] = (),
    order: Sequence[Column | str] = (),
    chunk_us: int | None = None,
    copies_of: str | None = None,
) -> DataFrame:
    """Group intervals linked within ``gap_us`` per key and aggregate each group.

    Returns one row per group: ``keys``, ``group_start``, ``group_end`` (smallest
    start, largest end), ``parts`` (rows merged) and one column per aggregate.
    Groups are the same for any ``chunk_us``; it only says how the scan is split.
    """
    chunk_us = chunk_us or default_chunk(gap_us)
    marked = mark_local_groups(rows, keys, start, end, gap_us, chunk_us, order, copies_of)
    local = marked.groupBy(*keys, CHUNK, LOCAL).agg(
        F.min(start).alias("_ls"),
        F.max(end).alias("_le"),
        F.count(F.lit(1)).alias("_n"),
        *[a.partial for a in aggs],
    )
    # Local groups feed both the chunk summary and the join back to it; one
    # materialisation keeps the events from being scanned and shuffled twice.
    grouped = assign_groups(materialize(local), keys, gap_us)
    out = grouped.groupBy(*keys, GROUP).agg(
        F.max("_le").alias("group_end"),
        F.sum("_n").alias("parts"),
        *[a.merged() for a in aggs],
    )
    return out.select(
        *keys,
        F.col(GROUP).alias("group_start"),
        "group_end",
        "parts",
        *[a.finish(F.col(a.name)).alias(a.name) for a in aggs],
    )
