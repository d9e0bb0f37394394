"""Session changelogs: emitting them from events, and replaying them into a table.

``session_changelog`` applies each key's events one by one in order. An event
joins the key's latest session if it is at most ``gap`` after that session's
end, else it opens the window ``[t, t]`` with all values null. On joining, the
window grows to ``[start, t]`` and a ``delete`` of the old window is emitted
(unless old and new window are both ``[t, t]``). The event then sets the id and
its own source's field, nulls included, and one ``upsert`` gives the new window
with all values after the event. Replaying the changelog gives the session
table of ``session_cogroup``.

The per-event state (values after each event) is a running maximum over the
session, computed with the same two-level scan as sessions: within a key's time
chunk by a window, and across chunks from one summary row per local group, so
no task holds all events of a hot key.

``replay_changes`` materialises the table a changelog describes: per row name
the change with the largest sequence number decides. It is one
aggregation, so copies of a change and file order do not matter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import materialize
from eventloom.operators.intervals import (
    CARRY_END,
    CHUNK,
    GROUP,
    LOCAL,
    PREV_END,
    assign_groups,
    default_chunk,
    mark_local_groups,
)


def session_changelog(
    events: DataFrame,
    keys: Sequence[str],
    ts_us: str,
    gap_us: int,
    fields: Mapping[str, str],
    order: Sequence[Column],
    event_id: str,
    source_col: str = "source",
    value_col: str = "field",
    id_col: str | None = "correlationId",
    chunk_us: int | None = None,
    copies_of: str | None = None,
) -> DataFrame:
    """Changelog rows ``keys, event_id, op, start_us, end_us, [id_col], *fields``.

    ``order`` starts with the event time and ends with a unique tie-breaker;
    ``fields`` maps a source tag to its output column.
    """
    chunk_us = chunk_us or default_chunk(gap_us)
    rows = mark_local_groups(events, keys, ts_us, ts_us, gap_us, chunk_us, order[1:], copies_of)
    values = ([(id_col, F.col(id_col), None)] if id_col else []) + [
        (out, F.col(value_col), F.col(source_col) == F.lit(src)) for src, out in fields.items()
    ]

    # Running state inside the local group: the latest (order, value) per output
    # column. Prefixing the local group start makes a max over the whole chunk
    # prefix pick the current group's entry whenever it has one.
    w = Window.partitionBy(*keys, CHUNK).orderBy(F.col(ts_us), F.col(ts_us), *order[1:])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, val, cond in values:
        s = F.struct(F.col(LOCAL).alias("g"), *[o.alias(f"o{i}") for i, o in enumerate(order)], val.alias("v"))
        run = F.max(s if cond is None else F.when(cond, s)).over(upto)
        rows = rows.withColumn(f"_run_{name}", F.when(run["g"] == F.col(LOCAL), run.dropFields("g")))

    # The windowed rows feed the summary below and the changes themselves.
    rows = materialize(rows)

    # One row per local group with its full state; then the global group and
    # the state carried in from earlier local groups of the same session.
    local = rows.groupBy(*keys, CHUNK, LOCAL).agg(
        F.min(ts_us).alias("_ls"),
        F.max(ts_us).alias("_le"),
        *[F.max(f"_run_{name}").alias(f"_st_{name}") for name, _, _ in values],
    )
    local = assign_groups(materialize(local), keys, gap_us)
    before = Window.partitionBy(*keys, GROUP).orderBy("_ls").rowsBetween(Window.unboundedPreceding, -1)
    for name, _, _ in values:
        local = local.withColumn(f"_in_{name}", F.max(f"_st_{name}").over(before))
    local = local.select(*keys, CHUNK, LOCAL, GROUP, CARRY_END, *[f"_in_{n}" for n, _, _ in values])

    joined = rows.join(local, on=[*keys, CHUNK, LOCAL], how="inner")
    opens_locally = F.col(PREV_END).isNull() | ((F.col(ts_us) - F.col(PREV_END)) > F.lit(gap_us))
    absorbed = F.col(GROUP) != F.col(LOCAL)
    old_end = F.when(~opens_locally, F.col(PREV_END)).when(absorbed, F.col(CARRY_END))
    t = F.col(ts_us)
    emit_delete = old_end.isNotNull() & ~((F.col(GROUP) == t) & (old_end == t))

    after = [F.greatest(F.col(f"_run_{n}"), F.col(f"_in_{n}"))["v"].alias(n) for n, _, _ in values]
    nulls = [F.lit(None).cast("string").alias(n) for n, _, _ in values]
    upsert = F.struct(F.lit("upsert").alias("op"), F.col(GROUP).alias("start_us"), t.alias("end_us"), *after)
    delete = F.struct(F.lit("delete").alias("op"), F.col(GROUP).alias("start_us"), old_end.alias("end_us"), *nulls)
    changes = F.filter(F.array(upsert, F.when(emit_delete, delete)), lambda c: c.isNotNull())
    out = joined.select(*keys, F.col(event_id), F.explode(changes).alias("_c"))
    return out.select(*keys, event_id, "_c.*")


def replay_changes(
    changes: DataFrame,
    name: Sequence[str],
    seq: str,
    values: Sequence[str],
    op_col: str = "op",
    upsert: str = "upsert",
) -> DataFrame:
    """The table a changelog describes: per row ``name``, the change with the largest ``seq`` decides.

    An upsert as last change gives a row with its values (nulls kept); a delete
    gives none; deletes of names never upserted have no effect.
    """
    last = changes.groupBy(*name).agg(
        F.max(F.struct(F.col(seq).alias("seq"), F.col(op_col).alias("op"), *[F.col(v) for v in values])).alias("_last")
    )
    return last.where(F.col("_last.op") == F.lit(upsert)).select(*name, *[F.col(f"_last.{v}").alias(v) for v in values])
