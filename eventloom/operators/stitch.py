"""Stitching partial session records (e.g. from daily runs cut at midnight) into whole sessions.

Two partials of one key are linked when the later start minus the earlier end
is at most ``gap`` (overlap counts); sessions are the groups connected through
links, so chains may run across many days. Each value column takes the first
(``prefer="earliest"``) or last (``"latest"``) non-null value, in the order of
``order`` and, among ties, the smallest (largest) value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.operators.intervals import first_nonnull, link_and_aggregate


def merge_sessions(
    partials: DataFrame,
    keys: Sequence[str],
    start_us: str,
    end_us: str,
    gap_us: int,
    values: Sequence[str],
    order: Sequence[Column],
    prefer: str = "earliest",
    chunk_us: int | None = None,
    drop_copies: bool = True,
    **hot,
) -> DataFrame:
    """One row per stitched session: ``keys``, ``start_us``, ``end_us``, ``partials`` and ``values``.

    ``order`` ranks partials for the choice of values (e.g. start, load day,
    end). With ``drop_copies``, identical rows count once; they are removed in
    the scan's own sorted pass, not by a separate shuffle.
    """
    if prefer not in ("earliest", "latest"):
        raise ValueError("prefer must be 'earliest' or 'latest'")
    aggs = [first_nonnull(v, F.col(v), order, last=(prefer == "latest")) for v in values]
    copies_of = None
    df = partials
    if drop_copies:
        df = df.withColumn("_row", F.struct(*[F.col(c) for c in partials.columns]))
        copies_of = "_row"
    tie = [*order[1:], *[F.col(v) for v in values]]
    out = link_and_aggregate(df, keys, start_us, end_us, gap_us, aggs, order=tie, chunk_us=chunk_us,
                             copies_of=copies_of, **hot)
    return (
        out.withColumnRenamed("group_start", "start_us")
        .withColumnRenamed("group_end", "end_us")
        .withColumnRenamed("parts", "partials")
    )
