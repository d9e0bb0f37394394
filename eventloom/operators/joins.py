"""Time-bounded equi-joins of event streams (inner, bag semantics, both band ends inclusive).

A pair matches when its keys are equal and ``|right_time - left_time| <= within``.
Either side may come first. ``m`` matching left rows and ``n`` matching right
rows give ``m x n`` output rows.

Joining on the key alone would compare every pair of a key's rows in one task:
with a hot key that is one task doing a third of the work. With ``bucket_us``
set (at least ``within``), time is cut into buckets and the join key becomes
``(key, bucket)``: each right row goes to its own bucket and to a neighbouring
bucket when it lies within ``within`` of that edge; each left row probes only
its own bucket. Every matching pair is found exactly once, and a hot key's rows
spread over as many partitions as it has buckets. With buckets of twice the
band, a right row is sent twice on average (three times with buckets of one
band width), at the price of about two candidate pairs per match. Leave ``bucket_us`` unset when one side's key is unique (e.g. a
primary key): then the plain equi-join is already balanced and AQE's skew-join
handling splits any oversized partition.

The join is an equi-join with a residual band filter, so Spark picks a
sort-merge or (for a side of checked, small size at run time under AQE) a
broadcast hash join; never a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.session import materialize

BUCKET = "_band_bucket"


def _interval(us: int) -> Column:
    return F.expr(f"make_dt_interval(0, 0, 0, {us / 1_000_000:.6f})")


def _bucket(t: Column, bucket_us: int) -> Column:
    return F.floor(t / F.lit(bucket_us)).cast("bigint")


def _reachable_buckets(t: Column, bucket_us: int, within_us: int) -> Column:
    """Buckets holding a time within ``within_us`` of ``t``: its own, plus a neighbour when ``t`` is near that edge."""
    b = _bucket(t, bucket_us)
    offset = t - b * F.lit(bucket_us)
    return F.filter(
        F.array(
            F.when(offset < F.lit(within_us), b - 1),
            b,
            F.when(offset + F.lit(within_us) >= F.lit(bucket_us), b + 1),
        ),
        lambda x: x.isNotNull(),
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_time: str,
    right_time: str,
    within_us: int,
    bucket_us: int | None = None,
    left_copies_of: str | None = None,
    right_copies_of: str | None = None,
    time_bounds: tuple[str, str, int, int] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``left`` and ``right`` on ``keys`` within ``within_us`` of each other's time.

    ``how`` is ``inner``, or ``left_semi`` or ``left_anti`` for left rows with or without a partner.

    ``keys`` pairs a left column with a right column; the two frames must have
    otherwise distinct column names. Times are epoch microseconds. With
    ``*_copies_of`` (a column identifying an event), identical exported copies
    on that side count once; they are removed after the join's own partitioning,
    so de-duplication costs no extra shuffle.

    ``time_bounds = (left_ts, right_ts, before_us, after_us)`` adds the implied
    range ``right_ts BETWEEN left_ts - before AND left_ts + after`` on
    watermarked TIMESTAMP columns. It changes no result; on streams it is what
    lets Spark release join state once the watermark passes.
    """
    lkeys = [lk for lk, _ in keys]
    rkeys = [rk for _, rk in keys]
    if bucket_us is not None:
        if bucket_us < within_us:
            raise ValueError("bucket_us must be at least within_us")
        left = left.withColumn(BUCKET, _bucket(F.col(left_time), bucket_us))
        right = right.withColumn("_r" + BUCKET, F.explode(_reachable_buckets(F.col(right_time), bucket_us, within_us)))
        lkeys = lkeys + [BUCKET]
        rkeys = rkeys + ["_r" + BUCKET]
    if left_copies_of is not None:
        left = left.repartition(*lkeys).dropDuplicates([*lkeys, left_copies_of])
    if right_copies_of is not None:
        right = right.repartition(*rkeys).dropDuplicates([*rkeys, right_copies_of])
    cond = [F.col(lk) == F.col(rk) for lk, rk in zip(lkeys, rkeys)]
    band = F.abs(F.col(right_time) - F.col(left_time)) <= F.lit(within_us)
    extra = []
    if time_bounds is not None:
        lts, rts, before, after = time_bounds
        extra.append(F.col(rts).between(F.col(lts) - _interval(before), F.col(lts) + _interval(after)))
    on = cond[0]
    for c in [*cond[1:], band, *extra]:
        on = on & c
    out = left.join(right, on=on, how=how)
    if bucket_us is not None:
        out = out.drop(BUCKET, "_r" + BUCKET)
    return out


def chained_interval_join(
    first: DataFrame,
    second: DataFrame,
    third: DataFrame,
    keys: Sequence[tuple[str, str, str]],
    times: tuple[str, str, str],
    within_us: int,
    bucket_us: int | None = None,
    copies_of: tuple[str | None, str | None, str | None] = (None, None, None),
    store_pairs: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Two chained interval joins: ``first`` with ``second``, then each pair with ``third``.

    A joined pair's time is the later of its two times (``pair_us``), and the
    second band is centred on it, so a third event may lie up to ``2 x within``
    after the first one. Returns ``(pairs, triples)``; triples carry ``pair_us``.
    ``store_pairs`` computes the pairs once, for callers that use both results.
    """
    pairs = interval_join(
        first, second, [(k1, k2) for k1, k2, _ in keys], times[0], times[1], within_us, bucket_us,
        copies_of[0], copies_of[1],
    )
    pairs = pairs.withColumn("pair_us", F.greatest(F.col(times[0]), F.col(times[1])))
    if store_pairs:
        pairs = materialize(pairs)
    triples = interval_join(
        pairs, third, [(k1, k3) for k1, _, k3 in keys], "pair_us", times[2], within_us, bucket_us,
        None, copies_of[2],
    )
    return pairs, triples
