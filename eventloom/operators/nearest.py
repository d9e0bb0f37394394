"""The nearest events around a time, without forming the pairs of a busy key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.operators.joins import BUCKET, _bucket, _reachable_buckets


def nearest_events(points: DataFrame, events: DataFrame, within_us: int, carry: str = "t_us") -> DataFrame:
    """Add ``before`` and ``after`` to ``points``: what the nearest events of the same key carry.

    Both sides have ``key`` and ``t_us``. ``before`` is the column ``carry`` of the latest event up to
    ``within_us`` before a point or at its very time, ``after`` that of the earliest one up to ``within_us``
    later; both are null without such an event. Of events at one time, the smallest value counts. Each row
    is sorted once into its bucket of time, so a busy key costs no more than its number of rows.
    """
    width = 2 * within_us
    left = points.withColumn(BUCKET, _bucket(F.col("t_us"), width)).withColumn("_event", F.lit(None).cast("struct<t: bigint, v: bigint>"))
    right = events.groupBy("key", "t_us").agg(F.min(carry).alias("v"))
    right = right.select("key", "t_us", F.explode(_reachable_buckets(F.col("t_us"), width, within_us)).alias(BUCKET), F.struct(F.col("t_us").alias("t"), "v").alias("_event"))
    both = left.unionByName(right, allowMissingColumns=True)
    # Events come before points of their time, so that an event at a point's time is one before it.
    order = Window.partitionBy("key", BUCKET).orderBy("t_us", F.col("_event").isNull())
    earlier = F.last("_event", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    backwards = Window.partitionBy("key", BUCKET).orderBy(F.desc("t_us"), F.col("_event").isNotNull())
    later = F.last("_event", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("_earlier", earlier).withColumn("_later", later).where(F.col("_event").isNull())
    before = F.when(F.col("t_us") - F.col("_earlier.t") <= within_us, F.col("_earlier.v"))
    after = F.when(F.col("_later.t") - F.col("t_us") <= within_us, F.col("_later.v"))
    return found.select(*points.columns, before.alias("before"), after.alias("after"))
