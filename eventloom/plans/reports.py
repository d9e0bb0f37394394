"""Reports on order progress, and a check of the two correlation methods against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.time import as_timestamp
from eventloom.operators.intervals import with_group_start
from eventloom.operators.nearest import nearest_events
from eventloom.plans import log_jobs, matches, orders
from eventloom.session import materialize

GAP_US = log_jobs.GAP_US


def order_completion(events: DataFrame, within_us: int) -> DataFrame:
    """Created events with ``shipped`` (whether there is a shipment near) and ``done_us`` (the earliest full match).

    ``events`` has ``source``, ``key`` and ``t_us``. A pair is complete at the nearest invoice, or at its own
    later time if an invoice came before. The earlier the pair, the earlier that is, so the nearest
    events decide, and no combinations of a busy key are formed.
    """
    of = lambda source: events.where(F.col("source") == source)
    invoices = of("invoiced").select("key", "t_us")

    def completed(rows: DataFrame) -> DataFrame:
        found = nearest_events(rows, invoices, within_us)
        return found.withColumn("full_us", F.when(F.col("before").isNotNull(), F.col("t_us")).otherwise(F.col("after"))).drop("before", "after")

    shipments = materialize(completed(of("shipped").select("key", "t_us")))
    created = nearest_events(completed(of("created")), shipments, within_us)
    created = created.withColumnsRenamed({"before": "shipped_before", "after": "shipped_after"})
    created = nearest_events(created, shipments.where("full_us is not null"), within_us, carry="full_us")
    own = F.when(F.col("shipped_before").isNotNull(), F.col("full_us"))
    done, shipped = F.coalesce(F.least(own, "after"), own, "after"), F.coalesce("shipped_before", "shipped_after").isNotNull()
    return created.select(*events.columns, shipped.alias("shipped"), done.alias("done_us"))


def daily_order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the log: orders created, shipped and fully matched, and the mean time to completion."""
    events = log_jobs.usable_events(spark, data_dir).select("source", "key", F.unix_micros("ts").alias("t_us"))
    found = order_completion(materialize(events), GAP_US)
    return found.groupBy(F.to_date(as_timestamp("t_us")).alias("day")).agg(
        F.count("*").alias("orders"), F.count_if("shipped").alias("shipped"), F.count("done_us").alias("completed"),
        F.avg((F.col("done_us") - F.col("t_us")) / 1000).alias("mean_completion_ms"),
    )


def join_session_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete session: the join matches whose order lies in it, and whether one has the session's values."""
    fields = ["someField1", "someField2", "someField3"]
    sessions = materialize(orders.complete_sessions(spark, data_dir).select("key", "session_start", "session_end", F.struct(*fields).alias("fields")))
    found = matches.full_order_matches_with_times(spark, data_dir)
    # Equal matches of one order count as one row until they have found their session.
    points = found.groupBy("key", F.col("created_us").alias("from_us"), F.struct(*fields).alias("fields")).agg(F.count("*").alias("n"))
    intervals = sessions.select("key", F.unix_micros("session_start").alias("from_us"), F.unix_micros("session_end").alias("to_us"))
    rows = intervals.unionByName(points.withColumn("to_us", F.col("from_us")), allowMissingColumns=True)
    placed = with_group_start(rows, ["key"], "from_us", "to_us", 0).where("n is not null")
    counts = placed.groupBy("key", as_timestamp("group_start").alias("session_start"), F.col("fields").alias("matched")).agg(F.sum("n").alias("n"))
    both = sessions.join(counts, ["key", "session_start"], "left")
    return both.groupBy("key", "session_start", "session_end").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("matches"), F.max(F.col("n").isNotNull() & F.col("fields").eqNullSafe(F.col("matched"))).alias("same_values")
    )
