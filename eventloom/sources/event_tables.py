"""Decoded event tables: one table per source, read into the common events shape.

Order events come as three tables (``created_events``, ``shipped_events``,
``invoice_events``) of ``seq, key, ts, correlationId, someFieldN, timestamp``;
``seq`` is one arrival-number space across the three, and rows equal in ``seq``
are exported copies of one event. User activity comes as one ``events`` table
whose ``event_type`` names the source.

The events shape is ``source, key, seq, ts_us, correlationId, field``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.time import utc_micros
from eventloom.operators.sessions import cogroup_streams

# Order sources: tag, table name and payload field, in the order that breaks
# ties between sources at the same instant.
ORDER_SOURCES = (
    ("created", "created_events", "someField1"),
    ("shipped", "shipped_events", "someField2"),
    ("invoiced", "invoice_events", "someField3"),
)
ORDER_FIELDS = {src: field for src, _, field in ORDER_SOURCES}

# User activity: event types that play the three roles, and their output fields.
ACTIVITY_FIELDS = {"view": "someField1", "click": "someField2", "purchase": "someField3"}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def order_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """One order source in the events shape, null keys dropped (copies still present)."""
    table = {src: tbl for src, tbl, _ in ORDER_SOURCES}[source]
    df = read_table(spark, data_dir, table)
    return df.where(F.col("key").isNotNull()).select(
        F.lit(source).alias("source"),
        "key",
        "seq",
        utc_micros(df, "ts").alias("ts_us"),
        "ts",
        "correlationId",
        F.col(ORDER_FIELDS[source]).alias("field"),
    )


def order_events(spark: SparkSession, data_dir: str, sources: Sequence[str] = tuple(ORDER_FIELDS)) -> DataFrame:
    """The order sources unioned in the events shape (null keys dropped, copies still present)."""
    return cogroup_streams({src: order_source(spark, data_dir, src).drop("source") for src in sources})


def dedupe_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``: rows equal in ``seq`` are identical exported copies."""
    return df.dropDuplicates(["seq"])


def activity_events(spark: SparkSession, data_dir: str, types: Sequence[str] = tuple(ACTIVITY_FIELDS)) -> DataFrame:
    """User activity rows of the given types in the events shape, every row kept.

    ``key`` is ``user_id``; ``ts`` is read as UTC; rows with a null user or time
    are dropped. ``event_id`` and ``props`` break ties of time.
    """
    df = read_table(spark, data_dir, "events")
    return df.where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*types)
    ).select(
        F.col("event_type").alias("source"),
        "user_id",
        "event_id",
        utc_micros(df, "ts").alias("ts_us"),
        F.col("props").alias("field"),
    )
