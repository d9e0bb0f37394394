"""Log hygiene: late arrivals, repeated deliveries, decode outcomes and key/payload mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.sources.event_log import POSITION

DEFAULT_OFFSET_CHUNK = 1_000_000


def stream_time_before(
    log: DataFrame,
    time_us: str,
    offset_chunk: int = DEFAULT_OFFSET_CHUNK,
    partition_cols: tuple[str, ...] = ("topic", "partition"),
    offset_col: str = "offset",
) -> DataFrame:
    """Add ``stream_us``: the largest time among earlier offsets of the same log partition.

    Copies of one position are dropped on the way. The running maximum is taken
    in two levels so that one busy partition is not one task: within chunks of
    ``offset_chunk`` consecutive offsets, then across the chunks of a partition
    (one summary row per chunk).
    """
    chunk = F.floor(F.col(offset_col) / F.lit(offset_chunk)).cast("bigint")
    df = log.withColumn("_ochunk", chunk)
    # Taken before copies are dropped, which change no maximum: so only one row for each task and chunk is sent.
    summary = df.groupBy(*partition_cols, "_ochunk").agg(F.max(time_us).alias("_cmax"))
    w = Window.partitionBy(*partition_cols, "_ochunk").orderBy(offset_col)
    df = df.withColumn("_copy", F.lag(offset_col).over(w) == F.col(offset_col))
    df = df.where(F.col("_copy").isNull() | ~F.col("_copy")).drop("_copy")
    df = df.withColumn("_run", F.max(time_us).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    before = Window.partitionBy(*partition_cols).orderBy("_ochunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prefix", F.max("_cmax").over(before)).drop("_cmax")
    df = df.join(summary, on=[*partition_cols, "_ochunk"], how="inner")
    return df.withColumn("stream_us", F.greatest("_run", "_prefix")).drop("_run", "_prefix", "_ochunk")


def late_records(log: DataFrame, lateness_us: int, offset_chunk: int = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Records whose timestamp is more than ``lateness_us`` behind their partition's stream time.

    The first record of a partition is never late. ``behind_ms`` is the stream
    time minus the record's timestamp in whole milliseconds.
    """
    df = log.select(*POSITION, "timestamp", F.unix_micros("timestamp").alias("_t"))
    df = stream_time_before(df, "_t", offset_chunk)
    late = df.where(F.col("stream_us") - F.col("_t") > F.lit(lateness_us))
    return late.select(
        *POSITION, "timestamp", F.floor((F.col("stream_us") - F.col("_t")) / F.lit(1000)).cast("bigint").alias("behind_ms")
    )


def duplicate_positions(log: DataFrame) -> DataFrame:
    """Log positions delivered more than once, with the number of copies."""
    counts = log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def decode_outcomes(decoded: DataFrame) -> DataFrame:
    """Records per topic and outcome: ok, null_payload or the decode error reason."""
    outcome = F.coalesce(F.col("reason"), F.when(F.col("payload_null"), F.lit("null_payload")).otherwise(F.lit("ok")))
    return decoded.groupBy("topic", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))


def key_payload_mismatch(events: DataFrame) -> DataFrame:
    """Events whose payload correlation id is null or differs from the record key (exact strings)."""
    return events.where(F.col("correlationId").isNull() | (F.col("correlationId") != F.col("key"))).select(
        "topic", "partition", "offset", "key", "correlationId"
    )
