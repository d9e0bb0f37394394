"""Publishing tables as keyed JSON logs, and tracing the stages of a pipeline.

A published record has an explicit key (UTF-8 bytes), record timestamp and a
JSON object value with every field present, nulls written as ``null``. The sink
is a Kafka topic (``fmt="kafka"``) or a Parquet folder in the log shape; batch
frames are written once, streaming frames through a checkpointed query whose
file sink commits each micro-batch exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.functions.records import json_record
from eventloom.session import materialize
from eventloom.sources.event_log import LOG_SCHEMA, RESULT_TOPIC
from eventloom.sources.slices import read_batches, write_batch

RESULT_PARTITIONS = 4  # of a result log; a record's partition is a hash of its key
LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def publish_events(
    events: DataFrame,
    topic: str,
    key: str,
    ts: str,
    fields: Mapping[str, Column | str | None],
    offset: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Render events as log records of ``topic``.

    ``fields`` names the JSON value's fields and their source columns. With
    ``offset`` the caller's sequence becomes the record offset (a file-backed
    log has no broker to assign one); with ``partitions`` the partition is a
    hash of the key, as a keyed producer would choose; otherwise both are null
    and left to the writer.
    """
    part = (
        F.pmod(F.hash(F.col(key)), F.lit(partitions)).cast("int") if partitions else F.lit(None).cast("int")
    )
    return events.select(
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        (F.col(offset).cast("bigint") if offset else F.lit(None).cast("bigint")).alias("offset"),
        F.col(ts).alias("timestamp"),
        F.encode(F.col(key), "UTF-8").alias("key"),
        F.encode(json_record(fields), "UTF-8").alias("value"),
    )


def numbered(records: DataFrame, after: DataFrame) -> DataFrame:
    """Give records of each log partition the offsets that follow on the largest ones in ``after``.

    Offsets have no gaps. Each task counts its own records of a partition, and the counts of the tasks
    before it are added, so no task has to hold a partition and records stay where they are.
    """
    rows = records.withColumn("_task", F.spark_partition_id()).sortWithinPartitions("partition")
    rows = materialize(rows.withColumn("_place", F.monotonically_increasing_id()))
    counts = rows.groupBy("partition", "_task").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    ends = after.groupBy("partition").agg(F.max("offset").alias("_end"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(ends, "partition", "left")
    # One row for each task and partition.
    rows = rows.join(F.broadcast(counts), ["partition", "_task"])
    offset = F.coalesce("_end", F.lit(-1)) + F.col("_before") + F.col("_place") - F.col("_first") + 1
    return rows.withColumn("offset", offset).select(*LOG_COLUMNS)


def append_to_log(records: DataFrame, path: str, run: int) -> DataFrame:
    """Append records to the log at ``path`` as its run ``run`` and return them as stored.

    Each record gets the next offset of its partition, so any log reader finds all of them. A run that
    was published before publishes nothing again. Later runs need larger numbers.
    """
    earlier = read_batches(records.sparkSession, path, LOG_SCHEMA, run)
    return write_batch(numbered(records, earlier), path, run)


def write_log(
    records: DataFrame,
    path: str,
    fmt: str = "parquet",
    checkpoint: str | None = None,
    options: Mapping[str, str] | None = None,
    mode: str = "errorifexists",
) -> StreamingQuery | None:
    """Write log records to a folder or Kafka; a streaming frame starts a checkpointed query.

    The streaming query runs until the input is exhausted (``availableNow``);
    the caller may wait on the returned query.
    """
    options = dict(options or {})
    if records.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint folder")
        w = records.writeStream.format(fmt).option("checkpointLocation", checkpoint).options(**options)
        if fmt == "kafka":
            return w.trigger(availableNow=True).start()
        return w.trigger(availableNow=True).start(path)
    if fmt == "kafka":
        records.selectExpr("topic", "key", "value", "timestamp").write.format("kafka").options(**options).save()
        return None
    records.write.mode(mode).format(fmt).options(**options).save(path)
    return None


def publish_results(
    results: DataFrame,
    path: str,
    topic: str = "order-results",
    checkpoint: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> StreamingQuery | None:
    """Publish combined records (key, ts and the four result fields) as keyed JSON to ``topic``.

    Every record carries all four fields, nulls written explicitly, and the
    record timestamp ``ts``. A streaming ``results`` frame is published
    continuously through a checkpointed query. In a folder, records get
    positions as a broker would give them; each micro-batch is a run of its own.
    """
    records = result_records(results, topic)
    if fmt == "kafka":
        return write_log(records, path, fmt, checkpoint, options)
    if not results.isStreaming:
        append_to_log(records, path, 0)
        return None
    writer = records.writeStream.foreachBatch(lambda batch, run: append_to_log(batch, path, run) and None)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def result_records(results: DataFrame, topic: str = RESULT_TOPIC) -> DataFrame:
    """Combined records as records of a result log whose positions are still open."""
    fields = {f: f for f in ("correlationId", "someField1", "someField2", "someField3")}
    return publish_events(results, topic, "key", "ts", fields, partitions=RESULT_PARTITIONS)


def trace_stages(stages: Mapping[str, DataFrame], ids: Sequence[str], record: Mapping[str, Column | str | None]) -> DataFrame:
    """One audit table ``(stage, *ids, record)`` of the rows of several pipeline stages.

    Each stage frame must carry ``ids`` (missing ones are null) and the record's
    source columns (missing ones render as null); ``record`` is JSON with
    explicit nulls.
    """
    out = None
    for label, df in stages.items():
        cols = [F.col(c) if c in df.columns else F.lit(None).cast("bigint") for c in ids]
        fields = {k: (v if not isinstance(v, str) or v in df.columns else None) for k, v in record.items()}
        t = df.select(F.lit(label).alias("stage"), *[c.alias(n) for c, n in zip(cols, ids)],
                      json_record(fields).alias("record"))
        out = t if out is None else out.unionByName(t)
    return out
