"""Order matches published as they appear, with a trace of both join stages.

Events that have arrived are stored, and this table is the state of the job: each micro-batch meets
the stored events within reach of its times, and only matches with a new event are formed. Every
output has one batch for each micro-batch and gets it once, so a job that is stopped at any point goes
on without losing or repeating rows. A log partition that lags behind the others loses nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.functions.records import json_record
from eventloom.operators.deltas import match_columns, new_matches
from eventloom.operators.log_checks import stream_time_before
from eventloom.session import fresh_dir, materialize, remove_folder, stored
from eventloom.sources import event_log as log
from eventloom.sources.publish import append_to_log, result_records
from eventloom.sources.slices import read_batches, write_batch
from eventloom.streaming.common import FILES, file_stream, start

WITHIN_US = 60_000_000
LATENESS_US = 24 * 3_600_000_000
EVENT_SCHEMA = "source STRING, topic STRING, partition INT, offset BIGINT, ts TIMESTAMP, key STRING, correlationId STRING, field STRING, us BIGINT"
CLOCK_SCHEMA = "topic STRING, partition INT, latest BIGINT"
MATCH_SCHEMA = "key STRING, ts TIMESTAMP, correlationId STRING, someField1 STRING, someField2 STRING, someField3 STRING"
_FIELDS = ("correlationId", "someField1", "someField2", "someField3")


def publish_batch(
    records: DataFrame, out_dir: str, batch: int, within_us: int = WITHIN_US, lateness_us: int = LATENESS_US,
    trace: bool = True, final: str = "final", published: str = log.RESULT_TOPIC, slowest: bool = False,
) -> None:
    """Decode the records of one micro-batch, join them with what came before and write all outputs.

    Records more than ``lateness_us`` behind the latest time at smaller offsets of their partition are
    late; with ``slowest``, only those as far behind the partition that came least far in earlier
    micro-batches. Usable ones go to the table ``late`` and take no part in the join. Without ``trace``, pairs
    aren't written. ``final`` and ``published`` name the folders of the matches and of their log.
    """
    spark, path = records.sparkSession, lambda name: os.path.join(out_dir, name)
    clock = read_batches(spark, path("clock"), CLOCK_SCHEMA, batch).groupBy("topic", "partition").agg(F.max("latest").alias("known"))
    times = records.select(*log.POSITION, F.unix_micros("timestamp").alias("us"))
    write_batch(times.groupBy("topic", "partition").agg(F.max("us").alias("latest")), path("clock"), batch)
    if slowest:
        reached = clock.agg(F.min("known")).first()[0]
        late = times.where(F.lit(reached).cast("long") - F.col("us") > lateness_us).dropDuplicates(log.POSITION)
    else:
        behind = F.greatest("stream_us", "known") - F.col("us") > lateness_us
        late = stream_time_before(times, "us").join(clock, ["topic", "partition"], "left").where(behind)
    # As a stored table its size is known, so a short list doesn't make Spark send all records to it.
    folder = fresh_dir(spark, "late-positions")
    late = stored(late.select(*log.POSITION, F.lit(True).alias("late")), folder)

    decoded = log.decode_log(records.dropDuplicates(log.POSITION))
    # The raw value is of use only where it can't be decoded.
    decoded = materialize(decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))
    write_batch(log.quarantined(decoded), path("quarantine"), batch)
    events = log.usable(decoded).withColumn("us", F.unix_micros("ts")).join(late, log.POSITION, "left")
    events = events.withColumn("late", F.coalesce("late", F.lit(False)))

    low, high = events.where("not late").agg(F.min("us"), F.max("us")).first()
    reach = F.col("us").between((low or 0) - 2 * within_us, (high or 0) + 2 * within_us)
    before = read_batches(spark, path("events"), EVENT_SCHEMA, batch).where(reach)
    # A copy of a record may be delivered in a later micro-batch. It has the time of the first one.
    last = before.agg(F.max("us")).first()[0]
    if last is not None:
        copies = events.where(F.col("us") <= last).join(before.select(*log.POSITION), log.POSITION, "left_anti")
        events = copies.unionByName(events.where(F.col("us") > last))
    write_batch(events.where("late").select(*log.POSITION, "ts", "key"), path("late"), batch)
    new = write_batch(events.where("not late").select(*before.columns), path("events"), batch)
    remove_folder(spark, folder)

    pairs, triples = new_matches(new.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False))), within_us)
    if trace:
        write_batch(
            pairs.select(
                F.col("a_key").alias("key"), F.timestamp_micros("pair_us").alias("ts"), F.col("a_correlationId").alias("correlationId"),
                F.col("a_field").alias("someField1"), F.col("b_field").alias("someField2"), F.lit(None).cast("string").alias("someField3"),
            ),
            path("middle"), batch,
        )
    found = write_batch(match_columns(triples).drop("a_new", "b_new", "c_new"), path(final), batch)
    append_to_log(result_records(found), path(published), batch)


def publish_matches_stream(
    spark: SparkSession, log_folder: str, out_dir: str, checkpoint: str, follow: bool = False, files_per_trigger: int = FILES
) -> StreamingQuery:
    """Join the three order topics as records arrive and publish each match to the result topic.

    Under ``out_dir``, ``middle`` and ``final`` trace both stages of the join, ``order-results`` is the
    published log, and ``quarantine`` and ``late`` hold undecodable and late records. With ``follow``, the
    query runs until it is stopped; otherwise it has used up its input when this returns.
    """
    stream = file_stream(spark, log_folder, log.LOG_SCHEMA, files_per_trigger).where(F.col("topic").isin(*log.ORDER_TOPICS))
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return start(writer.foreachBatch(lambda records, batch: publish_batch(records, out_dir, batch)), follow)


def read_match_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each record of both stages and of the published log: ``output``, ``key``, ``ts`` and ``record`` as JSON."""
    record = json_record({f: f for f in _FIELDS})
    stages = [read_batches(spark, os.path.join(out_dir, name), MATCH_SCHEMA).select(F.lit(name).alias("output"), "key", "ts", record.alias("record")) for name in ("middle", "final")]
    published = read_batches(spark, os.path.join(out_dir, log.RESULT_TOPIC), log.LOG_SCHEMA).dropDuplicates(log.POSITION)
    published = published.select(F.lit("published").alias("output"), F.col("key").cast("string"), F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("record"))
    return stages[0].unionByName(stages[1]).unionByName(published)
