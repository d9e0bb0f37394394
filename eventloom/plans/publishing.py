"""Publishing jobs: event tables and combined records as keyed JSON logs, and their round trips.

Published logs are written to a folder in the log shape (``topic, partition,
offset, timestamp, key, value``); with the Kafka connector present the same
records go to a topic (see ``eventloom.sources.publish.write_log``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.plans import log_jobs, matches
from eventloom.session import fresh_dir, materialize, stored
from eventloom.sources import event_log as log
from eventloom.sources.event_tables import dedupe_seq, read_table
from eventloom.sources.publish import LOG_COLUMNS, append_to_log, publish_events, publish_results, result_records, write_log

LOG_PARTITIONS = 4  # partitions of a published topic; a record's partition is a hash of its key
RESULT_FIELDS = ("correlationId", "someField1", "someField2", "someField3")


def _published_created(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    created = dedupe_seq(read_table(spark, data_dir, "created_events"))
    records = publish_events(
        created,
        "order-created",
        key="key",
        ts="ts",
        fields={"correlationId": "correlationId", "someField1": "someField1", "timestamp": F.unix_millis("ts")},
        offset="seq",
        partitions=LOG_PARTITIONS,
    )
    path = os.path.join(out_dir, "order-created")
    write_log(records, path)
    return spark.read.parquet(path)


def publish_created_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish order-created events as a keyed JSON log (offset = seq, timestamp = ts).

    The value holds exactly correlationId, someField1 and timestamp (epoch ms),
    nulls written explicitly; copies of one seq are published once.
    """
    out_dir = out_dir or fresh_dir(spark, "publish-created")
    return _published_created(spark, data_dir, out_dir).select(*LOG_COLUMNS)


def event_log_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish order-created events, decode the log strictly again and return the decoded rows.

    Decoding runs in failing mode: a record that does not decode breaks the
    round trip and fails the job.
    """
    out_dir = out_dir or fresh_dir(spark, "roundtrip-created")
    published = _published_created(spark, data_dir, out_dir)
    decoded = log.ingest_events(log.decode_log(published), on_error="fail")
    return decoded.select("offset", "key", "ts", "correlationId", "field", "payload_timestamp")


def _published_results(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the combined records, then publish what is new among them by a checkpointed stream."""
    results = stored(matches.full_order_matches(spark, data_dir), os.path.join(out_dir, "results"))
    path = os.path.join(out_dir, log.RESULT_TOPIC)
    new = spark.readStream.schema(results.schema).parquet(os.path.join(out_dir, "results"))
    publish_results(new, path, log.RESULT_TOPIC, checkpoint=os.path.join(out_dir, "checkpoint")).awaitTermination()
    return log.read_event_log(spark, path, [log.RESULT_TOPIC])


def publish_join_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each combined order record as keyed JSON with explicit nulls to the result topic."""
    out_dir = out_dir or fresh_dir(spark, "publish-results")
    return _published_results(spark, data_dir, out_dir).select("topic", "timestamp", "key", "value")


def results_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the published result topic back with the result schema (strictly; failing on bad records)."""
    out_dir = out_dir or fresh_dir(spark, "roundtrip-results")
    published = _published_results(spark, data_dir, out_dir)
    return _decoded_results(published).select("key", "ts", *RESULT_FIELDS)


def _decoded_results(published: DataFrame) -> DataFrame:
    """Records of the result topic with their fields. A record that can't be decoded fails the job."""
    # Stored before the check, as Spark would decode each record twice: once to check it, once for its fields.
    decoded = materialize(log.decode_log(published, {log.RESULT_TOPIC: log.RESULT_SCHEMA}).drop("value"))
    error = F.raise_error(F.concat(F.lit("undecodable result record: "), F.col("reason"))).cast("boolean")
    return decoded.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(error))


def append_results_log(spark: SparkSession, data_dir: str, out_dir: str | None = None, until: str = "2026-06-16T00:00:00Z") -> DataFrame:
    """Append the order matches of the log to a result topic in two runs, then read the topic back.

    The first run publishes matches before ``until``, the second the rest. Each record has its own
    position, so matches with equal values stay apart for every reader.
    """
    out_dir = out_dir or fresh_dir(spark, "append-results")
    results, path = log_jobs.correlate_by_join(spark, data_dir, os.path.join(out_dir, "join")), os.path.join(out_dir, log.RESULT_TOPIC)
    first = F.col("ts") < F.lit(until).cast("timestamp")
    for run, rows in enumerate((results.where(first), results.where(~first))):
        append_to_log(result_records(rows), path, run)
    back = _decoded_results(log.read_event_log(spark, path, [log.RESULT_TOPIC]))
    return back.select("partition", "offset", "ts", "key", *RESULT_FIELDS)
