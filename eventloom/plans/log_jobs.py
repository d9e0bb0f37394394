"""Jobs over the raw keyed log (``event_log``): reading, decoding, hygiene and the two correlation jobs.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds ``event_log``
as Parquet in the log shape; jobs that write tables take an ``out_dir`` (by
default a fresh folder under the session's checkpoint directory).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F

from eventloom.functions.time import as_timestamp
from eventloom.operators.joins import interval_join
from eventloom.operators.log_checks import decode_outcomes, duplicate_positions, key_payload_mismatch, late_records
from eventloom.operators.sessions import session_cogroup, with_session_times
from eventloom.session import fresh_dir, stored
from eventloom.sources import event_log as log
from eventloom.sources.event_tables import table_path
from eventloom.sources.publish import publish_results, trace_stages

GAP_US = 60_000_000  # session gap and join band, 60 s inclusive
LATENESS_US = 24 * 3_600_000_000  # records more than 24 h behind their partition's stream time are late


def _source_rank():
    """Rank of a source when events of several sources share an instant: created, shipped, invoiced."""
    return F.when(F.col("source") == "created", 0).when(F.col("source") == "shipped", 1).otherwise(2)


def _log(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return log.read_event_log(spark, table_path(data_dir, "event_log"), dedupe=dedupe)


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three order topics of the log as keyed, timestamped records, each record once."""
    return _log(spark, data_dir).select(*log.LOG_SCHEMA_COLUMNS)


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return log.decode_log(_log(spark, data_dir))


def write_ingested(decoded: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write decoded records and quarantined ones in one pass; return both tables as read back.

    The table is partitioned by ``status`` (``decoded`` or ``quarantine``), so the
    log is decoded once for both.
    """
    status = F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("quarantine"))
    table = decoded.select(
        *log.DECODED_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("value").cast("string")).alias("value"),
        "reason",
        status.alias("status"),
    )
    path = os.path.join(out_dir, "ingested")
    table.write.mode("errorifexists").partitionBy("status").parquet(path)
    spark = decoded.sparkSession
    stored = spark.read.parquet(path)
    good = stored.where(F.col("status") == "decoded").select(*log.DECODED_COLUMNS)
    bad = stored.where(F.col("status") == "quarantine").select(*log.QUARANTINE_COLUMNS)
    return good, bad


def ingest_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the order topics strictly into the decoded table, quarantining undecodable records.

    Runs the decoder in quarantine mode: bad records go to their own table
    (``quarantine`` under ``out_dir``) instead of failing the job.
    """
    good, _ = write_ingested(_decoded(spark, data_dir), out_dir or fresh_dir(spark, "ingest"))
    return good


def quarantine_bad_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the order-topic records whose value fails strict decoding, with the first reason that applies."""
    return stored(log.quarantined(_decoded(spark, data_dir)), out_dir or fresh_dir(spark, "quarantine"))


def decode_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per order topic and outcome (ok, null_payload or an error reason)."""
    return decode_outcomes(_decoded(spark, data_dir))


def usable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records with a key and a payload, tagged by source."""
    return log.usable(_decoded(spark, data_dir))


def key_payload_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable records whose payload correlationId is null or not the record key."""
    return key_payload_mismatch(log.usable(_decoded(spark, data_dir)))


def late_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records more than 24 hours behind the stream time of their topic partition."""
    return late_records(_log(spark, data_dir, dedupe=False), LATENESS_US)


def duplicate_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the whole log (all topics) exported more than once, with copy counts."""
    raw = spark.read.schema(log.LOG_SCHEMA).parquet(table_path(data_dir, "event_log"))
    return duplicate_positions(raw)


def _usable_and_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode the log once, write its undecodable records to ``quarantine``, return (usable events, decoded).

    The decoded frame is persisted (memory, then disk) for the quarantine write
    and the correlation that follows; the caller unpersists it when done.
    """
    decoded = _decoded(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    log.quarantined(decoded).write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    return log.usable(decoded), decoded


JOIN_RESULT_COLUMNS = [
    "key", "created_partition", "created_offset", "shipped_partition", "shipped_offset",
    "invoice_partition", "invoice_offset", "correlationId", "someField1", "someField2", "someField3", "ts",
]


def correlate_by_join(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole batch join correlation of the log.

    Reads the three order topics, decodes strictly (quarantining bad records),
    drops records without key or payload, joins order, shipment and invoice
    within 60 s (the invoice band centred on the pair's later time), writes the
    stage trace, publishes each combined record as keyed JSON with explicit
    nulls (record timestamp = latest of the three times), and returns the
    combined records.
    """
    out_dir = out_dir or fresh_dir(spark, "correlate-join")
    ev, decoded = _usable_and_quarantine(spark, data_dir, out_dir)
    ev = ev.withColumn("_us", F.unix_micros("ts"))

    def side(src: str, p: str) -> DataFrame:
        return ev.where(F.col("source") == src).select(
            F.col("key").alias(f"{p}_key"), F.col("partition").alias(f"{p}_partition"),
            F.col("offset").alias(f"{p}_offset"), F.col("_us").alias(f"{p}_us"),
            F.col("correlationId").alias(f"{p}_cid"), F.col("field").alias(f"{p}_field"),
        )

    # The pair stage feeds both the trace and the invoice join; checkpointing it
    # (to the shared checkpoint folder) computes it once and cuts its lineage.
    pairs = interval_join(side("created", "a"), side("shipped", "b"), [("a_key", "b_key")], "a_us", "b_us",
                          GAP_US, 2 * GAP_US)
    pairs = pairs.withColumn("pair_us", F.greatest("a_us", "b_us")).checkpoint()
    triples = interval_join(pairs, side("invoiced", "c"), [("a_key", "c_key")], "pair_us", "c_us", GAP_US, 2 * GAP_US)
    results = triples.select(
        F.col("a_key").alias("key"),
        F.col("a_partition").alias("created_partition"), F.col("a_offset").alias("created_offset"),
        F.col("b_partition").alias("shipped_partition"), F.col("b_offset").alias("shipped_offset"),
        F.col("c_partition").alias("invoice_partition"), F.col("c_offset").alias("invoice_offset"),
        F.col("a_cid").alias("correlationId"), F.col("a_field").alias("someField1"),
        F.col("b_field").alias("someField2"), F.col("c_field").alias("someField3"),
        as_timestamp(F.greatest("pair_us", "c_us")).alias("ts"),
    )
    results.write.mode("errorifexists").parquet(os.path.join(out_dir, "results"))
    results = spark.read.parquet(os.path.join(out_dir, "results"))
    ids = ["created_partition", "created_offset", "shipped_partition", "shipped_offset",
           "invoice_partition", "invoice_offset"]
    middle = pairs.select(
        F.col("a_key").alias("key"),
        F.col("a_partition").alias("created_partition"), F.col("a_offset").alias("created_offset"),
        F.col("b_partition").alias("shipped_partition"), F.col("b_offset").alias("shipped_offset"),
        F.col("a_cid").alias("correlationId"), F.col("a_field").alias("someField1"),
        F.col("b_field").alias("someField2"),
    )
    record = {"correlationId": "correlationId", "someField1": "someField1", "someField2": "someField2",
              "someField3": "someField3"}
    trace = trace_stages({"middle": middle, "final": results}, ["key", *ids], record)
    trace.write.mode("errorifexists").parquet(os.path.join(out_dir, "trace"))
    publish_results(results, os.path.join(out_dir, "published"), log.RESULT_TOPIC)
    decoded.unpersist()
    return results.select(*JOIN_RESULT_COLUMNS)


SESSION_COLUMNS = ["key", "session_start", "session_end", "correlationId", "someField1", "someField2", "someField3"]


def event_sessions(events: DataFrame) -> DataFrame:
    """One combined record per key and session of usable events; ties of time go by source, partition and offset."""
    ev = events.withColumn("_us", F.unix_micros("ts")).withColumn("_rank", _source_rank())
    order = [F.col("_us"), F.col("_rank"), F.col("partition"), F.col("offset")]
    fields = {src: field for src, field in log.ORDER_TOPICS.values()}
    return with_session_times(session_cogroup(ev, ["key"], "_us", GAP_US, fields, order)).select(*SESSION_COLUMNS)


def correlate_by_session(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole batch session correlation of the log: one combined record per key and 60-second session.

    Reads and decodes the three order topics strictly (quarantining bad
    records), drops records without key or payload, and builds sessions across
    sources. Events are ordered by time, then source (created, shipped,
    invoiced), partition and offset; each field holds its source's latest
    value, and correlationId that of the session's last event. Writes the
    session table and returns it.
    """
    out_dir = out_dir or fresh_dir(spark, "correlate-session")
    ev, decoded = _usable_and_quarantine(spark, data_dir, out_dir)
    path = os.path.join(out_dir, "sessions")
    event_sessions(ev).write.mode("errorifexists").parquet(path)
    decoded.unpersist()
    return spark.read.parquet(path)
