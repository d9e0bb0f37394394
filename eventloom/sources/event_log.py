"""Keyed JSON event logs: reading, strict decoding and quarantine.

A log record is ``topic, partition, offset, timestamp, key, value`` with binary
key and value, as a Kafka topic delivers it. The reader takes a Kafka cluster
(``fmt="kafka"``; needs the Spark Kafka connector) or a folder of Parquet files
in the same shape (an exported log), as a batch or as a stream. Exports may
hold a record twice; rows equal in ``(topic, partition, offset)`` are copies
of one record and are read once.

Order topics and their payload schemas::

    order-created   correlationId, someField1, timestamp
    order-shipped   correlationId, someField2, timestamp
    order-invoiced  correlationId, someField3, timestamp
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.json import JsonField, decode_json

LOG_SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
POSITION = ["topic", "partition", "offset"]
LOG_SCHEMA_COLUMNS = [*POSITION, "timestamp", "key", "value"]

# Order topics: topic name -> (source tag, payload field of that source).
ORDER_TOPICS = {
    "order-created": ("created", "someField1"),
    "order-shipped": ("shipped", "someField2"),
    "order-invoiced": ("invoiced", "someField3"),
}
RESULT_TOPIC = "order-results"


def event_schema(own_field: str, out: str = "field") -> list[JsonField]:
    """Payload schema of an order event: its id, its own text field and the payload time."""
    return [
        JsonField("correlationId", "correlationId", "id"),
        JsonField(own_field, out, "text"),
        JsonField("timestamp", "payload_timestamp", "epoch"),
    ]


ORDER_SCHEMAS = {topic: event_schema(field) for topic, (_, field) in ORDER_TOPICS.items()}

# Payload schema of a combined order record on the result topic.
RESULT_SCHEMA = [
    JsonField("correlationId", "correlationId", "id"),
    JsonField("someField1", "someField1", "text"),
    JsonField("someField2", "someField2", "text"),
    JsonField("someField3", "someField3", "text"),
]


def read_event_log(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = tuple(ORDER_TOPICS),
    streaming: bool = False,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Read the given topics of a log as keyed, timestamped records, each record once.

    ``fmt="kafka"`` subscribes to the topics on the brokers named in
    ``options["kafka.bootstrap.servers"]`` from the earliest offset (a broker
    never delivers a position twice, so no de-duplication is done). Otherwise
    ``source`` is a Parquet file or folder in the log shape. A stream over such
    a folder takes files oldest first; with ``dedupe`` its state remembers every
    position it has seen.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        df = (
            reader.format("kafka")
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .options(**options)
            .load()
            .select(*POSITION, "timestamp", "key", "value")
        )
        return df
    reader = (spark.readStream if streaming else spark.read).schema(LOG_SCHEMA).options(**options)
    df = reader.parquet(source).where(F.col("topic").isin(*topics))
    if dedupe:
        df = df.dropDuplicates(POSITION)
    return df


def decode_log(log: DataFrame, schemas: Mapping[str, Sequence[JsonField]] = ORDER_SCHEMAS) -> DataFrame:
    """All log records with their strict decoding: typed fields, ``payload_null`` and ``reason``.

    ``reason`` is null for records that decode; ``key`` becomes its UTF-8 text
    and ``ts`` is the record timestamp.
    """
    df = log.select(
        *POSITION,
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        "value",
    )
    return decode_json(df, "value", schemas, selector="topic")


DECODED_COLUMNS = ["topic", "partition", "offset", "ts", "key", "correlationId", "field", "payload_timestamp",
                   "payload_null"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "key", "value", "reason"]


def ingest_events(decoded: DataFrame, on_error: str = "fail") -> DataFrame:
    """Records that decode without error (null payloads included) in the decoded-table shape.

    ``on_error="fail"`` makes the job fail on the first undecodable record, with
    its position and reason in the error; ``"quarantine"`` leaves such records
    out (see ``quarantined``).
    """
    if on_error == "fail":
        # A condition on rows, so that no choice of columns can leave the check out.
        error = F.format_string("undecodable record %s/%d/%d: %s", "topic", "partition", "offset", "reason")
        sound = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(error).cast("boolean"))
        return decoded.where(sound).select(*DECODED_COLUMNS)
    if on_error != "quarantine":
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    return decoded.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def quarantined(decoded: DataFrame) -> DataFrame:
    """Records whose value fails strict decoding: position, key text, raw value text and reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "key", F.col("value").cast("string").alias("value"), "reason"
    )


def drop_unusable(decoded: DataFrame) -> DataFrame:
    """Keep records that can be correlated: decoded, with a key and a non-null payload.

    Joins could not match a record without key or payload, and sessions must
    not form for a null key (Spark would group all null keys together).
    """
    return decoded.where(F.col("reason").isNull() & ~F.col("payload_null") & F.col("key").isNotNull())


def usable(decoded: DataFrame, topics: Mapping[str, tuple[str, str]] = ORDER_TOPICS) -> DataFrame:
    """Correlatable events: decoded records with a key and a non-null payload, tagged by source.

    Keys are kept as they are (empty keys and white space included) and compare
    byte for byte.
    """
    tag = None
    for topic, (src, _) in topics.items():
        cond = F.col("topic") == F.lit(topic)
        tag = F.when(cond, F.lit(src)) if tag is None else tag.when(cond, F.lit(src))
    return drop_unusable(decoded).select(
        tag.alias("source"), "topic", "partition", "offset", "ts", "key", "correlationId", "field"
    )
