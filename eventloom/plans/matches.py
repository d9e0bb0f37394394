"""Interval-join jobs: pairs and full matches of order events, user activity chains, ship dates.

Order events are matched by exact key within 60 s either way; copies of one
``seq`` count once and null keys are dropped. A pair's time is the later of its
two times and the invoice band is centred on it, so an invoice may follow the
order by up to 120 s. All combinations count (bag semantics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.records import json_record
from eventloom.functions.time import MICROS_PER_DAY, as_timestamp, utc_micros
from eventloom.operators.joins import chained_interval_join, interval_join
from eventloom.session import fresh_dir, stored
from eventloom.sources.event_tables import activity_events, order_source, read_table

WITHIN_US = 60_000_000  # 60-second band, both ends inclusive
DAY_US = MICROS_PER_DAY  # 24-hour band of user activity chains
SHIP_WINDOW_US = 60 * MICROS_PER_DAY  # 60-day band of ship dates around the order date
BUCKET_US = 2 * WITHIN_US  # time buckets of the join key: twice the band (see operators.joins)
DAY_BUCKET_US = 2 * DAY_US



def _side(spark: SparkSession, data_dir: str, source: str, p: str) -> DataFrame:
    """One order source with columns prefixed ``p`` (``p_key``, ``p_seq``, ``p_us``, ``p_cid``, ``p_field``)."""
    ev = order_source(spark, data_dir, source)
    return ev.select(
        F.col("key").alias(f"{p}_key"),
        F.col("seq").alias(f"{p}_seq"),
        F.col("ts_us").alias(f"{p}_us"),
        F.col("correlationId").alias(f"{p}_cid"),
        F.col("field").alias(f"{p}_field"),
    )


def _order_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _side(spark, data_dir, "created", "a")
    b = _side(spark, data_dir, "shipped", "b")
    return interval_join(a, b, [("a_key", "b_key")], "a_us", "b_us", WITHIN_US, BUCKET_US, "a_seq", "b_seq")


def order_shipment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order-created event paired with every shipment of its key within 60 s either way."""
    p = _order_pairs(spark, data_dir)
    return p.select(
        F.col("a_key").alias("key"),
        F.col("a_seq").alias("created_seq"),
        F.col("b_seq").alias("shipped_seq"),
        F.col("a_cid").alias("correlationId"),
        F.col("a_field").alias("someField1"),
        F.col("b_field").alias("someField2"),
        as_timestamp(F.greatest("a_us", "b_us")).alias("ts"),
    )


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-created events without a shipment of their key within 60 s either way, for follow-up of stuck orders."""
    a, b = _side(spark, data_dir, "created", "a"), _side(spark, data_dir, "shipped", "b")
    alone = interval_join(a, b, [("a_key", "b_key")], "a_us", "b_us", WITHIN_US, BUCKET_US, "a_seq", how="left_anti")
    return alone.select(
        F.col("a_key").alias("key"),
        F.col("a_seq").alias("created_seq"),
        as_timestamp("a_us").alias("ts"),
        F.col("a_cid").alias("correlationId"),
        F.col("a_field").alias("someField1"),
    )


def shipment_invoice_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment paired with every invoice of its key within 60 s either way."""
    b = _side(spark, data_dir, "shipped", "b")
    c = _side(spark, data_dir, "invoiced", "c")
    p = interval_join(b, c, [("b_key", "c_key")], "b_us", "c_us", WITHIN_US, BUCKET_US, "b_seq", "c_seq")
    return p.select(
        F.col("b_key").alias("key"),
        F.col("b_seq").alias("shipped_seq"),
        F.col("c_seq").alias("invoice_seq"),
        F.col("b_cid").alias("correlationId"),
        F.col("b_field").alias("someField2"),
        F.col("c_field").alias("someField3"),
        as_timestamp(F.greatest("b_us", "c_us")).alias("ts"),
    )


def _order_chain(spark: SparkSession, data_dir: str, store_pairs: bool = False) -> tuple[DataFrame, DataFrame]:
    a = _side(spark, data_dir, "created", "a")
    b = _side(spark, data_dir, "shipped", "b")
    c = _side(spark, data_dir, "invoiced", "c")
    return chained_interval_join(
        a, b, c, [("a_key", "b_key", "c_key")], ("a_us", "b_us", "c_us"), WITHIN_US, BUCKET_US,
        ("a_seq", "b_seq", "c_seq"), store_pairs,
    )


def _matches(triples: DataFrame) -> DataFrame:
    return triples.select(
        F.col("a_key").alias("key"),
        F.col("a_seq").alias("created_seq"),
        F.col("b_seq").alias("shipped_seq"),
        F.col("c_seq").alias("invoice_seq"),
        F.col("a_cid").alias("correlationId"),
        F.col("a_field").alias("someField1"),
        F.col("b_field").alias("someField2"),
        F.col("c_field").alias("someField3"),
        as_timestamp(F.greatest("pair_us", "c_us")).alias("ts"),
    )


def full_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order, shipment and invoice combined by two chained 60-second interval joins on key."""
    return _matches(_order_chain(spark, data_dir)[1])


def full_order_matches_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full matches with ``created_us``, the time of their created event."""
    triples = _order_chain(spark, data_dir)[1]
    return triples.select(
        F.col("a_key").alias("key"), F.col("a_us").alias("created_us"), F.col("a_field").alias("someField1"),
        F.col("b_field").alias("someField2"), F.col("c_field").alias("someField3"),
    )


def join_stage_trace(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the audit table of the chained join: every intermediate pair (``middle``) and final record (``final``).

    ``record`` is the combined record as JSON with explicit nulls; someField3 is
    null in middle rows.
    """
    pairs, triples = _order_chain(spark, data_dir, store_pairs=True)
    middle = pairs.select(
        F.lit("middle").alias("stage"),
        F.col("a_key").alias("key"),
        F.col("a_seq").alias("created_seq"),
        F.col("b_seq").alias("shipped_seq"),
        F.lit(None).cast("bigint").alias("invoice_seq"),
        json_record({"correlationId": "a_cid", "someField1": "a_field", "someField2": "b_field", "someField3": None})
        .alias("record"),
    )
    final = _matches(triples).select(
        F.lit("final").alias("stage"),
        "key", "created_seq", "shipped_seq", "invoice_seq",
        json_record({k: k for k in ("correlationId", "someField1", "someField2", "someField3")}).alias("record"),
    )
    return stored(middle.unionByName(final), out_dir or fresh_dir(spark, "join-trace"))


def _activity_side(spark: SparkSession, data_dir: str, event_type: str, p: str) -> DataFrame:
    ev = activity_events(spark, data_dir, [event_type])
    return ev.select(
        F.col("user_id").alias(f"{p}_user"), F.col("event_id").alias(f"{p}_id"), F.col("ts_us").alias(f"{p}_us")
    )


def user_view_click_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's view paired with every click of the same user within 24 hours either way."""
    a = _activity_side(spark, data_dir, "view", "a")
    b = _activity_side(spark, data_dir, "click", "b")
    p = interval_join(a, b, [("a_user", "b_user")], "a_us", "b_us", DAY_US, DAY_BUCKET_US)
    return p.select(
        F.col("a_user").alias("user_id"),
        F.col("a_id").alias("view_id"),
        F.col("b_id").alias("click_id"),
        F.greatest("a_us", "b_us").alias("ts_us"),
    )


def user_view_click_purchase_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """View, click and purchase of one user chained by two 24-hour joins, the second centred on the pair."""
    a = _activity_side(spark, data_dir, "view", "a")
    b = _activity_side(spark, data_dir, "click", "b")
    c = _activity_side(spark, data_dir, "purchase", "c")
    _, t = chained_interval_join(a, b, c, [("a_user", "b_user", "c_user")], ("a_us", "b_us", "c_us"), DAY_US, DAY_BUCKET_US)
    return t.select(
        F.col("a_user").alias("user_id"),
        F.col("a_id").alias("created_id"),
        F.col("b_id").alias("shipped_id"),
        F.col("c_id").alias("invoice_id"),
        F.greatest("pair_us", "c_us").alias("ts_us"),
    )


def order_ship_date_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to their line items whose ship date lies within 60 days of the order date.

    ``o_orderkey`` is unique in orders, so the plain equi-join on it is balanced;
    no time buckets are needed.
    """
    o = read_table(spark, data_dir, "orders")
    o = o.select("o_orderkey", "o_orderdate", utc_micros(o, "o_orderdate").alias("o_us")).where(
        F.col("o_orderkey").isNotNull() & F.col("o_us").isNotNull()
    )
    li = read_table(spark, data_dir, "lineitem")
    li = li.select("l_orderkey", "l_linenumber", "l_shipdate", utc_micros(li, "l_shipdate").alias("l_us")).where(
        F.col("l_orderkey").isNotNull() & F.col("l_us").isNotNull()
    )
    p = interval_join(o, li, [("o_orderkey", "l_orderkey")], "o_us", "l_us", SHIP_WINDOW_US)
    return p.select("o_orderkey", "l_linenumber", "o_orderdate", "l_shipdate")
