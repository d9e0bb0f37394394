"""Matches that new events bring about, without forming those among old events again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.time import as_timestamp
from eventloom.operators.joins import interval_join
from eventloom.session import materialize

IDS = ("partition", "offset")


def _side(events: DataFrame, source: str, p: str) -> DataFrame:
    columns = [F.col(c).alias(f"{p}_{c}") for c in ("key", *IDS, "us", "correlationId", "field", "new")]
    return events.where(F.col("source") == source).select(*columns)


def new_matches(events: DataFrame, within_us: int) -> tuple[DataFrame, DataFrame]:
    """Pairs and full matches with at least one ``new`` event.

    ``events`` has ``source`` (created, shipped or invoiced), ``key``, ``partition``, ``offset``, ``us``,
    ``correlationId``, ``field`` and ``new``. A shipped event matches up to ``within_us`` from the created
    one, an invoiced event up to ``within_us`` from the later of both. Columns of the three events begin
    with ``a_``, ``b_`` and ``c_``; ``pair_us`` is the pair's later time.
    """
    a, b, c = (_side(events, source, p) for source, p in (("created", "a"), ("shipped", "b"), ("invoiced", "c")))
    # Only new events near the times of old ones can meet these; the others need not be sent to them.
    first, last = events.where("not new").agg(F.min("us"), F.max("us")).first()

    def meeting(side: DataFrame, p: str) -> DataFrame:
        near = F.lit(False) if last is None else F.col(f"{p}_us").between(first - 2 * within_us, last + 2 * within_us)
        return side.where(F.col(f"{p}_new") & near)

    def pairs_of(left: DataFrame, right: DataFrame) -> DataFrame:
        pairs = interval_join(left, right, [("a_key", "b_key")], "a_us", "b_us", within_us, 2 * within_us)
        return pairs.withColumn("pair_us", F.greatest("a_us", "b_us"))

    def completed(pairs: DataFrame, right: DataFrame) -> DataFrame:
        return interval_join(pairs, right, [("a_key", "c_key")], "pair_us", "c_us", within_us, 2 * within_us)

    pairs = materialize(pairs_of(a.where("a_new"), b).unionByName(pairs_of(a.where("not a_new"), meeting(b, "b"))))
    # A new invoice completes old pairs as well. It lies at most two bands from either event of its pair.
    invoices = meeting(c, "c")
    near = lambda side, p: interval_join(side.where(f"not {p}_new"), invoices, [(f"{p}_key", "c_key")], f"{p}_us", "c_us", 2 * within_us, 4 * within_us, how="left_semi")
    return pairs, completed(pairs, c).unionByName(completed(pairs_of(near(a, "a"), near(b, "b")), invoices))


def match_columns(triples: DataFrame) -> DataFrame:
    """The columns of a combined record, and which of its three events were new."""
    return triples.select(
        F.col("a_key").alias("key"),
        *(F.col(f"{p}_{i}").alias(f"{name}_{i}") for p, name in (("a", "created"), ("b", "shipped"), ("c", "invoice")) for i in ("partition", "offset")),
        F.col("a_correlationId").alias("correlationId"), F.col("a_field").alias("someField1"), F.col("b_field").alias("someField2"),
        F.col("c_field").alias("someField3"), as_timestamp(F.greatest("pair_us", "c_us")).alias("ts"), "a_new", "b_new", "c_new",
    )
