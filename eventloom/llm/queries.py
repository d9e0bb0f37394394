"""The operators applied to whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import decontamination, language, near_duplicates, pieces, pseudonyms, quality, repeated_text, set_join, url_rules, vector_search, warc
from eventloom.session import fresh_dir, materialize

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, repeated payloads once, and list the records read back.

    Length and digest are those of the payloads read. Revisits have none and take them from their response.
    """
    folder = fresh_dir(spark, "archives")
    warc.write_archives(warc.archive_records(_table(spark, data_dir, "pages"), "page_id", "url", "html"), folder)
    responses = warc.read_archives(spark, folder, payloads=True).where("record_type = 'response'")
    read = materialize(responses.select("record_id", F.octet_length("payload").cast("long").alias("payload_bytes"), warc.payload_digest("payload")))
    revisits = warc.read_archives(spark, folder).where("record_type = 'revisit'").select("record_id", "refers_to")
    stored = read.withColumnRenamed("record_id", "refers_to").dropDuplicates(["refers_to"])
    found = read.withColumn("record_type", F.lit("response")).unionByName(
        revisits.join(stored, "refers_to", "left").withColumn("record_type", F.lit("revisit")), allowMissingColumns=True
    )
    return found.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the host and path rules on every page's URL."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.store_rules(spark, URL_RULES)).drop("url")


def _fold(key: str, folds: int) -> F.Column:
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold("doc_id", 5) == 0)
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    scored = docs.select("doc_id", "held_out", quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the known languages of three quarters of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold("doc_id", 4) == 2)
    model = language.fit_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree in 85 of 100, each named by its smallest id."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), size=3, percent=85)
    return found.withColumnRenamed("id", "doc_id")


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word n-grams agree in 85 of 100, each named by its smallest id."""
    return set_join.similar_sets(_table(spark, data_dir, "documents"), words=4, percent=85).withColumnRenamed("id", "doc_id")


def benchmark_items_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, at least to four fifths of its 5-word shingles."""
    found = decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.withColumnsRenamed({"doc": "doc_id", "item": "item_id"})


def pseudonym_key(spark: SparkSession) -> str:
    """The session's ``spark.eventloom.pseudonym.key``. Without one, pseudonyms are repeatable but not secret."""
    return spark.conf.get("spark.eventloom.pseudonym.key", "unset")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents"), pseudonym_key(spark))


def piece_model(spark: SparkSession) -> pieces.Pieces:
    """The vocabulary in the file named by ``spark.eventloom.pieces``, by default one of TOKENIZER_DIR."""
    path = spark.conf.get("spark.eventloom.pieces", None) or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.load_pieces(path)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best segmentations of every document, and whether the best one decodes to the same text."""
    model = piece_model(spark)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, model, n=2, check=True).drop("text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is covered by 400-byte strings that also occur elsewhere, and what is left."""
    found = repeated_text.remove_repeated_text(_table(spark, data_dir, "documents"), length=400)
    return found.withColumnRenamed("id", "doc_id")


def best_vector_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner products for every twentieth embedding."""
    return vector_search.top_inner_products(_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
