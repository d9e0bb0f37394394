"""From raw documents to token ids: the steps that prepare a training corpus, in order.

Each step takes what the step before it kept. ``run`` writes every step's result to the shared
working folder and reads it back, so a lost executor never costs more than the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import decontamination, near_duplicates, pieces, pseudonyms, quality
from eventloom.llm.queries import piece_model, pseudonym_key
from eventloom.session import fresh_dir

LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below ``LEAST_QUALITY``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    model = quality.fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(quality.quality_score(F.col("text"), model) >= LEAST_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs, size=5, percent=80).where(~F.col("kept"))
    return docs.join(copies.select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_items(docs, items).select(F.col("doc").alias("doc_id"))
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def impersonal_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; ``n_chars`` follows the text."""
    clean = pseudonyms.pseudonymise(docs, pseudonym_key(spark))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, by its best segmentation."""
    encoded = pieces.encode(docs.select("doc_id", "source", "text"), piece_model(spark), n=1)
    return encoded.select("doc_id", "source", F.col("segmentations")[0]["ids"].alias("ids"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", impersonal_documents),
    ("SentencePiece encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the table of documents in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for i, (_, step) in enumerate(STAGES):
        path = f"{folder}/{i}"
        step(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
