"""From raw documents to padded training batches.

Documents in no known language go, then exact copies, then near copies (one
document of each group stays); credentials are blanked out of the texts, and
the rest is packed into batches. Each stage reads the Parquet table that the
stage before it wrote, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import byte_pairs, copies, language, near_copies, packing, secrets
from farebox.session import new_run_dir, table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language that the corpus has labels for."""
    return language.keep_known_languages(docs, language.train(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the last document of each group of equal texts."""
    return copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return near_copies.drop_near_copies(docs, shingle_words=3, max_bits=3)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents, with credentials blanked out."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places each document in a padded batch, by its number of tokens."""
    return packing.pack_tokens(docs, byte_pairs.read_ranks())


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the documents table and returns the last one's."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
