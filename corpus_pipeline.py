"""Turns raw documents into token ids: language, near copies, benchmark passages, secrets, tokens.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps.  What
a stage returns is written as Parquet and read again for the next one, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, decontamination, languages, near_copies, secrets
from shoplens.llm.queries import table, vocabulary_path
from shoplens.sources.locations import run_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognisable language: null texts, those without letters, and long ones unlike all labelled languages."""
    return languages.in_known_language(docs, languages.fit_languages(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, which share four fifths of their shingles."""
    return near_copies.keep_one_of_each(docs, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat ten words in a row of a benchmark item."""
    return decontamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document and replaces the secrets in its text."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, with the text they decode to."""
    definition = bpe.read_vocabulary(spark, vocabulary_path())
    both = bpe.encode_and_decode(F.col("text"), definition)
    encoded = docs.select("doc_id", "lang", "source", both.alias("t"))
    return encoded.select(
        "doc_id", "lang", "source", F.col("t.ids").alias("token_ids"), F.size("t.ids").cast("long").alias("n_tokens"), "t.decoded"
    )


STAGES = [
    ("languages", known_language),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``{sf_dir}/documents.parquet``."""
    docs, folder = table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
