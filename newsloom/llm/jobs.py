"""Ready-to-run jobs on documents, pages and conversations.

Each function takes a session and the folder that holds the tables
(``documents.parquet``, ``labels.parquet``, ...) and returns one DataFrame
over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm import (contamination, divergence, language_model, main_text, manifest, mixing, private_data, repetition,
                          shards)
from newsloom.llm import quality as good_texts
from newsloom.llm import similar_texts as similarity
from newsloom.llm import toxicity as toxic_texts


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures of every document and whether it is kept."""
    return repetition.repetition_rules(table(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage."""
    return contamination.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of similar texts it belongs to."""
    return similarity.similar_texts(table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from ``labels.toxic``."""
    return toxic_texts.toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from ``labels.quality``."""
    return good_texts.quality_of_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document after a reproducible shuffle."""
    return shards.document_shards(table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources."""
    return mixing.document_mix(table(spark, data_dir, "documents"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return private_data.private_spans(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.page_texts(table(spark, data_dir, "pages"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest and proof in the Merkle manifest of all documents."""
    return manifest.document_manifest(table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word use of each source differs from that of others in its language."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document's text under a language model of the corpus."""
    return language_model.text_likelihood(table(spark, data_dir, "documents"))
