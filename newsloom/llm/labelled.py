"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's label is kept from training: a quarter of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(label, text)`` of at most ``rows`` labelled documents in one partition.

    The choice and the order follow a hash of the id, so reruns agree. Ids with
    a null label or contradicting labels are left out, and so are held-out
    ones. An id that several documents share gives the least of their texts.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
             .where("label = other").select("doc_id", "label")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").where("text is not null")
    return (texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").select("label", "text"))
