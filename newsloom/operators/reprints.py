"""Sentences that an article repeats from the one that carried them first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trace_reprints(sightings: DataFrame) -> DataFrame:
    """``(news_id, source_id, sentences, share)``: what each article repeats from where.

    A sentence's source is the article that had it at the smallest time, the
    smallest id on a tie; a sentence never seen with a time has none. ``share``
    is of all distinct sentences of the article. Only sentences found in
    several articles meet their source in a join; the others drop out in the
    aggregate before it.
    """
    found = (sightings.where(F.col("sentence").isNotNull() & F.col("newsId").isNotNull())
             .groupBy("sentence", "newsId").agg(F.min("timeStamp").alias("first")))
    dated = F.when(F.col("first").isNotNull(), F.struct("first", "newsId"))
    sources = (found.groupBy("sentence").agg(F.min(dated).alias("source"), F.count(F.lit(1)).alias("articles"))
               .where((F.col("articles") > 1) & F.col("source").isNotNull())
               .select("sentence", F.col("source.newsId").alias("source_id")))
    repeated = (found.join(sources, "sentence").where(F.col("newsId") != F.col("source_id"))
                .groupBy("newsId", "source_id").agg(F.count(F.lit(1)).alias("sentences")))
    all_sentences = found.groupBy("newsId").agg(F.count(F.lit(1)).alias("total"))
    return repeated.join(all_sentences, "newsId").select(
        F.col("newsId").alias("news_id"), "source_id", "sentences",
        (F.col("sentences") / F.col("total")).alias("share"))
