"""Importing crawled pages as articles, one for each group of near-copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions import markup
from newsloom.functions.articles import utf16_length
from newsloom.operators import fingerprints, tagging
from newsloom.operators.sizes import broadcast_if_small
from newsloom.sources import schemas


def kept_pages(pages: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(page_id, url, html, copies)``: the page to import from each group.

    Pages without a word are left out. Pages whose visible text has close
    fingerprints, directly or through others, are copies; the one with the
    longest clean text stays, the smallest id on a tie. Only pages that have a
    copy take part in the joins.
    """
    visible = markup.strip_markup(F.col("html"))
    prints = fingerprints.text_fingerprints(pages.select(F.col("page_id").alias("id"), visible.alias("text")), "text")
    clusters = fingerprints.duplicate_clusters(prints, max_distance).withColumnRenamed("id", "page_id")
    clusters = clusters.checkpoint(eager=True)
    lengths = pages.select("page_id", utf16_length(markup.clean_page_text(F.col("html"))).alias("length"))
    keepers = (lengths.join(broadcast_if_small(clusters), "page_id").groupBy("cluster_id")
               .agg(F.min(F.struct(-F.col("length"), F.col("page_id").alias("page_id")))["page_id"].alias("keeper")))
    copies = clusters.join(keepers, "cluster_id").select(
        "page_id", "size", (F.col("page_id") == F.col("keeper")).alias("kept")).checkpoint(eager=True)
    return (pages.where(visible.rlike("\\p{L}")).join(broadcast_if_small(copies), "page_id", "left")
            .where(F.coalesce("kept", F.lit(True)))
            .select("page_id", "url", "html", F.coalesce("size", F.lit(1)).cast("bigint").alias("copies")))


def page_terms(kept: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(id, token, tf)`` of the pages' visible text without stop words."""
    docs = kept.select(F.col("page_id").alias("id"), markup.strip_markup(F.col("html")).alias("text"))
    return fingerprints.remove_stop_words(fingerprints.term_counts(docs, text_col="text"), stop_words)


def imported_pages(kept: DataFrame, extracted: DataFrame) -> DataFrame:
    """``(page_id, url, content, images, tags, copies, tags_json)`` of the kept pages.

    ``extracted`` holds their tags, see ``tagging.extract_tags``. ``images`` and
    ``tags`` are empty, never null; ``tags_json`` is null without tags.
    """
    tags = extracted.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "tag")))["tag"].alias("tags"))
    listed = tags.join(tagging.tags_json(extracted), "id").withColumnRenamed("id", "page_id")
    return kept.join(listed, "page_id", "left").select(
        "page_id", "url", markup.clean_page_text(F.col("html")).alias("content"),
        markup.image_source_list(F.col("html")).alias("images"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"), "copies", "tags_json")


def as_articles(imported: DataFrame, as_of_ms: int, kind: str = "NEWS") -> DataFrame:
    """The pages in the article store's layout, created and published at ``as_of_ms``."""
    when = F.lit(as_of_ms).cast("bigint")
    return imported.select(
        F.concat(F.lit("page-"), F.col("page_id")).alias("_id"), when.alias("gmtCreated"),
        F.lit(kind).alias("newsType"), F.struct(F.col("tags_json").alias("tags")).alias("debugInfo"),
        F.lit(None).cast("array<int>").alias("categoryIds"), "content", when.alias("pubtime"),
        F.lit(None).cast(f"array<{schemas.STORED_ITEM}>").alias("recList")).select(*schemas.RAW_ARTICLE_COLUMNS)
