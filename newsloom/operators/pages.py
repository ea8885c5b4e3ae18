"""Markup cleaning as table jobs over ``(page_id, url, html)`` pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions import markup


def flag_markup(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", markup.has_markup(F.col("html")).alias("has_markup"))


def escape_markup(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", markup.escape_markup(F.col("html")).alias("escaped"))


def strip_markup(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", markup.strip_markup(F.col("html")).alias("text"))


def strip_tag(pages: DataFrame, tag: str = "p") -> DataFrame:
    return pages.select("page_id", markup.strip_tag(F.col("html"), tag).alias("text"))


def rewrite_tag(pages: DataFrame, tag: str = "img", attr: str = "src",
                start: str = "[img]", end: str = "[/img]") -> DataFrame:
    return pages.select("page_id",
                        markup.rewrite_tag(F.col("html"), tag, attr, start, end).alias("text"))


def blank_brackets(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", markup.blank_brackets(F.col("html")).alias("text"))


def normalize_titles(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", markup.normalize_titles(F.col("html")).alias("text"))


def strip_parentheticals(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", markup.strip_parentheticals(F.col("html")).alias("text"))


def clean_page_text(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", markup.clean_page_text(F.col("html")).alias("text"))


def image_sources(pages: DataFrame, tag: str = "img", attr: str = "src") -> DataFrame:
    """One row per image tag with a double-quoted source, ``pos`` from 0 per page."""
    return pages.where(F.col("html").isNotNull()).select(
        "page_id", F.posexplode(markup.image_source_list(F.col("html"), tag, attr))
        .alias("pos", "src")).select("page_id", F.col("pos").cast("int").alias("pos"), "src")
