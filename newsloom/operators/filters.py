"""Row filters of the corpus, the anchors and the scored pairs.

Article filters take the working article view (see ``sources.readers``);
pair filters take ``(anchor_id, candidate_id, score, ...)`` rows. Each is a
plain ``where`` so Catalyst can push it into the scan or below a join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.articles import in_blocked_category, tag_list


def within_lookback(articles: DataFrame, as_of_ms: int, lookback_ms: int) -> DataFrame:
    """Articles created strictly after ``as_of_ms - lookback_ms``.

    Future creation times pass; rows without a time are dropped.
    """
    return articles.where(F.col("created_ms") > F.lit(as_of_ms - lookback_ms))


def eligible_articles(articles: DataFrame, kind: str = "NEWS") -> DataFrame:
    """Articles of exactly this type (case and spaces matter) with a tags field."""
    return articles.where((F.col("kind") == F.lit(kind)) & F.col("tags_json").isNotNull())


def select_anchors(corpus: DataFrame, as_of_ms: int, fresh_ms: int) -> DataFrame:
    """Corpus rows at most ``fresh_ms`` old that have no list yet.

    The age test is written as a lower bound on ``created_ms`` so it reaches
    the scan; the edge is included and future rows pass. An empty stored list
    means the article is done.
    """
    return corpus.where(F.col("recommendations").isNull()
                        & (F.col("created_ms") >= F.lit(as_of_ms - fresh_ms)))


def parse_tags(articles: DataFrame) -> DataFrame:
    """Adds ``tags``: the distinct tag keys, or null when the field is malformed."""
    return articles.withColumn("tags", tag_list(F.col("tags_json")))


def flag_blocked(articles: DataFrame, blocked: Iterable[int]) -> DataFrame:
    """Adds ``blocked``: whether the article sits in a blocked category."""
    return articles.withColumn("blocked", in_blocked_category(F.col("category_ids"), blocked))


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs that join two different articles."""
    return pairs.where(F.col("anchor_id") != F.col("candidate_id"))


def drop_reserved_ids(pairs: DataFrame, prefix: str = "SP-") -> DataFrame:
    """Pairs in which neither id starts with the reserved prefix."""
    return pairs.where(~F.col("anchor_id").startswith(prefix)
                       & ~F.col("candidate_id").startswith(prefix))


def score_band(pairs: DataFrame, lo: float = 2.9, hi: float = 60.1) -> DataFrame:
    """Pairs similar enough to recommend yet not near-duplicates; both ends inclusive."""
    return pairs.where(F.col("score").between(F.lit(lo), F.lit(hi)))


def drop_blocked_categories(pairs: DataFrame) -> DataFrame:
    """Pairs in which neither side is in a blocked category.

    Expects the ``anchor_blocked`` and ``candidate_blocked`` flags that the
    tag join carries from :func:`flag_blocked`.
    """
    return pairs.where(~F.col("anchor_blocked") & ~F.col("candidate_blocked"))


def prune_pairs(pairs: DataFrame, min_score: float = 2.9, prefix: str = "SP-") -> DataFrame:
    """No self pairs, no reserved ids, nothing below ``min_score`` (inclusive).

    Scores above the recommendation band stay: demotion needs them.
    """
    return drop_reserved_ids(drop_self_pairs(pairs), prefix).where(
        F.col("score") >= F.lit(min_score))
