"""Approximate similar-article search over tags with a MinHash index.

Each article's distinct tags get ``bands * rows`` MinHash values; articles
that agree on all ``rows`` values of some band become candidates, and only
candidates are scored exactly. Two tag sets with Jaccard similarity s are
candidates with probability 1 - (1 - s^rows)^bands: at the defaults
(16 bands of 4) that is 99.8% at s = 0.75 and 12% at s = 0.3, so
near-duplicates are found without scoring every shared-tag pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.config import DEFAULTS, RecommendParams
from newsloom.functions.articles import set_score
from newsloom.operators import filters
from newsloom.sources.readers import to_article_view


def _seeded_hash(seed: int):
    # A one-argument lambda: Spark passes the element index to two-argument ones.
    return lambda tag: F.xxhash64(F.lit(seed), tag)


def minhash_signature(tags: F.Column, count: int) -> F.Column:
    """``count`` MinHash values of a tag array (seeded 64-bit hashes)."""
    return F.array(*[F.array_min(F.transform(tags, _seeded_hash(i))) for i in range(count)])


def approx_similar_articles(raw_store: DataFrame, as_of_ms: int,
                            params: RecommendParams = DEFAULTS, bands: int = 16,
                            rows: int = 4, min_score: float | None = None) -> DataFrame:
    """``(left_id, right_id, score)`` for corpus pairs found by the index whose
    exact tag score is above ``min_score`` (the near-duplicate bound by default)."""
    min_score = params.duplicate_above if min_score is None else min_score
    view = to_article_view(raw_store)
    rows_df = filters.eligible_articles(filters.within_lookback(view, as_of_ms, params.lookback_ms),
                                        params.kind)
    corpus = (filters.parse_tags(rows_df).where(F.size("tags") > 0)
              .select("id", "tags").dropDuplicates(["id"]))
    sig = corpus.select("id", minhash_signature(F.col("tags"), bands * rows).alias("sig"))
    keyed = sig.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))).alias("band", "key"))
    left = keyed.select(F.col("id").alias("left_id"), "band", "key")
    right = keyed.select(F.col("id").alias("right_id"), "band", "key")
    cand = (left.join(right, ["band", "key"]).where(F.col("left_id") < F.col("right_id"))
            .groupBy("left_id", "right_id").agg(F.min("band").alias("band")))
    tl = corpus.select(F.col("id").alias("left_id"), F.col("tags").alias("lt"))
    tr = corpus.select(F.col("id").alias("right_id"), F.col("tags").alias("rt"))
    scored = cand.join(tl, "left_id").join(tr, "right_id").select(
        "left_id", "right_id", set_score(F.col("lt"), F.col("rt")).alias("score"))
    return scored.where(F.col("score") > F.lit(min_score))
