"""The recommendation and demotion run over the article store.

``RunInputs`` derives the corpus and the anchors from the raw store once;
every later stage (scored pairs, recommendations, duplicates) is a lazy
DataFrame on top of it, so one Catalyst plan runs from the scan to the result.

Scale notes:

* The corpus and anchor filters sit on raw columns before any shuffle, so
  the time bounds reach the Parquet scan (row-group skipping). Anchors use
  the tighter 35-minute bound and are scanned separately.
* Only ids, tags and two flags travel through the tag join, which scores a
  pair where it is found. Lists and demotions ask it for the pairs that they
  need, so the others, which grow with the square of the store, are never made.
* Content is reduced to a length and looked up only for near-duplicate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.config import DEFAULTS, RecommendParams
from newsloom.functions.articles import utf16_length
from newsloom.functions.overlaps import Wanted
from newsloom.operators import duplicates, filters, ranking, similarity, store
from newsloom.sources.readers import to_article_view


@dataclass
class RunInputs:
    """Corpus and anchors of one run, one row per id each."""

    corpus: DataFrame       # id, created_ms, kind, category_ids, tags, blocked
    anchors: DataFrame      # same columns, fresh and without a list
    view: DataFrame         # the whole store as working rows (not deduplicated)
    as_of_ms: int
    params: RecommendParams


_CORE = ["id", "created_ms", "kind", "category_ids", "tags", "blocked", "length"]


def prepare(raw_store: DataFrame, as_of_ms: int, params: RecommendParams = DEFAULTS) -> RunInputs:
    """Corpus: exact type, a tags field, created within the lookback.
    Anchors: the corpus rows at most ``fresh_ms`` old that have no list.

    Copies of an id are identical, so filtering before deduplicating is
    exact and keeps the deduplicating shuffle small.
    """
    view = to_article_view(raw_store)
    rows = filters.eligible_articles(filters.within_lookback(view, as_of_ms, params.lookback_ms),
                                     params.kind)
    anchor_rows = filters.select_anchors(rows, as_of_ms, params.fresh_ms)

    def finish(df: DataFrame) -> DataFrame:
        parsed = filters.flag_blocked(filters.parse_tags(df), params.blocked_categories)
        # The content length is only read by plans that use it: Catalyst
        # prunes the unused column, and the article bodies, from the scan.
        parsed = parsed.withColumn("length", utf16_length(F.col("content")))
        return parsed.select(*_CORE).dropDuplicates(["id"])

    return RunInputs(finish(rows), finish(anchor_rows), view, as_of_ms, params)


def scored_pairs(inputs: RunInputs, with_lengths: bool = False, wanted: Wanted | None = None) -> DataFrame:
    """``(anchor_id, candidate_id, score, anchor_blocked, candidate_blocked)``
    for every anchor-corpus pair sharing a tag (self and reserved ids included).

    With ``with_lengths`` the content lengths of both sides ride along as
    ``anchor_len`` and ``candidate_len``, so demotion needs no further join;
    without it the article bodies are not read at all. ``wanted`` leaves out
    the pairs that the caller has no use for.
    """
    carry_a, carry_c = [("blocked", "anchor_blocked")], [("blocked", "candidate_blocked")]
    if with_lengths:
        carry_a.append(("length", "anchor_len"))
        carry_c.append(("length", "candidate_len"))
    return similarity.tag_similarity_join(inputs.anchors, inputs.corpus, inputs.params,
                                          carry_anchor=carry_a, carry_candidate=carry_c, wanted=wanted)


def wanted_pairs(inputs: RunInputs, lists: bool = True, duplicates: bool = False) -> DataFrame:
    """The pruned pairs that recommendation lists or demotions can come from.

    Each anchor's best pairs are chosen among those that may be recommended,
    so articles with reserved ids are left out before they are scored.
    """
    p = inputs.params
    named = [side.where(~F.col("id").startswith(p.reserved_prefix)) for side in (inputs.corpus, inputs.anchors)]
    band = {"best": p.top_k, "lo": p.band_lo, "hi": p.band_hi} if lists else {}
    pairs = scored_pairs(replace(inputs, corpus=named[0], anchors=named[1]), with_lengths=duplicates,
                         wanted=Wanted(**band, above=p.duplicate_above if duplicates else None))
    return pruned_pairs(inputs, pairs)


def pruned_pairs(inputs: RunInputs, pairs: DataFrame | None = None,
                 with_lengths: bool = False) -> DataFrame:
    """Scored pairs without self pairs and reserved ids (both branches use these)."""
    pairs = scored_pairs(inputs, with_lengths) if pairs is None else pairs
    return filters.drop_reserved_ids(filters.drop_self_pairs(pairs), inputs.params.reserved_prefix)


def recommendable_pairs(inputs: RunInputs, pruned: DataFrame | None = None) -> DataFrame:
    """Pruned pairs inside the score band and outside blocked categories."""
    pruned = pruned_pairs(inputs) if pruned is None else pruned
    p = inputs.params
    return filters.drop_blocked_categories(filters.score_band(pruned, p.band_lo, p.band_hi))


def top_pairs(inputs: RunInputs, pruned: DataFrame | None = None) -> DataFrame:
    """``(anchor_id, rank, candidate_id, score)``: each anchor's k best pairs."""
    band = recommendable_pairs(inputs, wanted_pairs(inputs) if pruned is None else pruned)
    top = ranking.top_candidates(band.select("anchor_id", "candidate_id", "score"),
                                 inputs.params.top_k)
    return top.select("anchor_id", "rank", "candidate_id", "score")


def diversified(inputs: RunInputs, pruned: DataFrame | None = None) -> DataFrame:
    """``(anchor_id, rank, orig_rank, candidate_id, score)`` after the diversity walk."""
    return ranking.diversify(top_pairs(inputs, pruned), inputs.corpus.select("id", "tags"),
                             inputs.params.max_similarity)


def recommend(inputs: RunInputs, pruned: DataFrame | None = None) -> DataFrame:
    """``(anchor_id, rank, candidate_id, score)``: up to k varied recommendations
    per fresh article, best first, ranks renumbered from 1."""
    return diversified(inputs, pruned).select("anchor_id", "rank", "candidate_id", "score")


def recommendation_lists(inputs: RunInputs, kept: DataFrame | None = None) -> DataFrame:
    """``(anchor_id, items)`` in the store's item layout, non-empty lists only."""
    kept = recommend(inputs) if kept is None else kept
    return store.collect_recommendations(kept, inputs.corpus.select("id", "category_ids", "kind"))


def with_content_lengths(pruned: DataFrame) -> DataFrame:
    """``(anchor_id, candidate_id, score, anchor_len, candidate_len)`` of pairs scored with lengths."""
    return pruned.select("anchor_id", "candidate_id", "score", "anchor_len", "candidate_len")


def duplicate_pairs(inputs: RunInputs, pruned: DataFrame | None = None) -> DataFrame:
    """Near-duplicate pairs with both content lengths and the losing side."""
    pruned = wanted_pairs(inputs, lists=False, duplicates=True) if pruned is None else pruned
    above = pruned.where(F.col("score") > F.lit(inputs.params.duplicate_above))
    return duplicates.duplicate_pairs(with_content_lengths(above),
                                      inputs.params.duplicate_above)


def duplicate_losers(inputs: RunInputs, pruned: DataFrame | None = None) -> DataFrame:
    """``(loser_id)``: the articles whose publish time is back-dated."""
    return duplicates.duplicate_losers(duplicate_pairs(inputs, pruned))


def pair_branch_counts(inputs: RunInputs, pruned: DataFrame | None = None) -> DataFrame:
    """Per anchor, how many pruned pairs fall in each branch of the rules."""
    pruned = pruned_pairs(inputs) if pruned is None else pruned
    p = inputs.params
    s = F.col("score")
    in_band = s.between(F.lit(p.band_lo), F.lit(p.band_hi))
    blocked = F.col("anchor_blocked") | F.col("candidate_blocked")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = pruned.groupBy("anchor_id").agg(
        n(s < F.lit(p.band_lo)).alias("n_low"),
        n(in_band).alias("n_band"),
        n((s > F.lit(p.band_hi)) & (s <= F.lit(p.duplicate_above))).alias("n_mid"),
        n(s > F.lit(p.duplicate_above)).alias("n_dup"),
        n(in_band & blocked).alias("n_blocked"))
    anchors = inputs.anchors.select(F.col("id").alias("anchor_id"))
    zero = F.lit(0).cast("bigint")
    return anchors.join(counts, "anchor_id", "left").select(
        "anchor_id", *[F.coalesce(c, zero).alias(c) for c in
                       ["n_low", "n_band", "n_mid", "n_dup", "n_blocked"]])


def run_report(inputs: RunInputs, pairs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(metric, value)``: the counts of one run.

    ``pairs`` are all its scored pairs, which one pass counts by rule. Items
    and losers come from ``wanted``, see :func:`wanted_pairs`, best read from a
    written table.
    """
    p = inputs.params
    pruned = (F.col("anchor_id") != F.col("candidate_id")) & ~F.col("anchor_id").startswith(p.reserved_prefix) \
        & ~F.col("candidate_id").startswith(p.reserved_prefix)
    band = pruned & F.col("score").between(F.lit(p.band_lo), F.lit(p.band_hi))
    counts = [
        (inputs.corpus, {"corpus": F.count(F.lit(1))}),
        (inputs.anchors, {"anchors": F.count(F.lit(1))}),
        (pairs, {"pairs": F.count(F.lit(1)), "pruned": F.count_if(pruned), "band": F.count_if(band),
                 "blocked": F.count_if(band & (F.col("anchor_blocked") | F.col("candidate_blocked")))}),
        (recommend(inputs, wanted), {"items": F.count(F.lit(1)), "lists": F.count_if(F.col("rank") == 1)}),
        (duplicate_losers(inputs, wanted), {"losers": F.count(F.lit(1))}),
    ]
    rows = [frame.agg(*[value.alias(name) for name, value in metrics.items()])
            .unpivot([], list(metrics), "metric", "value") for frame, metrics in counts]
    return reduce(DataFrame.unionByName, rows)


def tag_popularity(inputs: RunInputs) -> DataFrame:
    """``(tag, articles, anchors)``: how many corpus articles, and how many of
    this run's anchors, carry each tag.

    The most popular tags decide the size of the tag join (each pairs its
    anchors with all its corpus articles), so this is the report to watch
    before a run. Counting is combined on the map side, so a tag found in a
    third of all articles costs one partial count per task.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return (df.select(F.explode("tags").alias("tag")).groupBy("tag")
                .agg(F.count(F.lit(1)).alias(name)))
    corpus = counted(inputs.corpus, "articles")
    anchors = counted(inputs.anchors, "anchors")
    return corpus.join(anchors, "tag", "left").select(
        "tag", "articles", F.coalesce("anchors", F.lit(0)).cast("bigint").alias("anchors"))
