"""Ordering, per-anchor top-k and the diversity walk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.articles import set_score
from newsloom.session import shared_dir

_CANDIDATE = "struct<rank:int,candidate_id:string,score:double,tags:array<string>>"


def ranked_pairs(pairs: DataFrame, categories: DataFrame) -> DataFrame:
    """All pairs numbered by score descending, then anchor id, then candidate id.

    ``categories`` is ``(id, category_ids)``, one row per id; the report
    carries the candidate's list. Numbering stays distributed: the pairs are
    range-sorted and checkpointed, each row gets its position inside its
    sorted partition, and a per-partition row count (one row per partition)
    gives every partition its starting offset.
    """
    shared_dir(pairs.sparkSession)
    cats = categories.select(F.col("id").alias("candidate_id"),
                             F.col("category_ids").alias("candidate_categories"))
    order = [F.desc("score"), F.asc("anchor_id"), F.asc("candidate_id")]
    ordered = (pairs.join(cats, "candidate_id", "left")
               .select("anchor_id", "candidate_id", "score", "candidate_categories")
               .orderBy(*order)
               .checkpoint(eager=True))
    # monotonically_increasing_id holds the partition index in its upper 31
    # bits and the row's index within the partition in the lower 33 bits.
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_mid", 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    numbered = tagged.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_start"), F.lit(0)) + (F.col("_mid") - F.shiftleft("_part", 33)) + 1)
        .cast("bigint").alias("position"),
        "anchor_id", "candidate_id", "score", "candidate_categories")
    return numbered


def top_candidates(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Each anchor's k best pairs by score, then candidate id; ``rank`` is 1..k.

    Spark plans the ``rank <= k`` filter as a window group limit, so each map
    task forwards at most k rows per anchor even for an anchor with very many
    candidates.
    """
    w = Window.partitionBy("anchor_id").orderBy(F.desc("score"), F.asc("candidate_id"))
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def diversify(top: DataFrame, candidate_tags: DataFrame, max_similarity: float = 49.0) -> DataFrame:
    """Walk each anchor's top list in rank order and skip near-repeats.

    A candidate is kept unless it scores above ``max_similarity`` against an
    item already kept; a skipped one suppresses nothing and is not replaced.
    The walk is a fold over at most k items per anchor, so it runs as one
    higher-order expression after a bounded ``collect_list``.

    ``top`` is ``(anchor_id, rank, candidate_id, score)``; ``candidate_tags``
    is ``(id, tags)``. Returns ``(anchor_id, rank, orig_rank, candidate_id,
    score)`` with ``rank`` renumbered from 1.
    """
    tags = candidate_tags.select(F.col("id").alias("candidate_id"), "tags")
    with_tags = top.join(tags, "candidate_id")
    lists = with_tags.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "candidate_id", "score", "tags")))
        .alias("candidates"))
    zero = F.array().cast(f"array<{_CANDIDATE}>")

    def step(kept, cand):
        too_close = F.exists(kept, lambda k: F.coalesce(
            set_score(k["tags"], cand["tags"]) > F.lit(max_similarity), F.lit(False)))
        return F.when(too_close, kept).otherwise(
            F.concat(kept, F.array(cand)).cast(f"array<{_CANDIDATE}>"))

    kept = lists.select("anchor_id", F.aggregate("candidates", zero, step).alias("kept"))
    return kept.select("anchor_id", F.posexplode("kept").alias("pos", "item")).select(
        "anchor_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.rank").alias("orig_rank"),
        F.col("item.candidate_id").alias("candidate_id"),
        F.col("item.score").alias("score"),
    )
