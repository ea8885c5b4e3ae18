"""Stories: recent articles joined by chains of nearly equal tag sets.

Distinct tag sets are linked, not articles, so a story told by a million
copies costs one set. Sets are compared by their rarest tags only: two sets
above the wanted overlap must share one of them (a prefix filter), so a tag
found on a tenth of all articles rarely serves as a join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.articles import set_score
from newsloom.operators.fingerprints import connected_components
from newsloom.plans.recommend import RunInputs
from newsloom.session import shared_dir


def rare_tags_first(sets: DataFrame) -> DataFrame:
    """``(set_id, tags)`` with each set's tags ordered from the rarest to the most common."""
    tags = sets.select("set_id", F.explode("tags").alias("tag"))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("sets"))
    return (tags.join(counts, "tag").groupBy("set_id")
            .agg(F.array_sort(F.collect_list(F.struct("sets", "tag"))).alias("ordered"))
            .select("set_id", F.col("ordered.tag").alias("tags")))


def similar_tag_sets(sets: DataFrame, above: float) -> DataFrame:
    """``(left_id, right_id, score)``: pairs of sets whose tag score is strictly above ``above``.

    ``sets`` holds one row per distinct, non-empty tag set. Exact.
    """
    least = above / 100
    size = F.size("tags")
    # Sets that overlap by more than ``least`` share at least ceil(least * n)
    # tags of either, so one of the first n - ceil(least * n) + 1 is shared.
    prefix = F.slice("tags", F.lit(1), (size - F.ceil(size * F.lit(least) - F.lit(1e-9)) + 1).cast("int"))
    heads = rare_tags_first(sets).withColumn("head", prefix)
    keyed = heads.select("set_id", "tags", "head", F.explode("head").alias("tag"))
    left, right = (keyed.select("tag", *[F.col(c).alias(f"{side}_{c}") for c in ("set_id", "tags", "head")])
                   for side in ("l", "r"))
    small, large = F.least(F.size("l_tags"), F.size("r_tags")), F.greatest(F.size("l_tags"), F.size("r_tags"))
    met = (left.join(right, "tag").where(F.col("l_set_id") < F.col("r_set_id"))
           .where(small >= large * F.lit(least) - F.lit(1e-9))
           # Each pair once: at the first tag that both heads hold.
           .where(F.element_at(F.array_intersect("l_head", "r_head"), 1) == F.col("tag")))
    return met.select(F.col("l_set_id").alias("left_id"), F.col("r_set_id").alias("right_id"),
                      set_score(F.col("l_tags"), F.col("r_tags")).alias("score")) \
        .where(F.col("score") > F.lit(above))


def story_digest(inputs: RunInputs) -> DataFrame:
    """``(story_id, size, first_ms, last_ms, lead_id)``: one row per story of the corpus.

    Articles are linked when their tag score is above the recommendation
    band, the point from which they are too alike to list together; an
    article without links is a story alone. ``story_id`` is the smallest id,
    the lead is the longest article, the smallest id on a tie.
    """
    params = inputs.params
    shared_dir(inputs.corpus.sparkSession)
    articles = (inputs.corpus.where(~F.col("id").startswith(params.reserved_prefix))
                .select("id", "created_ms", "length", F.when(F.size("tags") > 0, F.col("tags")).alias("tags"))
                .checkpoint(eager=True))
    sets = (articles.where(F.col("tags").isNotNull()).groupBy("tags").agg(F.min("id").alias("set_id"))
            .checkpoint(eager=True))
    groups = connected_components(similar_tag_sets(sets, params.band_hi)).select(
        F.col("id").alias("set_id"), F.col("cluster_id").alias("group"))
    named = sets.join(groups, "set_id", "left").select("tags", F.coalesce("group", "set_id").alias("story_id"))
    return (articles.join(named, "tags", "left")
            .withColumn("story_id", F.coalesce("story_id", "id"))
            .groupBy("story_id").agg(
                F.count(F.lit(1)).alias("size"), F.min("created_ms").alias("first_ms"),
                F.max("created_ms").alias("last_ms"),
                F.min(F.struct(-F.col("length"), F.col("id").alias("id")))["id"].alias("lead_id")))
