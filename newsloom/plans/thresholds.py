"""How well the tag score tells real text copies, threshold by threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.articles import set_score
from newsloom.operators.fingerprints import near_values
from newsloom.plans.recommend import RunInputs
from newsloom.plans.stories import similar_tag_sets
from newsloom.session import shared_dir

LOWEST, HIGHEST = 61, 99


def demotion_thresholds(inputs: RunInputs, prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(threshold, pairs, copies, precision, recall)`` for each whole score from 61 to 99.

    ``pairs`` counts the pairs of corpus articles that score strictly above the
    threshold, ``copies`` those whose texts are copies: fingerprints
    ``(id, fingerprint)`` at most ``max_distance`` bits apart. Precision is
    their share of the pairs, recall their share of all copies in the corpus;
    each is null where there is nothing to divide by.

    Articles are grouped by tags and fingerprint, and only groups are compared.
    Pairs are counted from the sizes of groups and never listed, so a text
    copied a million times costs one row.
    """
    shared_dir(prints.sparkSession)
    articles = inputs.corpus.where(~F.col("id").startswith(inputs.params.reserved_prefix)).select(
        "id", F.when(F.size("tags") > 0, F.col("tags")).alias("tags"))
    groups = (articles.join(prints.select("id", F.col("fingerprint").alias("fp")), "id", "left")
              .groupBy("tags", "fp").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    inside = F.expr("n * (n - 1) div 2")

    sets = (groups.where(F.col("tags").isNotNull()).groupBy("tags").agg(F.sum("n").alias("n"))
            .withColumn("set_id", F.monotonically_increasing_id()).checkpoint())
    sizes = sets.select("set_id", "n")
    across = (similar_tag_sets(sets.select("set_id", "tags"), LOWEST)
              .join(sizes.toDF("left_id", "l_n"), "left_id").join(sizes.toDF("right_id", "r_n"), "right_id")
              .select("score", (F.col("l_n") * F.col("r_n")).alias("pairs")))
    pairs = across.unionAll(sets.select(F.lit(100.0), inside))

    texts = groups.where(F.col("fp").isNotNull())
    near = near_values(texts.select("fp").distinct(), max_distance).select("fp_l", "fp_r")
    left, right = (texts.select(*(F.col(c).alias(f"{c}_{side}") for c in ("fp", "tags", "n"))) for side in "lr")
    # Tag lists are sorted, so their order tells the two groups of a pair apart; no tags come first.
    order = lambda tags: F.coalesce(F.col(tags), F.array().cast("array<string>"))
    same_text = left.join(right, F.col("fp_l") == F.col("fp_r")).where(order("tags_l") < order("tags_r"))
    met = near.join(left, "fp_l").join(right, "fp_r").select("tags_l", "tags_r", "n_l", "n_r").unionAll(
        same_text.select("tags_l", "tags_r", "n_l", "n_r"))
    copies = met.select(F.coalesce(set_score(F.col("tags_l"), F.col("tags_r")), F.lit(0.0)).alias("score"),
                        (F.col("n_l") * F.col("n_r")).alias("copies")).unionAll(
        texts.select(F.when(F.col("tags").isNotNull(), 100.0).otherwise(0.0), inside))

    # A score is above all thresholds up to the next lower whole number.
    top = F.least(F.ceil("score") - 1, F.lit(HIGHEST)).cast("int").alias("top")
    zero = F.lit(0).cast("long")
    counted = (pairs.select(top, "pairs", zero.alias("copies")).unionAll(copies.select(top, zero, "copies"))
               .groupBy("top").agg(F.sum("pairs").alias("pairs"), F.sum("copies").alias("copies")).checkpoint())
    every = counted.agg(F.sum("copies")).first()[0] or 0
    above = counted.where(F.col("top") >= LOWEST).select(
        F.explode(F.sequence(F.lit(LOWEST), "top")).alias("threshold"), "pairs", "copies")
    rows = prints.sparkSession.range(LOWEST, HIGHEST + 1).select(F.col("id").cast("int").alias("threshold"), zero, zero)
    return (above.unionAll(rows).groupBy("threshold").agg(F.sum("pairs").alias("pairs"), F.sum("copies").alias("copies"))
            .select("threshold", "pairs", "copies", F.try_divide("copies", "pairs").alias("precision"),
                    F.try_divide("copies", F.lit(every)).alias("recall")))
