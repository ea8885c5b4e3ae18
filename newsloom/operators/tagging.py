"""What tags say and where they come from: tags drawn from article text, the
tags that mark a category, and categories suggested by tags.

``tagged`` frames have one row per article with ``id``, the distinct ``tags``
and ``category_ids``; no article body takes part beyond its term counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.articles import tag_list

# Category scores closer than this count as equal.
TIE = 1e-9


def extract_tags(terms: DataFrame, k: int = 10) -> DataFrame:
    """``(id, rank, tag, weight)``: the ``k`` heaviest tokens of each text.

    ``terms`` is ``(id, token, tf)``, read three times. A token weighs tf * ln((N + 1) / (df +
    1)) over the N texts with a token; one found in every text says nothing
    and is left out. Weights equal to six decimals are ordered by token.
    """
    texts = terms.select("id").distinct().count()
    spread = (terms.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") < texts)
              .select("token", F.ln(F.lit(texts + 1) / (F.col("df") + 1)).alias("rarity")))
    weighed = terms.join(spread, "token").select(
        "id", F.col("token").alias("tag"), (F.col("tf") * F.col("rarity")).alias("weight"))
    best_first = Window.partitionBy("id").orderBy(F.round("weight", 6).desc(), "tag")
    return (weighed.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("id", "rank", "tag", "weight"))


def tags_json(extracted: DataFrame) -> DataFrame:
    """``(id, tags_json)``: extracted tags in the store's form, ``[{"tag":weight},...]``."""
    ranked = extracted.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "tag", "weight"))).alias("ranked"))
    return ranked.select("id", F.to_json(F.transform(
        "ranked", lambda r: F.create_map(r["tag"], r["weight"]))).alias("tags_json"))


def fill_missing_tags(store: DataFrame, extracted: DataFrame) -> DataFrame:
    """The store with extracted tags where ``debugInfo.tags`` is null.

    Rows that have tags, malformed ones included, pass through without being
    shuffled; so does the order of columns.
    """
    missing = F.col("debugInfo.tags").isNull()
    found = tags_json(extracted).withColumnRenamed("id", "_id")
    filled = (store.where(missing).join(found, "_id", "left")
              .withColumn("debugInfo", F.when(F.col("tags_json").isNotNull(), F.struct(F.col("tags_json").alias("tags")))
                          .otherwise(F.col("debugInfo"))))
    return store.where(~missing).unionByName(filled.select(*store.columns))


def tagged_articles(store: DataFrame) -> DataFrame:
    """``(id, tags, category_ids)`` of every article with at least one tag, whatever
    its time or type. ``category_ids`` is distinct, without nulls, maybe empty."""
    categories = F.array_distinct(F.array_compact(F.coalesce("categoryIds", F.array().cast("array<int>"))))
    return (store.select(F.col("_id").alias("id"), tag_list(F.col("debugInfo.tags")).alias("tags"),
                         categories.alias("category_ids"))
            .where(F.size("tags") > 0).dropDuplicates(["id"]))


def _together(labelled: DataFrame) -> DataFrame:
    """``(category, tag, articles)``: how many articles have both."""
    return (labelled.select(F.explode("category_ids").alias("category"), "tags")
            .select("category", F.explode("tags").alias("tag"))
            .groupBy("category", "tag").agg(F.count(F.lit(1)).alias("articles")))


def _per_category(labelled: DataFrame) -> DataFrame:
    return (labelled.select(F.explode("category_ids").alias("category"))
            .groupBy("category").agg(F.count(F.lit(1)).alias("in_category")))


def category_tags(tagged: DataFrame) -> DataFrame:
    """``(category, tag, articles, expected, chi2)`` for each pair found together.

    Pearson's statistic of "in the category" by "has the tag" over articles
    with both a tag and a category; null when every article is in the
    category or every article has the tag. The tag marks the category when
    ``articles`` is above ``expected``.
    """
    labelled = tagged.where(F.size("category_ids") > 0)
    n = F.lit(float(labelled.count()))
    with_tag = (labelled.select(F.explode("tags").alias("tag"))
                .groupBy("tag").agg(F.count(F.lit(1)).alias("with_tag")))
    r, k = F.col("in_category").cast("double"), F.col("with_tag").cast("double")
    gap = F.col("articles") * n - r * k
    return (_together(labelled).join(_per_category(labelled), "category").join(with_tag, "tag")
            .select("category", "tag", "articles", F.try_divide(r * k, n).alias("expected"),
                    F.try_divide(n * gap * gap, r * k * (n - r) * (n - k)).alias("chi2")))


def fill_categories(tagged: DataFrame) -> DataFrame:
    """``(id, category)`` for every tagged article without a category.

    Naive Bayes over the articles that have both. A category that shares no
    tag with an article scores by the number of the article's known tags
    alone, so the best such category is worked out once per number; only
    categories that do share a tag are scored article by article. On a tie the
    smallest category wins.
    """
    labelled = tagged.where(F.size("category_ids") > 0)
    wanted = tagged.where(F.size("category_ids") == 0)
    together = _together(labelled)
    known = together.select("tag").distinct()
    # ln n(c), and what each known tag costs a category that lacks it.
    base = (together.groupBy("category").agg(F.sum("articles").alias("seen"))
            .join(_per_category(labelled), "category")
            .select("category", F.ln("in_category").alias("prior"),
                    F.ln(F.col("seen") + known.count()).alias("cost")))

    tags = wanted.select("id", F.explode("tags").alias("tag"))
    sizes = wanted.select("id").join(
        tags.join(known, "tag").groupBy("id").agg(F.count(F.lit(1)).alias("known_tags")), "id", "left") \
        .select("id", F.coalesce("known_tags", F.lit(0)).cast("int").alias("known_tags"))
    most = sizes.agg(F.max("known_tags")).first()[0] or 0
    plain = base.select("category", F.explode(F.sequence(F.lit(0), F.lit(most))).alias("known_tags"),
                        (F.col("prior") - F.col("known_tags") * F.col("cost")).alias("score"))
    fallback = _best_category(plain, "known_tags")

    shared = (tags.join(together, "tag").groupBy("id", "category")
              .agg(F.sum(F.ln(F.col("articles") + 1)).alias("gain"))
              .join(sizes, "id").join(base, "category")
              .select("id", "category",
                      (F.col("prior") + F.col("gain") - F.col("known_tags") * F.col("cost")).alias("score")))
    others = sizes.join(fallback, "known_tags").select("id", "category", "score")
    return _best_category(shared.unionByName(others), "id").select("id", "category")


def _best_category(scores: DataFrame, key: str) -> DataFrame:
    """``(key, category, score)``: the greatest score of each key, the smallest category on a tie."""
    top = F.max("score").over(Window.partitionBy(key))
    return (scores.withColumn("top", top).where(F.col("score") >= F.col("top") - TIE)
            .groupBy(key).agg(F.min("category").alias("category"), F.max("score").alias("score")))
