"""Data-quality reports over the article store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.articles import tag_list


def validate_articles(store: DataFrame) -> DataFrame:
    """``(_id, reason)`` for every reason some row of the id is unusable.

    Reasons: ``no_time``, ``no_type``, ``bad_tags`` (a tags field that is not
    a JSON array of objects), ``no_content`` and ``repeated`` (more than one
    row). One aggregation on ``_id`` computes them all.
    """
    tags = F.col("debugInfo.tags")
    flags = store.groupBy("_id").agg(
        F.bool_or(F.col("gmtCreated").isNull()).alias("no_time"),
        F.bool_or(F.col("newsType").isNull()).alias("no_type"),
        F.bool_or(tags.isNotNull() & tag_list(tags).isNull()).alias("bad_tags"),
        F.bool_or(F.col("content").isNull()).alias("no_content"),
        (F.count(F.lit(1)) > 1).alias("repeated"))
    reasons = ["no_time", "no_type", "bad_tags", "no_content", "repeated"]
    listed = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in reasons]),
                      lambda x: x.isNotNull())
    return flags.select("_id", F.explode(listed).alias("reason"))


def audit_stored_lists(store: DataFrame, lo: float = 2.9, hi: float = 60.1,
                       max_items: int = 10) -> DataFrame:
    """``(_id, problem)`` for stored lists that break the run's rules.

    Problems: ``too_long``, ``unknown_item`` (an item id not in the store),
    ``self_item``, ``repeated_item``, ``unordered`` (a score above the one
    before it) and ``out_of_band`` (a null score or one outside the band).
    """
    lists = (store.where(F.size("recList") > 0).select("_id", "recList")
             .dropDuplicates(["_id"]))
    items = F.col("recList")
    ids = F.transform(items, lambda x: x["newsId"])
    n = F.size(items)
    checks = {
        "too_long": n > max_items,
        "self_item": F.exists(items, lambda x: F.coalesce(x["newsId"] == F.col("_id"), F.lit(False))),
        "repeated_item": F.size(F.array_distinct(ids)) < n,
        "unordered": F.exists(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                              lambda i: F.coalesce(
                                  (i <= n) & (F.element_at(items, i)["score"]
                                              > F.element_at(items, i - 1)["score"]),
                                  F.lit(False))),
        "out_of_band": F.exists(items, lambda x: x["score"].isNull()
                                | (x["score"] < F.lit(lo)) | (x["score"] > F.lit(hi))),
    }
    local = lists.select("_id", F.explode(F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull())).alias("problem"))
    known = store.select("_id").distinct().select(F.col("_id").alias("item_id"))
    refs = lists.select("_id", F.explode(ids).alias("item_id")).where(F.col("item_id").isNotNull())
    unknown = (refs.join(known, "item_id", "left_anti").select("_id").distinct()
               .withColumn("problem", F.lit("unknown_item")))
    null_ids = (lists.where(F.exists(items, lambda x: x["newsId"].isNull())).select("_id")
                .withColumn("problem", F.lit("unknown_item")))
    return local.unionByName(unknown).unionByName(null_ids).distinct()
