"""Upserts into the article store, outgoing messages, feed merging and the
sentence index.

The store is keyed by ``_id``; copies of an id are identical. Parquet has no
in-place merge, so every upsert here returns the whole next snapshot and the
writers in ``sources.writers`` put it in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.sizes import broadcast_if_small
from newsloom.sources import schemas

_ARTICLE_FIELDS = ["gmtCreated", "newsType", "debugInfo", "categoryIds", "content",
                   "pubtime", "recList"]


def distinct_articles(store: DataFrame) -> DataFrame:
    """One row per ``_id``, null included; any copy will do since copies are identical.

    Repeated ids are found by their ids alone, so only their rows are
    shuffled; every other article body stays where it was read.
    """
    ids = store.groupBy("_id").agg(F.count(F.lit(1)).alias("copies"))
    repeated = broadcast_if_small(ids.where(F.col("copies") > 1).select("_id"))
    named, unnamed = store.where(F.col("_id").isNotNull()), store.where(F.col("_id").isNull())
    return named.join(repeated, "_id", "left_anti").unionByName(
        named.join(repeated, "_id", "left_semi").dropDuplicates(["_id"])).unionByName(unnamed.limit(1))


def collect_recommendations(kept: DataFrame, candidate_info: DataFrame) -> DataFrame:
    """One ordered item list per anchor with at least one kept item.

    ``kept`` is ``(anchor_id, rank, candidate_id, score)``; ``candidate_info``
    is ``(id, category_ids, kind)``. Each item is the candidate's id,
    categories, type and score in the store's field names. Lists hold at most
    k items, so the per-anchor collect is bounded.
    """
    info = candidate_info.select(F.col("id").alias("candidate_id"), "category_ids", "kind")
    items = kept.join(info, "candidate_id", "left").select(
        "anchor_id",
        F.struct(
            F.col("rank"),
            F.struct(F.col("candidate_id").alias("newsId"),
                     F.col("category_ids").alias("categoryIds"),
                     F.col("kind").alias("newsType"),
                     F.col("score").alias("score")).alias("item")).alias("ranked"))
    grouped = items.groupBy("anchor_id").agg(F.array_sort(F.collect_list("ranked")).alias("ranked"))
    return grouped.select(
        "anchor_id",
        F.transform("ranked", lambda r: r["item"]).cast(f"array<{schemas.STORED_ITEM}>")
        .alias("items"))


def append_recommendations(store: DataFrame, lists: DataFrame) -> DataFrame:
    """Store lists for rows that have none; rows with a list keep it.

    ``store`` is the raw layout, one row per ``_id``; ``lists`` is
    ``(anchor_id, items)``. Applying the same lists twice changes nothing.
    """
    joined = store.join(lists.withColumnRenamed("anchor_id", "_id"), "_id", "left")
    return joined.withColumn(
        "recList",
        F.when(F.col("recList").isNull() & (F.size("items") > 0), F.col("items"))
        .otherwise(F.col("recList"))).drop("items")


def apply_demotions(store: DataFrame, losers: DataFrame, as_of_ms: int,
                    backdate_ms: int) -> DataFrame:
    """Back-date each loser's ``pubtime`` to ``as_of_ms - backdate_ms``.

    Adds ``demoted``. The write is unconditional, so a publish time older
    than the target moves forward; other rows are unchanged.
    """
    flagged = losers.select(F.col("loser_id").alias("_id"), F.lit(True).alias("demoted"))
    joined = store.join(flagged, "_id", "left")
    demoted = F.coalesce(F.col("demoted"), F.lit(False))
    return joined.withColumn("demoted", demoted).withColumn(
        "pubtime", F.when(F.col("demoted"), F.lit(as_of_ms - backdate_ms).cast("bigint"))
        .otherwise(F.col("pubtime")))


def build_messages(lists: DataFrame) -> DataFrame:
    """``(key, value)`` per non-empty list: the anchor id and a JSON document."""
    non_empty = lists.where(F.size("items") > 0)
    return non_empty.select(
        F.col("anchor_id").alias("key"),
        F.to_json(F.struct(F.col("anchor_id").alias("newsId"),
                           F.col("items").alias("recList"))).alias("value"))


def replay_messages(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Messages rebuilt from stored lists for the requested ids.

    Ids match exactly; a repeated request gives one message, and an id whose
    stored list is null or empty gives none. Copies of an id are collapsed
    first (combined on the map side), so an id stored many times never sends
    all its copies into one join task.
    """
    wanted = requests.select(F.col("newsId").alias("_id")).distinct()
    found = (store.where(F.size("recList") > 0).select("_id", "recList")
             .dropDuplicates(["_id"]).join(wanted, "_id", "left_semi"))
    return build_messages(found.select(F.col("_id").alias("anchor_id"),
                                       F.col("recList").alias("items")))


def first_deliveries(arrivals: DataFrame) -> DataFrame:
    """Each id's delivery with the smallest offset; later redeliveries drop out."""
    cols = [c for c in arrivals.columns if c != "_id"]
    best = arrivals.groupBy("_id").agg(F.min_by(F.struct(*cols), F.col("offset")).alias("d"))
    return best.select("_id", *[F.col(f"d.{c}").alias(c) for c in cols])


def latest_deliveries(arrivals: DataFrame) -> DataFrame:
    """Each id's delivery with the greatest offset."""
    cols = [c for c in arrivals.columns if c != "_id"]
    best = arrivals.groupBy("_id").agg(F.max_by(F.struct(*cols), F.col("offset")).alias("d"))
    return best.select("_id", *[F.col(f"d.{c}").alias(c) for c in cols])


def late_arrivals(firsts: DataFrame, fresh_ms: int) -> DataFrame:
    """First deliveries that came more than ``fresh_ms`` after creation."""
    lateness = F.unix_millis("arrived_at") - F.col("gmtCreated")
    return (firsts.where(F.col("gmtCreated").isNotNull())
            .select("_id", "gmtCreated", "arrived_at", lateness.alias("lateness_ms"))
            .where(F.col("lateness_ms") > F.lit(fresh_ms)))


def merge_arrivals(store: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Next store snapshot after applying the feed.

    The newest delivery of an id replaces its row, except that a stored
    non-null ``recList`` is kept; ids only in the store keep their row, which
    is not shuffled while the fed ids are few. ``store`` must hold one row per
    ``_id``.
    """
    latest = latest_deliveries(arrivals).select("_id", *_ARTICLE_FIELDS)
    fed = broadcast_if_small(arrivals.select("_id").distinct())
    stored_lists = (store.where(F.col("recList").isNotNull()).join(fed, "_id", "left_semi")
                    .select("_id", F.col("recList").alias("stored")))
    updated = (latest.join(stored_lists, "_id", "left")
               .withColumn("recList", F.coalesce("stored", "recList")).drop("stored"))
    return store.join(fed, "_id", "left_anti").select("_id", *_ARTICLE_FIELDS).unionByName(updated)


def sentence_entries(index: DataFrame) -> DataFrame:
    """The stored index as one row per entry; a null list counts as empty."""
    return index.select("index", F.explode("sentences").alias("e")).select(
        "index", F.col("e.sentence").alias("sentence"), F.col("e.timeStamp").alias("timeStamp"),
        F.col("e.newsId").alias("newsId"), F.col("e.srcLink").alias("srcLink"))


def as_occurrences(rows: DataFrame, sighted: bool) -> DataFrame:
    """Sightings (``sighted``) or index entries as occurrences of sentences; null sightings drop out."""
    kept = rows.where(F.col("sentence").isNotNull()) if sighted else rows
    return kept.select("index", "sentence", "timeStamp", "newsId", "srcLink", F.lit(int(sighted)).alias("sighted"))


def latest_occurrences(occurrences: DataFrame) -> DataFrame:
    """The winning occurrence of each (index, sentence).

    It has the greatest ``timeStamp`` (null oldest); on a tie a sighting beats
    a stored entry, then the greater ``newsId``, then the greater ``srcLink``,
    nulls smallest. This is one ``max`` over a struct in that order, so Spark
    pre-aggregates on the map side and a popular index key is spread over its
    many sentences.
    """
    best = occurrences.groupBy("index", "sentence").agg(
        F.max(F.struct("timeStamp", "sighted", "newsId", "srcLink")).alias("w"))
    return best.select("index", "sentence", "w.timeStamp", "w.newsId", "w.srcLink", "w.sighted")


def update_sentence_index(entries: DataFrame, sightings: DataFrame) -> DataFrame:
    """Merge sightings into the index entries, one row per (index, sentence)."""
    return latest_occurrences(as_occurrences(entries, sighted=False).unionByName(
        as_occurrences(sightings, sighted=True))).drop("sighted")


def nest_sentence_index(entries: DataFrame) -> DataFrame:
    """Back to the stored layout: one row per key with its sorted sentence list."""
    return entries.groupBy("index").agg(
        F.array_sort(F.collect_list(F.struct("sentence", "timeStamp", "newsId", "srcLink")))
        .cast(f"array<{schemas.SENTENCE_ENTRY}>").alias("sentences"))


def distinct_sentence_counts(entries: DataFrame) -> DataFrame:
    """Distinct sentences per key, from merged index entries.

    ``entries`` is the output of :func:`update_sentence_index`, which already
    holds one row per (key, sentence), so the count is exact. It is combined
    on the map side: a key holding a third of all sentences costs one
    partial count per task, never one task for the whole key.
    """
    return entries.groupBy("index").agg(F.count(F.lit(1)).cast("double").alias("distinct_estimate"))
