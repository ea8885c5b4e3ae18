"""The whole batch run: store lists, back-date duplicates, publish messages.

The pairs that lists and demotions come from are the one shared intermediate. They are
written once to the run folder (a reliable copy that also cuts the lineage),
and the recommendation and demotion branches read them from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import DEFAULTS, RecommendParams
from newsloom.operators import store
from newsloom.operators.sizes import broadcast_if_small
from newsloom.plans import recommend as plan
from newsloom.sources import schemas
from newsloom.sources.day_store import DayStore
from newsloom.sources.readers import read_raw_articles
from newsloom.sources.writers import publish_messages, write_table


@dataclass
class RefreshResult:
    store: DataFrame        # the next snapshot, store layout, one row per _id
    lists: DataFrame        # (anchor_id, items) stored in this run
    losers: DataFrame       # (loser_id)
    messages: DataFrame     # (key, value)


# A list row holds up to ten items, about a kilobyte; a loser is an id.
BROADCAST_LISTS = 100_000


def refreshed_store(raw_store: DataFrame, lists: DataFrame, losers: DataFrame,
                    as_of_ms: int, params: RecommendParams = DEFAULTS) -> DataFrame:
    """The next store snapshot: new lists stored, losers back-dated.

    ``lists`` and ``losers`` are counted, so they should be written tables.
    While they are small the article bodies are read and written in place.
    """
    base = store.distinct_articles(raw_store)
    with_lists = store.append_recommendations(base, broadcast_if_small(lists, BROADCAST_LISTS))
    demoted = store.apply_demotions(with_lists, broadcast_if_small(losers), as_of_ms, params.backdate_ms)
    return demoted.select(*schemas.RAW_ARTICLE_COLUMNS)


def find_changes(raw: DataFrame, work_path: str, as_of_ms: int,
                 params: RecommendParams = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """The run's ``(lists, losers)``, written to ``work_path`` with the pairs that they come from."""
    spark = raw.sparkSession
    inputs = plan.prepare(raw, as_of_ms, params)
    # The corpus (ids, tags, flags, lengths; no bodies) feeds both sides of
    # the tag join, the diversity walk and the item details: keep it for the
    # branches of this run only.
    inputs.corpus = inputs.corpus.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(plan.wanted_pairs(inputs, duplicates=True), f"{work_path}/pruned_pairs")
        pruned = spark.read.parquet(f"{work_path}/pruned_pairs")
        lists = plan.recommendation_lists(inputs, plan.recommend(inputs, pruned))
        losers = plan.duplicate_losers(inputs, pruned)
        write_table(lists, f"{work_path}/lists")
        write_table(losers, f"{work_path}/losers")
    finally:
        inputs.corpus.unpersist()
    return spark.read.parquet(f"{work_path}/lists"), spark.read.parquet(f"{work_path}/losers")


def run_refresh(spark: SparkSession, store_path: str, out_path: str, work_path: str,
                as_of_ms: int, params: RecommendParams = DEFAULTS,
                store_format: str = "parquet", store_options: dict | None = None,
                message_format: str = "json", message_path: str | None = None,
                message_options: dict | None = None) -> RefreshResult:
    """Run the refresh on a flat table of articles and write its results.

    Reads the store at ``store_path``, writes the next snapshot to
    ``out_path`` (a new folder: a job never overwrites its own input) and
    publishes one message per newly stored list. ``work_path`` receives the
    pruned pairs, lists and losers of the run. A second run on the snapshot
    at the same ``as_of_ms`` stores and demotes nothing new, and a run repeated
    after a failure replaces its own messages in a message folder.
    """
    raw = read_raw_articles(spark, store_path, store_format, store_options)
    lists, losers = find_changes(raw, work_path, as_of_ms, params)
    snapshot = refreshed_store(raw, lists, losers, as_of_ms, params)
    write_table(snapshot, out_path)
    messages = store.build_messages(lists)
    publish_messages(messages, as_of_ms, message_format, message_path or f"{work_path}/messages",
                     message_options)
    return RefreshResult(spark.read.schema(schemas.RAW_ARTICLE).parquet(out_path),
                         lists, losers, messages)


def refresh_days(articles: DayStore, work_path: str, as_of_ms: int, params: RecommendParams = DEFAULTS,
                 message_format: str = "json", message_path: str | None = None,
                 message_options: dict | None = None) -> RefreshResult:
    """Run the refresh on a store kept by day: it reads the days of the lookback
    and rewrites those with a new list or a demoted article.

    Messages go out before the store is changed. A run that fails in between
    is repeated with the same lists, so none is lost; some may be sent twice.
    """
    since = as_of_ms - params.lookback_ms
    lists, losers = find_changes(articles.articles(since), work_path, as_of_ms, params)
    messages = store.build_messages(lists)
    publish_messages(messages, as_of_ms, message_format, message_path or f"{work_path}/messages", message_options)
    changed = lists.select(F.col("anchor_id").alias("_id")).union(losers.select("loser_id"))
    articles.update(changed, lambda rows: refreshed_store(rows, lists, losers, as_of_ms, params), since)
    return RefreshResult(articles.articles(), lists, losers, messages)


def changed_articles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that differ from the row of their ``_id`` in ``before``.

    Both have the store's columns and one row per ``_id``. Adds ``is_new``
    (no such row before) and ``changed``, the names of the columns that differ;
    a new article is compared with nulls.
    """
    fields = schemas.RAW_ARTICLE_COLUMNS[1:]
    old = before.select("_id", F.struct(*fields).alias("old"))
    differs = [F.when(~F.col(name).eqNullSafe(F.col(f"old.{name}")), F.lit(name)) for name in fields]
    compared = after.join(old, "_id", "left").withColumns({
        "is_new": F.col("old").isNull(), "changed": F.array_compact(F.array(*differs))})
    return compared.where(F.col("is_new") | (F.size("changed") > 0)).select(
        *schemas.RAW_ARTICLE_COLUMNS, "is_new", "changed")


def lay_over(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The store with the rows of ``changes`` in place of those with their ids."""
    ids = broadcast_if_small(changes.select("_id"))
    return stored.join(ids, "_id", "left_anti").select(*schemas.RAW_ARTICLE_COLUMNS).unionByName(
        changes.select(*schemas.RAW_ARTICLE_COLUMNS))


def refresh_changes(stored: DataFrame, arrivals: DataFrame, work_path: str, as_of_ms: int,
                    params: RecommendParams = DEFAULTS, message_format: str = "json",
                    message_path: str | None = None, message_options: dict | None = None) -> DataFrame:
    """Merge the feed and run the refresh, but write only the articles that change.

    Returns what it wrote to ``changes`` in ``work_path``, see
    :func:`changed_articles`; :func:`lay_over` gives the next store from it.
    ``stored`` is only read, so it stays as it was if the run fails. Bodies are
    read for articles that the feed delivers or the run changes, not for others.
    """
    spark = stored.sparkSession
    delivered = broadcast_if_small(arrivals.select("_id").distinct())
    held = store.distinct_articles(stored.join(delivered, "_id", "left_semi"))
    write_table(store.merge_arrivals(held, arrivals), f"{work_path}/delivered")
    fed = spark.read.schema(schemas.RAW_ARTICLE).parquet(f"{work_path}/delivered")
    merged = lay_over(stored, fed)
    lists, losers = find_changes(merged, work_path, as_of_ms, params)
    publish_messages(store.build_messages(lists), as_of_ms, message_format,
                     message_path or f"{work_path}/messages", message_options)
    touched = broadcast_if_small(fed.select("_id").union(lists.select("anchor_id")).union(losers.select("loser_id")).distinct())
    after = refreshed_store(merged.join(touched, "_id", "left_semi"), lists, losers, as_of_ms, params)
    before = store.distinct_articles(stored.join(touched, "_id", "left_semi"))
    write_table(changed_articles(before, after), f"{work_path}/changes")
    return spark.read.parquet(f"{work_path}/changes")


def with_run_column(pairs: DataFrame, as_of_ms: int) -> DataFrame:
    """Pairs tagged with the run they belong to."""
    return pairs.select(F.lit(as_of_ms).cast("bigint").alias("run"),
                        "anchor_id", "candidate_id", "score")
