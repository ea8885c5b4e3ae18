"""The article store kept up to date from the feed, resuming where it stopped.

Each micro-batch writes only its own newest delivery of each id. The store
and all deliveries so far are merged once at the end of a run, into a snapshot
named by the run's last batch. The newest delivery has the greatest offset
over all batches, so neither the order nor the cut of the feed's files
matters, and a replayed batch rewrites its own deliveries only. The stream's
checkpoint records which feed files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import store
from newsloom.sources import schemas
from newsloom.sources.readers import read_raw_articles
from newsloom.streaming import state


def run_merge_stream(spark: SparkSession, store_path: str, feed_folder: str, work: str,
                     feed_pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every available feed file into the store; returns the written snapshot."""
    def keep_newest(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(store.latest_deliveries(batch), f"{work}/deliveries", batch_id)

    feed = state.feed_stream(spark, feed_folder, feed_pattern, max_files_per_trigger)
    state.run_available(feed, keep_newest, f"{work}/checkpoint")
    deliveries = state.read_state(spark, f"{work}/deliveries", schemas.ARRIVAL)

    def merged() -> DataFrame:
        stored = store.distinct_articles(read_raw_articles(spark, store_path))
        return store.merge_arrivals(stored, deliveries).select(*schemas.RAW_ARTICLE_COLUMNS)

    return state.snapshot(spark, f"{work}/store", schemas.RAW_ARTICLE, state.last_batch(deliveries), merged)
