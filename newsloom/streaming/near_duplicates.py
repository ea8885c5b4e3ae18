"""Near-duplicate flags for articles arriving on the feed.

Seen fingerprints (the content SimHash under the masks of the Hamming join's
lookup keys) are kept in a log looked up by (key, masked value): the store's
articles first, then each batch's first deliveries. Each batch compares its new
fingerprints with those parts of the log that its own keys fall into, and with
its own earlier arrivals, and keeps pairs within three bits. A match is complete
where it is found, so matches aren't shuffled, and they never depend on batch
boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.neighbours import near_rows
from newsloom.operators import fingerprints, store
from newsloom.operators.sizes import broadcast_if_small
from newsloom.sources.readers import read_raw_articles
from newsloom.streaming import state
from newsloom.streaming.keyed_log import PART_ROWS, KeyedLog

BANDS = "id string, first_offset bigint, fp bigint, band int, value bigint"
MATCHES = "arrival_id string, match_id string, distance int"
_STORE_BATCH = -1


def _banded(prints: DataFrame, max_distance: int) -> DataFrame:
    """One index row per (article, key): the fingerprint under each key mask."""
    keyed = fingerprints.on_keys(prints.select("id", "first_offset", F.col("fingerprint").alias("fp")), max_distance)
    return keyed.withColumnRenamed("key", "band")


def _matches(seen: DataFrame, max_distance: int) -> DataFrame:
    """``(arrival_id, match_id, distance, twice)``: each ``new`` row of the index with the near ones before it."""
    masks = fingerprints.block_masks(max_distance)

    def compare(rows: pa.Table, across: bool) -> Iterator[pa.Table]:
        new, twice, part = (rows[name].to_numpy() for name in ("new", "twice", "part"))
        # Stored articles come before all arrivals.
        at = pc.fill_null(rows["first_offset"], np.iinfo(np.int64).min).to_numpy()
        ids = rows["id"].combine_chunks()
        for a, m, distance in near_rows(rows["fp"].to_numpy(), rows["key"].to_numpy(), masks, max_distance, new):
            later = (at[a] < at[m]) & new[m]
            a, m = np.where(later, m, a), np.where(later, a, m)
            kept = at[m] < at[a]
            if across:
                kept &= part[a] != part[m]
            a, m = a[kept], m[kept]
            yield pa.table([ids.take(pa.array(a)), ids.take(pa.array(m)), distance[kept], twice[m]],
                           ["arrival_id", "match_id", "distance", "twice"])

    found = fingerprints.meet_on_keys(seen.withColumnRenamed("band", "key"), compare, f"{MATCHES}, twice boolean")
    return found.where(F.col("arrival_id") != F.col("match_id"))


class NearDuplicateBatch:
    """``foreachBatch`` handler keeping the fingerprint log and writing matches."""

    def __init__(self, work: str, max_distance: int = 3, part_rows: int = PART_ROWS):
        self.work = work
        self.max_distance = max_distance
        self.prints = KeyedLog(f"{work}/prints", BANDS, ["band", "value"], part_rows)
        self.arrived = KeyedLog(f"{work}/arrived", "id string, first_offset bigint", ["id"], part_rows)

    def index_store(self, spark: SparkSession, store_path: str) -> None:
        """Put the stored articles' fingerprints into the log (once per work folder)."""
        if self.prints.written(spark, _STORE_BATCH).isEmpty():
            docs = read_raw_articles(spark, store_path).select(F.col("_id").alias("id"), "content")
            prints = fingerprints.text_fingerprints(docs).withColumn("first_offset", F.lit(None).cast("bigint"))
            self.prints.append(_banded(prints, self.max_distance), _STORE_BATCH)
            self.prints.compact(spark)

    def compact(self, spark: SparkSession) -> None:
        """Merge what the batches added, where that has grown enough."""
        self.prints.compact(spark)
        self.arrived.compact(spark)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        w, d = self.work, self.max_distance
        deliveries = store.first_deliveries(batch).withColumnRenamed("_id", "id")
        firsts = deliveries.join(self.arrived.lookup(deliveries, batch_id), "id", "left_anti")
        self.arrived.append(firsts.select("id", F.col("offset").alias("first_offset")), batch_id)
        prints = fingerprints.text_fingerprints(firsts.select("id", "content"))
        self.prints.append(_banded(prints.join(self.arrived.written(spark, batch_id), "id"), d), batch_id)
        new = self.prints.written(spark, batch_id)
        index = self.prints.lookup(new, batch_id)
        seen = index.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
        # An id in both store and feed is indexed with either text; only its matches can repeat.
        stored = F.col("first_offset").isNull()
        both = seen.where(stored).select("id").join(seen.where(~stored).select("id").distinct(), "id", "left_semi")
        state.write_batch(both.distinct(), f"{w}/in_both", batch_id)
        both = state.read_state(spark, f"{w}/in_both", "id string").where(F.col("batch") == batch_id)
        if both.isEmpty():
            matches = _matches(seen.withColumn("twice", F.lit(False)), d).drop("twice")
        else:
            marked = broadcast_if_small(both.select("id", F.lit(True).alias("twice")))
            found = _matches(seen.join(marked, "id", "left").withColumn("twice", F.col("twice").isNotNull()), d)
            matches = found.where(~F.col("twice")).drop("twice").unionByName(
                found.where("twice").groupBy("arrival_id", "match_id").agg(F.min("distance").alias("distance")))
        state.write_batch(matches, f"{w}/matches", batch_id)


def run_near_duplicate_stream(spark: SparkSession, store_path: str, feed_folder: str,
                              work: str, max_distance: int = 3,
                              feed_pattern: str | None = None,
                              max_files_per_trigger: int | None = None,
                              part_rows: int = PART_ROWS) -> DataFrame:
    """Index the store, run the stream over everything available, return the matches."""
    handler = NearDuplicateBatch(work, max_distance, part_rows)
    handler.index_store(spark, store_path)
    state.run_available(state.feed_stream(spark, feed_folder, feed_pattern, max_files_per_trigger),
                        handler, f"{work}/checkpoint")
    handler.compact(spark)
    return state.read_state(spark, f"{work}/matches", MATCHES).select(
        "arrival_id", "match_id", "distance")
