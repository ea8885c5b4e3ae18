"""The keyed log: lookups before and after merges, and what they read."""

from __future__ import annotations

from newsloom.sources import schemas
from newsloom.streaming import near_duplicates
from tests.test_streams import scenario, write_feed_files


def _ids(spark, *names):
    return spark.createDataFrame([(name,) for name in names], "id string")


def _found(log, wanted, batch_id):
    return sorted(r.id or "" for r in log.lookup(wanted, batch_id).join(wanted, "id", "left_semi").collect())


def test_near_duplicates_are_the_same_with_a_merged_log(spark, scratch_dir):
    store, feed_rows = scenario()
    spark.createDataFrame(store, schemas.RAW_ARTICLE).write.parquet(f"{scratch_dir}/store")
    write_feed_files(spark, f"{scratch_dir}/feed", feed_rows, 3)
    run = lambda work, part_rows: sorted(map(tuple, near_duplicates.run_near_duplicate_stream(
        spark, f"{scratch_dir}/store", f"{scratch_dir}/feed", f"{scratch_dir}/{work}", feed_pattern="*.parquet",
        max_files_per_trigger=1, part_rows=part_rows).collect()))
    whole = run("whole", 1_000_000)
    assert whole and run("parts", 5) == whole
