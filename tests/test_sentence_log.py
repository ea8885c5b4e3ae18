"""The change log of the sentence index: what is read after a compaction, and tie rules across it."""

from __future__ import annotations

from newsloom.sources import schemas
from newsloom.streaming.sentences import SentenceLog, run_sentence_index_stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_log_equals_merging_everything(spark, scratch_dir):
    index = [("k", [("a", 5, "n1", None), ("b", None, "n1", "u")]), ("empty", None)]
    spark.createDataFrame(index, schemas.SENTENCE_INDEX).write.parquet(f"{scratch_dir}/index")
    log = SentenceLog(spark, f"{scratch_dir}/index", f"{scratch_dir}/work", compact_share=0.4)
    seen = lambda *r: spark.createDataFrame(list(r), schemas.SIGHTING)
    log.append(seen(("k", "a", 5, "n0", None), ("k", None, 9, "n9", None)), 0)
    # A sighting beats a stored entry of the same time, also after both are merged.
    assert log.compact()
    assert rows(log.entries()) == [("k", "a", 5, "n0", None), ("k", "b", None, "n1", "u")]
    log.append(seen(("k", "a", 5, "n", None)), 1)
    assert log.compact() and rows(log.entries())[0] == ("k", "a", 5, "n0", None)
    log.compact_share = 10
    log.append(seen(("k", "b", 1, "n2", None), ("k2", "c", None, None, None)), 2)
    log.append(seen(("k", "b", 1, "n2", None), ("k2", "c", None, None, None)), 2)
    assert not log.compact()
    assert rows(log.entries()) == [("k", "a", 5, "n0", None), ("k", "b", 1, "n2", None), ("k2", "c", None, None, None)]
    # Only the last compacted table and later changes are read.
    plan = log.entries()._jdf.queryExecution().executedPlan().toString()
    assert "(batch#" in plan and " = 1)" in plan and " > 1)" in plan and plan.count("PartitionFilters: [isnotnull(batch") == 2


def test_stream_goes_on_from_its_log(spark, scratch_dir):
    spark.createDataFrame([("k", [("a", 5, "n1", None)])], schemas.SENTENCE_INDEX).write.parquet(f"{scratch_dir}/index")
    for k, row in enumerate([("k", "a", 7, "n2", None), ("k", "b", 1, "n3", None)]):
        spark.createDataFrame([row], schemas.SIGHTING).write.mode("append").parquet(f"{scratch_dir}/seen")
        got = run_sentence_index_stream(spark, f"{scratch_dir}/index", f"{scratch_dir}/seen", f"{scratch_dir}/work")
        assert rows(got) == [("k", "a", 7, "n2", None), ("k", "b", 1, "n3", None)][:k + 1]
