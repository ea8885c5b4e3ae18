"""The feed streams against arrival-by-arrival batch runs, with several batch
sizes and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from pyspark.sql import functions as F

from newsloom.plans import recommend as plan
from newsloom.sources import schemas
from newsloom.streaming import near_duplicates
from tests.builders import AS_OF, MIN, article

T0 = AS_OF - 300 * MIN


def _ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).replace(tzinfo=None)


def scenario():
    """Store rows and feed deliveries ``(offset, arrived_ms, row)``."""
    store = [
        article("S1", 2000, tags="abcx"),
        article("S2", 3000, tags="abyz"),
        article("S3", 4000, tags="qrs", content="alpha beta gamma delta"),
    ]
    def fed(offset, at_min, lag_min, id_, tags, **kw):
        # Arrives ``at_min`` minutes after T0, created ``lag_min`` minutes before that.
        arrived = T0 + at_min * MIN
        return (offset, arrived, article(id_, (AS_OF - arrived) / MIN + lag_min, tags=tags, **kw))
    feed_rows = [
        fed(1, 0, 1, "F1", "abcd"),                    # anchor at once: S1, S2
        fed(2, 1, 2, "F2", "mnop"),                    # nothing yet, retried
        fed(3, 5, 5, "F3", "mnoq"),                    # gives F2 its list
        fed(4, 5, 60, "F4", "abce"),                   # late: only a candidate
        (5, T0 + 6 * MIN, article("F1", (AS_OF - T0) / MIN + 1, tags="abcd")),  # redelivery
        fed(6, 50, 1, "F5", "wxyz"),                   # nothing at first
        fed(7, 52, 2, "F6", "wxyv"),                   # F5 still fresh: both get lists
        fed(8, 60, 0, "F7", "mnqr"),
        fed(9, 95, -3, "F8", "qrst", content="alpha beta gamma delta"),
    ]
    return store, feed_rows


def _feed_row(offset, arrived_ms, row):
    return (offset, _ts(arrived_ms)) + tuple(row)


def write_feed(spark, folder, feed_rows, per_file):
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(feed_rows), per_file):
        chunk = [_feed_row(*r) for r in feed_rows[i:i + per_file]]
        spark.createDataFrame(chunk, schemas.ARRIVAL).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/part{i:04d}")
        time.sleep(1.1)


def write_feed_files(spark, folder, feed_rows, per_file):
    """Feed as single files named in offset order, in one folder."""
    staging = folder + "_staging"
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(feed_rows), per_file):
        chunk = [_feed_row(*r) for r in feed_rows[i:i + per_file]]
        out = f"{staging}/{i:04d}"
        spark.createDataFrame(chunk, schemas.ARRIVAL).coalesce(1).write.mode("overwrite").parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.rename(f"{out}/{part}", f"{folder}/feed{i:04d}.parquet")
        time.sleep(1.1)


def brute_force(spark, store, feed_rows):
    firsts = {}
    for offset, arrived, row in sorted(feed_rows):
        firsts.setdefault(row[0], (arrived, row))
    stored = {}
    for t in sorted({a for a, _ in firsts.values()}):
        rows = [r for r in store]
        rows += [r for a, r in firsts.values() if a <= t]
        rows = [r[:7] + ([],) if r[0] in stored else r for r in rows]
        df = spark.createDataFrame(rows, schemas.RAW_ARTICLE)
        for r in plan.recommend(plan.prepare(df, t)).collect():
            stored.setdefault(r.anchor_id, {})[r.rank] = (r.candidate_id, round(r.score, 9))
    return {(a, k): v for a, items in stored.items() for k, v in items.items()}


def _as_dict(df):
    return {(r.anchor_id, r.rank): (r.candidate_id, round(r.score, 9)) for r in df.collect()}


def test_near_duplicate_stream(spark, scratch_dir):
    store, feed_rows = scenario()
    spark.createDataFrame(store, schemas.RAW_ARTICLE).write.parquet(f"{scratch_dir}/store")
    write_feed_files(spark, f"{scratch_dir}/feed", feed_rows, 3)
    out = near_duplicates.run_near_duplicate_stream(
        spark, f"{scratch_dir}/store", f"{scratch_dir}/feed", f"{scratch_dir}/w",
        feed_pattern="*.parquet", max_files_per_trigger=1)
    got = {(r.arrival_id, r.match_id): r.distance for r in out.collect()}
    # F8 repeats S3's content exactly; arrivals with equal bodies ("x" * 100)
    # match only earlier arrivals and stored rows.
    assert got[("F8", "S3")] == 0
    firsts = {}
    for offset, _, row in sorted(feed_rows):
        firsts.setdefault(row[0], offset)
    for (a, m), d in got.items():
        assert d <= 3 and a != m
        assert m not in firsts or firsts[m] < firsts[a]
    assert ("F2", "F1") in got and ("F1", "F2") not in got


def test_merge_stream_equals_batch_merge(spark, scratch_dir):
    from newsloom.operators import store as store_ops
    from newsloom.streaming import merge
    store_rows, feed_rows = scenario()
    store_rows = store_rows + [article("F3", 10, tags="zz", rec_list=[("S1", [1], "NEWS", 9.0)])]
    spark.createDataFrame(store_rows, schemas.RAW_ARTICLE).write.parquet(f"{scratch_dir}/store")
    folder = f"{scratch_dir}/feed"
    write_feed_files(spark, folder, feed_rows[:5], 2)
    merge.run_merge_stream(spark, f"{scratch_dir}/store", folder, f"{scratch_dir}/w",
                           "*.parquet", 1)
    staging = f"{scratch_dir}/more"
    write_feed_files(spark, staging, feed_rows[5:], 3)
    for name in sorted(os.listdir(staging)):
        if name.endswith(".parquet"):
            os.rename(f"{staging}/{name}", f"{folder}/z{name}")
    got = merge.run_merge_stream(spark, f"{scratch_dir}/store", folder, f"{scratch_dir}/w",
                                 "*.parquet", 1)
    feed = spark.createDataFrame([_feed_row(*r) for r in feed_rows], schemas.ARRIVAL)
    want = store_ops.merge_arrivals(
        store_ops.distinct_articles(spark.createDataFrame(store_rows, schemas.RAW_ARTICLE)), feed)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r["_id"]: r.recList for r in got.collect()}["F3"][0].newsId == "S1"


def test_merge_keeps_the_newest_delivery_across_files(spark, scratch_dir):
    from newsloom.streaming import merge
    spark.createDataFrame([article("A", tags="a")], schemas.RAW_ARTICLE).write.parquet(f"{scratch_dir}/store")
    late_copy = [(9, T0, article("A", content="newest")), (3, T0, article("A", content="older")),
                 (4, T0, article("B", content="only"))]
    write_feed_files(spark, f"{scratch_dir}/feed", late_copy, 1)
    out = merge.run_merge_stream(spark, f"{scratch_dir}/store", f"{scratch_dir}/feed", f"{scratch_dir}/w", "*.parquet", 1)
    assert sorted((r["_id"], r.content) for r in out.collect()) == [("A", "newest"), ("B", "only")]


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir", "sf_small"])
def test_recommend_stream_on_sample_equals_python_rules(spark, request, folder):
    from newsloom import jobs
    from tests import pyref
    data_dir = request.getfixturevalue(folder)
    want = {(a, rank): (c, round(s, 9)) for a, items in pyref.stream_lists(data_dir).items()
            for rank, c, s in items}
    got = _as_dict(jobs.recommend_stream(spark, data_dir))
    assert got == want and want


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_near_duplicate_stream_on_sample_equals_brute_force(spark, request, folder):
    from newsloom import jobs
    from newsloom.operators import fingerprints, store as store_ops
    from newsloom.sources.readers import read_named
    data_dir = request.getfixturevalue(folder)
    firsts = store_ops.first_deliveries(read_named(spark, data_dir, "arrivals"))
    docs = (read_named(spark, data_dir, "articles").select(F.col("_id").alias("id"), "content")
            .unionByName(firsts.select(F.col("_id").alias("id"), "content")))
    prints = {r.id: r.fingerprint for r in fingerprints.simhash_fingerprints(
        fingerprints.with_token_hashes(fingerprints.term_counts(docs))).collect()}
    offsets = {r["_id"]: r.offset for r in firsts.collect()}
    stored = {r["_id"] for r in read_named(spark, data_dir, "articles").select("_id").collect()}
    want = {}
    for a, off in offsets.items():
        if a not in prints:
            continue
        for m, fp in prints.items():
            if m == a or (m in offsets and offsets[m] >= off and m not in stored):
                continue
            d = bin((prints[a] ^ fp) & (2**64 - 1)).count("1")
            if d <= 3:
                want[(a, m)] = d
    got = {(r.arrival_id, r.match_id): r.distance
           for r in jobs.near_duplicate_stream(spark, data_dir).collect()}
    assert got == want
