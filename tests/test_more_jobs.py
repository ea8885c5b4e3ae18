"""Backfill, the approximate tag index, run exports and the sentence-index
stream, checked against brute force, exact results or round trips."""

from __future__ import annotations

import os
import random
import time

from pyspark.sql import functions as F

from newsloom import jobs
from newsloom.config import DEFAULTS
from newsloom.plans import recommend as plan, tag_index
from newsloom.sources import schemas
from newsloom.streaming import sentences
from tests.builders import AS_OF, MIN, article

DAY_MIN = 24 * 60


def backfill_rows():
    rng = random.Random(5)
    vocab = list("abcdefghij")
    rows = []
    for i in range(24):
        age = rng.choice([1, 2, 3, 10, 19, 20, 21, 30, 40]) * DAY_MIN + rng.randint(0, 600)
        tags = rng.sample(vocab, rng.randint(2, 5))
        listed = [] if i % 7 == 0 else None
        cats = (38,) if i % 11 == 5 else (1,)
        rows.append(article(f"b{i:02d}", age, tags=tags, cats=cats, rec_list=listed))
    rows.append(article("SP-9", 2 * DAY_MIN, tags="abc"))
    rows.append(article("nt", None, tags="abc"))
    return rows


def test_approx_similar_articles_recall(spark, sf_small):
    raw = spark.read.schema(schemas.RAW_ARTICLE).parquet(f"{sf_small}/articles.parquet")
    found = {(r.left_id, r.right_id): r.score
             for r in tag_index.approx_similar_articles(raw, AS_OF, DEFAULTS).collect()}
    inputs = plan.prepare(raw, AS_OF)
    tags = {r.id: set(r.tags) for r in inputs.corpus.select("id", "tags").collect() if r.tags}
    ids = sorted(tags)
    exact = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(tags[a] & tags[b])
            if shared:
                score = 100.0 * shared / len(tags[a] | tags[b])
                if score > 75:
                    exact[(a, b)] = score
    assert exact, "the sample should hold near-duplicate tag sets"
    assert set(found) <= set(exact)
    assert all(abs(found[k] - exact[k]) < 1e-9 for k in found)
    assert len(found) >= 0.95 * len(exact)


def test_written_pairs_read_back(spark, sf_tiny):
    written = jobs.write_scored_pairs(spark, sf_tiny)
    pruned = jobs.prune_pairs(spark, sf_tiny).withColumn("run", F.lit(AS_OF).cast("bigint"))
    a = sorted(map(tuple, written.collect()))
    b = sorted(map(tuple, pruned.select("run", "anchor_id", "candidate_id", "score").collect()))
    assert a == b


def test_sentence_stream_batches_and_restart(spark, sf_tiny, scratch_dir):
    sightings = spark.read.schema(schemas.SIGHTING).parquet(f"{sf_tiny}/sightings.parquet")
    rows = sightings.collect()
    folder = f"{scratch_dir}/sightings"
    os.makedirs(folder)

    def drop_files(part, start):
        staging = f"{scratch_dir}/stage{start}"
        chunks = [part[i:i + 60] for i in range(0, len(part), 60)]
        for k, chunk in enumerate(chunks):
            out = f"{staging}/{k}"
            spark.createDataFrame(chunk, schemas.SIGHTING).coalesce(1).write.parquet(out)
            name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
            os.rename(f"{out}/{name}", f"{folder}/s{start + k:04d}.parquet")
            time.sleep(1.1)
        return len(chunks)

    half = len(rows) // 2
    n = drop_files(rows[:half], 0)
    index_path = f"{sf_tiny}/sentence_index.parquet"
    work = f"{scratch_dir}/work"
    sentences.run_sentence_index_stream(spark, index_path, folder, work, "*.parquet", 1)
    drop_files(rows[half:] + rows[:10], n)   # the repeated sightings change nothing
    out = sentences.run_sentence_index_stream(spark, index_path, folder, work, "*.parquet", 1)
    want = jobs.update_sentence_index(spark, sf_tiny)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))
