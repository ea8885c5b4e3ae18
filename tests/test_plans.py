"""Plan shape checks: pushdown, pruning, no pair explosion, no Python UDF,
and results that do not depend on the number of partitions."""

from __future__ import annotations

import pytest

from newsloom import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["recommend", "tag_similarity_join", "duplicate_losers",
                                  "pair_branch_counts", "hamming_join", "simhash_fingerprints",
                                  "update_sentence_index", "merge_arrivals"])
def test_no_cartesian_or_python(spark, sf_tiny, name):
    text = _plan(getattr(jobs, name)(spark, sf_tiny))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in text, (name, bad)


def test_recommend_pushes_filters_and_skips_bodies(spark, sf_tiny):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = _plan(jobs.recommend(spark, sf_tiny))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "GreaterThan(gmtCreated," in text and "EqualTo(newsType,NEWS)" in text
    assert "content" not in text
    assert "WindowGroupLimit" in text


def test_results_do_not_depend_on_partitions(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.recommend(spark, sf_small).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        b = sorted(map(tuple, jobs.recommend(spark, sf_small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and a
