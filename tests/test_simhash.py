"""Fingerprints made in a text's own row against those from term counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsloom.operators import fingerprints


def test_equals_fingerprints_of_term_counts(spark, monkeypatch):
    monkeypatch.setattr("newsloom.functions.simhash.VOTING_TOKENS", 50)
    texts = ["One two two THREE", "", None, "12 34 !!", "新闻 文章标题 Ünïcode ΣΑΣ İstanbul", "𐐀𐐁 𝒜bc emoji 😀 end", "x" * 300 + " y",
             " ".join(f"w{'abc'[k % 3] * (k % 7)} common" for k in range(500))]
    rows = [(f"id{k}", t) for k, t in enumerate(texts)] + [("id0", texts[0])] * 3 + [(None, "no id")]
    docs = spark.createDataFrame(rows, "id string, content string")
    plain = fingerprints.simhash_fingerprints(fingerprints.with_token_hashes(fingerprints.term_counts(docs)))
    key = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert key(fingerprints.text_fingerprints(docs)) == key(plain)
    assert len(key(plain)) == 6
    assert fingerprints.text_fingerprints(docs.limit(0)).count() == 0


def test_texts_are_read_once_and_tokens_stay_in_place(spark, scratch_dir):
    spark.createDataFrame([("a", "some text")], "id string, content string").write.parquet(f"{scratch_dir}/docs")
    prints = fingerprints.text_fingerprints(spark.read.parquet(f"{scratch_dir}/docs"))
    plan = prints._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1 and "hashpartitioning(id" in plan
    assert prints.select(F.col("fingerprint").isNotNull()).first()[0]
