"""Sharding: a true permutation, equal shards, and a way back."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsloom.llm.shards import Permutation, document_shards


def test_permutation_round_trip(spark):
    for size in (1, 2, 3, 16, 17, 1000, 9973):
        order = Permutation(spark, size, seed=3)
        rows = spark.range(size).withColumn("place", order.place(F.col("id"))).withColumn(
            "back", order.row(F.col("place"))).collect()
        assert sorted(r["place"] for r in rows) == list(range(size))
        assert all(r["back"] == r["id"] for r in rows)
    assert sum(r["place"] == r["id"] for r in rows) < 10


def test_shards(spark):
    rows = [(i // 2 if i % 9 else None, "é" * (i % 5) if i % 7 else None, "x") for i in range(700)] + [(5, "same", "x")] * 400
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    got = document_shards(docs).collect()
    assert len(got) == 1100
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(r["size"] == 1 and r["text_crc32"] == 0 for r in got if r["size"] == 1)
    again = document_shards(docs.repartition(13)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)
    assert document_shards(docs.limit(0)).count() == 0
