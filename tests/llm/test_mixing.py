"""Mixing: targets by repeated resharing, totals near them, and no row dropped."""

from __future__ import annotations

import random

import pytest

from newsloom.llm.mixing import document_mix, mix, mixed_documents, source_targets


def reshared(sizes):
    """Targets worked out step by step; ``sizes`` in the order of the sources."""
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    target, full = [0.0] * len(sizes), set()
    while True:
        left = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in full)
        rivals = sum(w for i, w in enumerate(weights) if i not in full) or 1
        target = [2.0 * s if i in full else left * weights[i] / rivals for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(target) if t > 2 * sizes[i] and i not in full}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 500, 3, 80, 0, 9000, 40], [7], [0, 0]])
def test_targets(spark, sizes):
    rows = [(i, f"s{i}" if i < len(sizes) - 1 else None, s) for i, s in enumerate(sizes)]
    got = {r["source"]: r["target"] for r in source_targets(
        spark.createDataFrame(rows, "key long, source string, size long")).collect()}
    assert [got[r[1]] for r in rows] == pytest.approx(reshared(sizes))


def documents(spark):
    rng = random.Random(4)
    rows = [(i if i % 50 else None, "w " * rng.randrange(1, 60) if i % 41 else None,
             rng.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(3000)] + [(7, "same text", "a", 1)] * 300
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")


def test_mix_comes_near_its_targets(spark):
    docs = documents(spark)
    rows = document_mix(docs).collect()
    assert len(rows) == 3300
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    assert len(by_source) == 4
    for (_, target), taken in by_source.items():
        assert abs(sum(taken) - target) <= 60
    again = document_mix(docs.repartition(9)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    whole = mixed_documents(docs)
    assert whole.columns == docs.columns
    assert abs(sum(len((r["text"] or "").split()) for r in whole.collect()) - sum(r["taken"] for r in rows)) <= 300


def test_many_blocks_keep_totals(spark):
    rng = random.Random(9)
    sized = spark.createDataFrame([(i, "ab"[i % 2], rng.randrange(1, 90)) for i in range(2000)],
                                  "key long, source string, size long")
    rows = mix(sized, block_rows=30).collect()
    assert sorted(r["key"] for r in rows) == list(range(2000))
    for target in {r["target"] for r in rows}:
        own = [r for r in rows if r["target"] == target]
        share = target / own[0]["source_size"]
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= 90
        assert abs(sum(r["copies"] for r in own) - share * len(own)) <= 2


def test_very_long_documents(spark):
    # Half of the words of a, b and c are in one document each; d has few documents at all.
    rows = [("abc"[i % 3], 100) for i in range(3000)] + [(source, 100_000) for source in "abc"]
    rows += [("d", size) for size in (5000, 900, 800, 30, 20, 9, 7, 5, 3, 2, 1, 0)]
    got = mix(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "key long, source string, size long")).collect()
    assert sorted(r["key"] for r in got) == list(range(len(rows)))
    assert {r["copies"] for r in got} <= {0, 1, 2}
    for source in "abcd":
        own = [r for r in got if rows[r["key"]][0] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 100


def test_empty_table(spark):
    docs = documents(spark).limit(0)
    assert document_mix(docs).count() == mixed_documents(docs).count() == 0
