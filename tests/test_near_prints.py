"""Near fingerprints are found without listing or shuffling all pairs."""

from __future__ import annotations

import random

from newsloom.operators import fingerprints


def _crowded(n: int, seed: int, bits: int) -> list[int]:
    """Values that differ only in their low ``bits``, so that very many agree on a lookup key."""
    rng = random.Random(seed)
    return sorted({(5 << 40) | rng.getrandbits(bits) for _ in range(n)})


def test_crowded_keys_are_cut_into_parts(spark):
    values = _crowded(400, 1, 20)
    rows = spark.createDataFrame([(f"i{n:03d}", v) for n, v in enumerate(values)], "id string, fingerprint long")
    got = fingerprints.hamming_join(rows, 3, part_rows=50)
    want = [(f"i{a:03d}", f"i{b:03d}", (values[a] ^ values[b]).bit_count())
            for a in range(len(values)) for b in range(a + 1, len(values)) if (values[a] ^ values[b]).bit_count() <= 3]
    assert sorted(map(tuple, got.collect())) == want


def test_clusters_need_few_links(spark):
    values = spark.createDataFrame([(v,) for v in _crowded(3000, 2, 10)], "fp long")
    pairs, links = fingerprints.near_values(values, 3), fingerprints.near_links(values, 3, part_rows=500)
    everyone = fingerprints.connected_components(pairs.toDF("left_id", "right_id", "distance"))
    assert sorted(fingerprints.connected_components(links).collect()) == sorted(everyone.collect())
    assert 4 * links.count() < pairs.count()


def test_pairs_are_not_shuffled(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 3)], "id string, fingerprint long")
    plan = fingerprints.hamming_join(rows, 3)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan[:plan.index("FlatMapGroupsInArrow")]
