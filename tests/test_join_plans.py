"""Joins on rows made by explode aren't broadcast, however small their input looks."""

from __future__ import annotations

import random

from newsloom.operators import fingerprints


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_keys_of_fingerprints_are_shuffled(spark):
    values = spark.createDataFrame([(i << 40,) for i in range(50)], "fp long")
    near = fingerprints.near_values(values, 3)
    assert "BroadcastHashJoin" not in _plan(near)
    brute = {(a << 40, b << 40) for a in range(50) for b in range(a + 1, 50) if (a ^ b).bit_count() <= 3}
    assert {(r.fp_l, r.fp_r) for r in near.collect()} == brute
