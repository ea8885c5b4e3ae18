"""The tag join makes only the pairs that lists and demotions need, and all of those."""

from __future__ import annotations

import random

from newsloom.functions.overlaps import Wanted
from newsloom.operators import similarity

ROW = "id string, tags array<string>, blocked boolean, since long, until long"


def _articles(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(f"n{i:03d}", rng.sample("abcdefgh", rng.randrange(5)), rng.random() < 0.2, since := rng.randrange(9),
             since + rng.randrange(6)) for i in range(count)]


def test_wanted_pairs_equal_brute_force_over_blocks(spark):
    rows, wanted = _articles(90, 4), Wanted(3, 20.0, 60.0, 75.0)
    anchors = [r for r in rows if int(r[0][1:]) % 2]
    expected, best_of = set(), {}
    for a in anchors:
        best = []
        for c in rows:
            shared, met = len({*a[1]} & {*c[1]}), max(a[3], c[3])
            if a[0] == c[0] or not shared or met > min(a[4], c[4]):
                continue
            score = 100.0 * shared / (len(a[1]) + len(c[1]) - shared)
            if score > 75:
                expected.add((a[0], c[0], score))
            if 20 <= score <= 60 and not a[2] and not c[2]:
                best.append((met, -score, c[0]))
        best_of[a[0]] = {(c, -s) for m, s, c in sorted(best)[:3] if m == min(best)[0]}
    frame, some = spark.createDataFrame(rows, ROW), spark.createDataFrame(anchors, ROW)
    for blocks in ((1000, 1000), (7, 20)):
        found = {tuple(r) for r in similarity.block_tag_pairs(
            some, frame, wanted, anchor_block=blocks[0], corpus_block=blocks[1]).collect()}
        assert {p for p in found if p[2] > 75} == expected
        for anchor, best in best_of.items():
            assert best <= {(c, s) for a, c, s in found if a == anchor}
    whole = {tuple(r) for r in similarity.tag_similarity_join(some, frame, wanted=wanted).collect()}
    assert whole == expected | {(a, c, s) for a, best in best_of.items() for c, s in best}


def test_pairs_of_a_common_tag_do_not_grow_with_its_square(spark):
    rows = [(f"n{i:03d}", ["common", f"own{i}"], False) for i in range(200)]
    frame = spark.createDataFrame(rows, "id string, tags array<string>, blocked boolean")
    found = similarity.tag_similarity_join(frame, frame, wanted=Wanted(10, 2.9, 60.1, 75.0)).collect()
    assert len(found) == 200 * 10
    assert {r.candidate_id for r in found if r.anchor_id == "n150"} == {f"n{i:03d}" for i in range(10)}


def test_all_pairs_equal_brute_force_over_blocks(spark):
    rows = _articles(60, 7)
    frame = spark.createDataFrame(rows, ROW)
    expected = {(a[0], c[0], 100.0 * len({*a[1]} & {*c[1]}) / len({*a[1]} | {*c[1]}))
                for a in rows for c in rows if {*a[1]} & {*c[1]}}
    for blocks in ((1000, 1000), (7, 20)):
        found = similarity.block_tag_pairs(frame, frame, anchor_block=blocks[0], corpus_block=blocks[1]).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_a_group_may_lack_anchors_or_articles(spark):
    frame = spark.createDataFrame(_articles(9, 2), ROW)
    for some, others in ((frame, frame.limit(0)), (frame.limit(0), frame), (frame.limit(1), frame.limit(1))):
        for wanted in (None, Wanted(3, 2.9, 60.1, 75.0)):
            found = similarity.block_tag_pairs(some, others, wanted, anchor_block=2, corpus_block=2).collect()
            assert all(r.anchor_id == r.candidate_id for r in found)
