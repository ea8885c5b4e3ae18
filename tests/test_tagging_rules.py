"""Tags, categories and reprints on small hand-built rows with known results."""

from __future__ import annotations

import json

from newsloom.operators import reprints, tagging
from newsloom.sources import schemas
from tests.builders import article


def test_missing_tags_are_filled_and_existing_ones_stay(spark):
    rows = [article("A", tags="x"), article("B", raw_tags="oops"), ("C", 1, "NEWS", (None,), None, "t", 1, None),
            ("D", 1, "NEWS", None, None, "t", 1, None), ("E", 1, "NEWS", None, None, None, 1, None)]
    found = spark.createDataFrame([(i, r, t, w) for i in "ABCD" for r, t, w in ((2, "low", 0.5), (1, "top", 2.0))],
                                  "id string, rank int, tag string, weight double")
    out = {r["_id"]: r.debugInfo for r in
           tagging.fill_missing_tags(spark.createDataFrame(rows, schemas.RAW_ARTICLE), found).collect()}
    assert json.loads(out["A"].tags) == [{"x": 1}] and out["B"].tags == "oops" and out["E"] is None
    assert json.loads(out["C"].tags) == json.loads(out["D"].tags) == [{"top": 2.0}, {"low": 0.5}]


def test_smallest_category_wins_a_tie_and_unknown_tags_fall_back(spark):
    rows = [article("L1", tags="a", cats=(5,)), article("L2", tags="b", cats=(3,)),
            article("T1", tags="a", cats=None), article("T2", tags="ab", cats=()), article("T3", tags="z", cats=(None,)),
            article("T4", raw_tags="[]", cats=None)]
    tagged = tagging.tagged_articles(spark.createDataFrame(rows, schemas.RAW_ARTICLE))
    assert sorted(map(tuple, tagging.fill_categories(tagged).collect())) == [("T1", 5), ("T2", 3), ("T3", 3)]
    nothing_learned = tagged.where("id like 'T%'")
    assert tagging.fill_categories(nothing_learned).count() == 0
    assert tagging.category_tags(nothing_learned).count() == 0


def test_sentence_is_repeated_from_its_first_article(spark):
    seen = [("k", "s1", 5, "B", None), ("j", "s1", 5, "A", None), ("k", "s1", None, "C", None), ("k", "s1", 9, "C", None),
            ("k", "s2", None, "C", None), ("k", "s2", None, "A", None), ("k", None, 1, "C", None), ("k", "s1", 1, None, None)]
    out = reprints.trace_reprints(spark.createDataFrame(seen, schemas.SIGHTING))
    assert out.columns == ["news_id", "source_id", "sentences", "share"]
    assert sorted(map(tuple, out.collect())) == [("B", "A", 1, 1.0), ("C", "A", 1, 0.5)]
