"""Feeds stored as a folder of part files, and markup and tag fields at their edges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from newsloom import jobs
from newsloom.functions.articles import tag_list
from newsloom.functions.markup import image_source_list, rewrite_tag


@pytest.mark.parametrize("job", ["merge_arrivals", "recommend_stream", "near_duplicate_stream", "sentence_index_stream",
                                 "demote_stream"])
def test_folder_gives_what_a_single_file_gives(spark, sf_tiny, scratch_dir, job):
    for name in os.listdir(sf_tiny):
        if name not in ("arrivals.parquet", "sightings.parquet"):
            os.symlink(os.path.join(sf_tiny, name), os.path.join(scratch_dir, name))
    for name, order in (("arrivals", "offset"), ("sightings", "timeStamp")):
        (spark.read.parquet(f"{sf_tiny}/{name}.parquet").repartitionByRange(3, order)
         .write.parquet(f"{scratch_dir}/{name}.parquet"))
    one, parts = (getattr(jobs, job)(spark, folder).count() for folder in (sf_tiny, scratch_dir))
    assert one == parts > 0


def test_markup_edges(spark):
    # Deliberately broken tags, made up for the test.
    pages = ['<img src="u> x <b c="d">y', '<img alt="<img x" src="u"> t <b>z</b>', '<img src="a>b">', '<img a src="v" b>w']
    rows = spark.createDataFrame([(p,) for p in pages], "html string").select(
        rewrite_tag(F.col("html")), image_source_list(F.col("html"))).collect()
    assert [r[0] for r in rows] == [' x <b c="d">y', 'alt="<img x" [img]u[/img] t <b>z</b>', 'b">', "a [img]v[/img]w"]
    assert [r[1] for r in rows] == [[], ["u"], [], ["v"]]


def test_tag_fields_are_strict_json(spark):
    wrong = ["[{'a':1}]", '[{"a":NaN}]', '[{"a":1}]]', '[{"a":1}][{"b":2}]', '[{"a":1}] x ]', '[{"a":1}],"w":[]',
             '[{"a":1}]],[[{}]', "", None, "oops", '["a"]', '{"a":1}', "[null]"]
    right = {'[{"b":1,"a":"2"}, {"a":3}] ': ["a", "b"], "[]": [], "[{}]": []}
    rows = spark.createDataFrame([(t,) for t in [*wrong, *right]], "tags string").select(tag_list(F.col("tags"))).collect()
    assert [r[0] for r in rows] == [None] * len(wrong) + list(right.values())
