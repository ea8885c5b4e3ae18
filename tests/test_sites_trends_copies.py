"""Small made-up cases for site ranks, trends, shortened copies and store changes."""

from __future__ import annotations

from newsloom import jobs
from newsloom.config import DAY_MS
from newsloom.operators import  trends
from newsloom.plans import refresh
from newsloom.sources import schemas
from newsloom.sources.readers import read_named
from tests.compare import normalized

SIGHTINGS = "index string, sentence string, timeStamp bigint, newsId string, srcLink string"


def words(first: int, count: int) -> str:
    """Made-up words of letters alone, all different."""
    return " ".join("w" + "".join(chr(97 + int(d)) for d in str(i)) for i in range(first, first + count))


def test_changes_laid_over_the_store_give_the_refreshed_store(spark, odd_dir):
    changes = jobs.refresh_changes(spark, odd_dir)
    stored = read_named(spark, odd_dir, "articles").dropDuplicates(["_id"])
    assert 0 < changes.count()
    after = jobs.refresh_after_merge(spark, odd_dir).select(*schemas.RAW_ARTICLE_COLUMNS)
    laid = refresh.lay_over(stored, changes)
    assert normalized([tuple(r) for r in laid.collect()]) == normalized([tuple(r) for r in after.collect()])


def test_trends_need_a_week_to_compare_with(spark):
    day = lambda n: n * DAY_MS
    rows = [(day(0), ["a"]), (day(0), ["b"]), (day(7), ["a", "c"]), (day(7), ["a"]), (day(20), ["c"])]
    found = trends.trending_tags(spark.createDataFrame(rows, "created_ms long, tags array<string>")).collect()
    assert [(r["day"].isoformat(), r["rank"], r["tag"], r["articles"], r["expected"]) for r in sorted(found)] == [
        ("1970-01-08", 1, "a", 2, 1.0), ("1970-01-08", 2, "c", 1, 0.0)]
