"""A store kept by day: what a run writes and reads, and what a failed one leaves behind."""

from __future__ import annotations

import os

import pytest

from newsloom.functions.markup import rewrite_tag
from newsloom.plans.refresh import refresh_days
from newsloom.sources import schemas
from newsloom.sources.day_store import DayStore
from tests.builders import AS_OF, article

DAY_MIN = 24 * 60


@pytest.fixture()
def articles(spark, scratch_dir):
    rows = [article(f"old{k}", age_min=k * DAY_MIN + 60, tags=("a", f"t{k}"), rec_list=[]) for k in range(30)]
    rows += [article("new", age_min=5, tags=("a", "b")), article("twin", age_min=2 * DAY_MIN + 5, tags=("x", "y"), rec_list=[]),
             article("fresh", age_min=6, tags=("x", "y"), length=900), article("undated", age_min=None)]
    store = DayStore(spark, f"{scratch_dir}/store")
    store.fill(spark.createDataFrame(rows, schemas.RAW_ARTICLE))
    return store


def folders(store):
    return {f"{day}/{version}" for day in os.listdir(f"{store.path}/rows") if day.startswith("day=")
            for version in os.listdir(f"{store.path}/rows/{day}")}


def test_refresh_writes_only_changed_days(articles, scratch_dir):
    before, rows = folders(articles), {r["_id"]: r for r in articles.articles().collect()}
    assert len(rows) == 34
    result = refresh_days(articles, f"{scratch_dir}/w1", AS_OF)
    today, twin = AS_OF // 86_400_000 - 1, (AS_OF - (2 * DAY_MIN + 5) * 60_000) // 86_400_000
    assert folders(articles) - before == {f"day={today}/version=1", f"day={twin}/version=1"}
    after = {r["_id"]: r for r in result.store.collect()}
    assert after["new"]["recList"] and after["twin"]["pubtime"] == AS_OF - 7 * 86_400_000
    changed = {i for i in rows if rows[i] != after[i]}
    assert changed == {"new", "twin"} and after.keys() == rows.keys()
    again = {r["_id"]: r for r in refresh_days(articles, f"{scratch_dir}/w2", AS_OF).store.collect()}
    assert again == after


def test_reads_only_the_days_of_the_lookback(articles):
    recent = articles.read_articles(AS_OF, 3 * 86_400_000)
    assert {r["id"] for r in recent.collect()} == {"old0", "old1", "old2", "new", "twin", "fresh"}
    first = AS_OF // 86_400_000 - 3
    days = {int(f.split("day=")[1].split("/")[0]) for f in recent.inputFiles()}
    assert days and min(days) >= first


def test_failed_run_leaves_the_store_as_it_was(spark, articles, monkeypatch):
    before = sorted(map(str, articles.articles().collect()))

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr("newsloom.sources.day_store.write_run_partition", fail)
    ids = spark.createDataFrame([("new",), ("old7",)], "_id string")
    blank = lambda rows: rows.withColumn("content", rows["newsType"])
    with pytest.raises(OSError):
        articles.update(ids, blank)
    assert sorted(map(str, articles.articles().collect())) == before
    monkeypatch.undo()
    assert len(articles.update(ids, blank)) == 2
    assert articles.articles().where("content = 'NEWS'").count() == 4
    assert articles.update(ids.limit(0), blank) == []


def test_no_articles(spark, scratch_dir):
    store = DayStore(spark, f"{scratch_dir}/empty")
    assert store.articles().count() == 0
    store.fill(store.articles())
    assert store.articles().count() == 0
    store.fill(spark.createDataFrame([article("a"), article("b", age_min=None)], schemas.RAW_ARTICLE))
    store.fill(spark.createDataFrame([article("c")], schemas.RAW_ARTICLE))
    assert [r["_id"] for r in store.articles().collect()] == ["c"]


def test_control_characters_are_no_tags(spark):
    html = ["\x01a\x02", '\x01<b\x01><img src="u\x01v">\x01=', "<img x><img src=\"a\">"]
    rows = spark.createDataFrame([(h,) for h in html], "html string")
    assert [r[0] for r in rows.select(rewrite_tag(rows["html"])).collect()] == [
        "\x01a\x02", "\x01<b\x01>[img]u\x01v[/img]\x01=", "[img]a[/img]"]
