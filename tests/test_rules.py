"""Hand-derived cases for every threshold and rule of the recommendation run."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from newsloom import jobs
from newsloom.config import DEFAULT_AS_OF_MS
from newsloom.functions.articles import tag_list, utf16_length
from tests.builders import AS_OF, article, write_articles

BACKDATED = AS_OF - 7 * 24 * 3600 * 1000


def end_to_end_rows():
    return [
        article("A", 5, tags="abcd", length=100),
        article("B", 60, tags="abcd", length=200),
        article("C", 60, tags="abc"),
        article("D", 60, tags="abce"),
        article("E", 60, tags="abcef"),
        article("F", 60, tags="aefg"),
        article("G", 60, tags="ad", cats=(38,)),
        article("H", 60, tags="abcd", cats=(78,)),
        article("N", 60, tags=("d", "x"), cats=None),
        article("O", 25920, tags="ad"),
        article("SP-1", 60, tags="ad"),
        article("V", 60, kind="VIDEO", tags="ad"),
        article("Z", 60, tags="z"),
    ]


def test_as_of_default():
    assert DEFAULT_AS_OF_MS == AS_OF


def test_end_to_end(spark, scratch_dir):
    folder = write_articles(spark, scratch_dir, end_to_end_rows())
    rec = jobs.recommend(spark, folder).orderBy("rank").collect()
    assert [(r.anchor_id, r.rank, r.candidate_id) for r in rec] == [
        ("A", 1, "D"), ("A", 2, "N"), ("A", 3, "F")]
    assert abs(rec[2].score - 100 * 1 / 7) < 1e-9
    div = jobs.diversify(spark, folder).orderBy("rank").collect()
    assert [r.orig_rank for r in div] == [1, 3, 4]
    losers = sorted(r.loser_id for r in jobs.duplicate_losers(spark, folder).collect())
    assert losers == ["A", "H"]
    messages = jobs.publish_messages(spark, folder).collect()
    assert len(messages) == 1 and messages[0].key == "A"
    value = json.loads(messages[0].value)
    assert [i["newsId"] for i in value["recList"]] == ["D", "N", "F"]
    store = {r["_id"]: r for r in jobs.refresh_articles(spark, folder).collect()}
    assert len(store) == 13
    assert store["A"].pubtime == BACKDATED and store["H"].pubtime == BACKDATED
    assert store["B"].pubtime == AS_OF - 60 * 60_000
    assert [i.newsId for i in store["A"].recList] == ["D", "N", "F"]
    assert all(store[k].recList is None for k in store if k != "A")


def test_refresh_twice_changes_nothing(spark, scratch_dir):
    from newsloom.plans.refresh import run_refresh
    folder = write_articles(spark, scratch_dir, end_to_end_rows())
    first = run_refresh(spark, f"{folder}/articles.parquet", f"{scratch_dir}/s1", f"{scratch_dir}/w1",
                        AS_OF)
    second = run_refresh(spark, f"{scratch_dir}/s1", f"{scratch_dir}/s2", f"{scratch_dir}/w2", AS_OF)
    a = sorted(map(str, first.store.collect()))
    b = sorted(map(str, second.store.collect()))
    assert a == b
    assert second.lists.count() == 0
    sent = "key string, value string"
    assert spark.read.schema(sent).json(f"{scratch_dir}/w1/messages").count() == 1
    assert spark.read.schema(sent).json(f"{scratch_dir}/w2/messages").count() == 0


def test_repeated_run_sends_its_messages_once(spark, scratch_dir):
    from newsloom.plans.refresh import run_refresh
    folder = write_articles(spark, scratch_dir, end_to_end_rows())
    for target in ("s1", "s2"):
        run_refresh(spark, f"{folder}/articles.parquet", f"{scratch_dir}/{target}", f"{scratch_dir}/w", AS_OF)
    assert spark.read.schema("key string, value string").json(f"{scratch_dir}/w/messages").count() == 1


def _pair_score(spark, folder, anchor="A", cand="B"):
    rows = jobs.tag_similarity_join(spark, folder).where(
        (F.col("anchor_id") == anchor) & (F.col("candidate_id") == cand)).collect()
    return rows[0].score if rows else None


def test_score_edges(spark, scratch_dir):
    # Anchor with 1000 tags; candidates share k of them and add none or more.
    base = [f"t{i:04d}" for i in range(1000)]
    rows = [
        article("A", 5, tags=base),
        article("B29", 60, tags=base[:29]),                       # 29 / 1000 = 2.9
        article("B601", 60, tags=base[:601]),                     # 601 / 1000 = 60.1
        article("Blow", 60, tags=base[:28]),                      # 2.8
        article("Bdup", 60, tags=base[:801]),                     # 80.1
    ]
    folder = write_articles(spark, scratch_dir, rows)
    band = {r.candidate_id: r.score for r in jobs.score_band(spark, folder).collect()}
    assert set(band) == {"B29", "B601"}
    assert band["B29"] == 2.9 and band["B601"] == 60.1
    counts = jobs.pair_branch_counts(spark, folder).collect()[0]
    assert (counts.n_low, counts.n_band, counts.n_mid, counts.n_dup) == (1, 2, 0, 1)


def test_no_refill_after_skip(spark, scratch_dir):
    rows = [article("A", 5, tags="abcd")]
    rows += [article(f"K{i}", 60, tags="ab") for i in range(10)]
    rows += [article("L", 60, tags="c")]
    folder = write_articles(spark, scratch_dir, rows)
    rec = jobs.recommend(spark, folder).collect()
    assert [(r.candidate_id, r.rank) for r in rec] == [("K0", 1)]


def _diverse_case(spark, folder, own_y: int):
    # X and Y share 49 tags; X has 25 more and Y has own_y more, so they score
    # 49 / (74 + own_y) * 100 against each other. The anchor holds all their
    # tags plus padding, so both land inside the recommendation band.
    common = [f"c{i}" for i in range(49)]
    x = common + [f"x{i}" for i in range(25)]
    y = common + [f"y{i}" for i in range(own_y)]
    anchor = common + x[49:] + y[49:] + [f"pad{i}" for i in range(150)]
    rows = [article("A", 5, tags=anchor), article("X", 60, tags=x), article("Y", 60, tags=y)]
    write_articles(spark, folder, rows)
    return {r.candidate_id for r in jobs.recommend(spark, folder).collect()}


def test_diversity_edges(spark, scratch_dir):
    assert _diverse_case(spark, f"{scratch_dir}/a", 26) == {"X", "Y"}   # 49 / 100: both kept
    assert _diverse_case(spark, f"{scratch_dir}/b", 24) == {"X"}        # 49 / 98 = 50: Y skipped


def test_mutual_demotion_and_fresh_edges(spark, scratch_dir):
    rows = [
        article("M1", 10, tags="mnop", length=50),
        article("M2", 10, tags="mnop", length=50),
        article("E35", 35, tags=("e", "35")),
        article("E36", 35 + 1 / 60_000, tags=("e", "36")),
        article("FUT", -1, tags=("f", "ut")),
        article("DONE", 5, tags=("d", "one"), rec_list=[]),
    ]
    folder = write_articles(spark, scratch_dir, rows)
    assert sorted(r.loser_id for r in jobs.duplicate_losers(spark, folder).collect()) == ["M1", "M2"]
    anchors = {r.anchor_id for r in jobs.select_anchors(spark, folder).collect()}
    assert anchors == {"M1", "M2", "E35", "FUT"}


def test_tag_parsing_edges(spark):
    # Malformed tag fields below are made up for the test.
    cases = {
        '[{"a":0.5},{"b":1,"c":"x"}]': ["a", "b", "c"],
        '[{"a":1},{"a":2}]': ["a"],
        "[]": [],
        "[{}]": [],
        "oops": None,
        '["a"]': None,
        '{"a":1}': None,
        "[null]": None,
        "": None,
        '[{"a":1}] junk': None,
        '[{"a":1},5]': None,
        ' [{"a":1,"a":2}]\n': ["a"],
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.tags for r in df.select("t", tag_list(F.col("t")).alias("tags")).collect()}
    assert got == cases


def test_repeated_tag_scores_once(spark, scratch_dir):
    rows = [article("A", 5, raw_tags='[{"a":1},{"a":2}]'), article("B", 60, raw_tags='[{"z":1}]')]
    folder = write_articles(spark, scratch_dir, rows)
    pairs = jobs.tag_similarity_join(spark, folder).collect()
    assert [(r.anchor_id, r.candidate_id, r.score) for r in pairs] == [("A", "A", 100.0)]


def test_utf16_length(spark):
    df = spark.createDataFrame([("a\U0001F600",), (None,), ("",)], "c string")
    assert [r.n for r in df.select(utf16_length(F.col("c")).alias("n")).collect()] == [3, 0, 0]


def test_hot_tag_is_dealt_over_buckets_on_both_sides(spark):
    from newsloom.config import RecommendParams
    from newsloom.operators import similarity
    # One tag on every third row of both sides.
    def rows(name, count):
        return spark.range(count).selectExpr(
            f"format_string('{name}%d', id) as id",
            "array(if(id % 3 = 0, 'hot', concat('t', id % 7)), concat('u', id % 5)) as tags")
    anchors, corpus = rows("a", 60), rows("c", 90)
    split = RecommendParams(broadcast_max_rows=0, rows_per_salt_bucket=8)
    plain, dealt = (sorted(map(tuple, similarity.tag_similarity_join(anchors, corpus, p).collect()))
                    for p in (RecommendParams(), split))
    assert plain == dealt and len(plain) > 600
    sides = [similarity._explode_side(df, f"{side}_id", f"{side}_n", [], [])
             for df, side in ((corpus, "candidate"), (anchors, "anchor"))]
    joined = similarity._salted_join(*sides, split, [])
    assert joined.where("tag = 'hot'").count() == 20 * 30
