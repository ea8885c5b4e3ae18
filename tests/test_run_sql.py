"""The recommendation and demotion jobs against their SQL statements, over
the small sample and the odd-rows sample (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from newsloom import jobs
from newsloom.plans import recommend_sql as sql
from tests.compare import assert_same, json_value

CASES = {
    "select_anchors": sql.SELECT_ANCHORS,
    "tag_similarity_join": sql.TAG_SIMILARITY_JOIN,
    "drop_self_pairs": sql.DROP_SELF_PAIRS,
    "drop_reserved_ids": sql.DROP_RESERVED_IDS,
    "prune_pairs": sql.PRUNE_PAIRS,
    "score_band": sql.SCORE_BAND,
    "drop_blocked_categories": sql.DROP_BLOCKED_CATEGORIES,
    "top_candidates": sql.TOP_CANDIDATES,
    "diversify": sql.DIVERSIFY,
    "recommend": sql.RECOMMEND,
    "recommend_short_window": sql.RECOMMEND_SHORT_WINDOW,
    "attach_content_lengths": sql.ATTACH_CONTENT_LENGTHS,
    "duplicate_pairs": sql.DUPLICATE_PAIRS,
    "duplicate_losers": sql.DUPLICATE_LOSERS,
    "collect_recommendations": sql.COLLECT_RECOMMENDATIONS,
    "ranked_pairs": sql.RANKED_PAIRS,
    "pair_branch_counts": sql.PAIR_BRANCH_COUNTS,
    "run_report": sql.RUN_REPORT,
    "append_recommendations": sql.APPEND_RECOMMENDATIONS,
    "apply_demotions": sql.APPLY_DEMOTIONS,
    "refresh_articles": sql.REFRESH_ARTICLES,
    "export_articles": sql.EXPORT_ARTICLES,
    "tag_popularity": sql.TAG_POPULARITY,
    "refresh_after_merge": sql.REFRESH_AFTER_MERGE,
}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, CASES[name], data_dir)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_messages_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = jobs.publish_messages(spark, data_dir)
    assert_same(df, sql.PUBLISH_MESSAGES, data_dir,
                transform=lambda r: (r[0], json_value(r[1])))
