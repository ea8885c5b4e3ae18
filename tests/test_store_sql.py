"""Scan, store, feed, sentence-index and data-quality jobs against their SQL."""

from __future__ import annotations

import pytest

from newsloom import jobs
from newsloom.operators import store_sql as sql
from tests.compare import assert_same, json_value

CASES = {
    "read_articles": sql.READ_ARTICLES,
    "within_lookback": sql.WITHIN_LOOKBACK,
    "eligible_articles": sql.ELIGIBLE_ARTICLES,
    "parse_tags": sql.PARSE_TAGS,
    "merge_arrivals": sql.MERGE_ARRIVALS,
    "deduplicate_arrivals": sql.DEDUPLICATE_ARRIVALS,
    "late_arrivals": sql.LATE_ARRIVALS,
    "update_sentence_index": sql.UPDATE_SENTENCE_INDEX,
    "sentence_index_stream": sql.SENTENCE_INDEX_STREAM,
    "approx_distinct_sentences": sql.APPROX_DISTINCT_SENTENCES,
    "validate_articles": sql.VALIDATE_ARTICLES,
    "audit_stored_lists": sql.AUDIT_STORED_LISTS,
}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_store_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), CASES[name], data_dir)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_replayed_messages_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(jobs.replay_messages(spark, data_dir), sql.REPLAY_MESSAGES, data_dir,
                transform=lambda r: (r[0], json_value(r[1])))
