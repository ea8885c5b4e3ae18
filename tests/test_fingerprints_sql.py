"""Token, SimHash and bit-distance jobs against their SQL statements."""

from __future__ import annotations

import pytest

from newsloom import jobs
from newsloom.operators import fingerprints_sql as sql
from tests.compare import assert_same

CASES = {
    "term_counts": sql.TERM_COUNTS,
    "hash_tokens": sql.HASH_TOKENS,
    "simhash_fingerprints": sql.SIMHASH_FINGERPRINTS,
    "remove_stop_words": sql.REMOVE_STOP_WORDS,
    "filtered_fingerprints": sql.FILTERED_FINGERPRINTS,
    "load_stop_words": sql.LOAD_STOP_WORDS,
    "article_near_duplicates": sql.ARTICLE_NEAR_DUPLICATES,
    "page_near_duplicates": sql.PAGE_NEAR_DUPLICATES,
    "verify_supplied_prints": sql.VERIFY_SUPPLIED_PRINTS,
    "fingerprint_distances": sql.FINGERPRINT_DISTANCES,
    "fingerprint_bands": sql.FINGERPRINT_BANDS,
    "hamming_join": sql.HAMMING_JOIN,
    "duplicate_clusters": sql.DUPLICATE_CLUSTERS,
    "cluster_demotions": sql.CLUSTER_DEMOTIONS,
}


@pytest.mark.parametrize("folder", ["sf_tiny", "sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_fingerprint_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), CASES[name], data_dir)
