"""Tag, category, story, copy, site and page import jobs against their SQL statements."""

from __future__ import annotations

import pytest

from newsloom import jobs
from newsloom.operators import tagging_sql as sql
from newsloom.operators.fingerprints_sql import SHORTENED_COPIES
from newsloom.plans.recommend_sql import REFRESH_CHANGES, STORY_DIGEST
from newsloom.plans.thresholds_sql import DEMOTION_THRESHOLDS
from tests.compare import assert_same

CASES = {
    "extract_tags": sql.EXTRACT_TAGS,
    "category_tags": sql.CATEGORY_TAGS,
    "fill_categories": sql.FILL_CATEGORIES,
    "trace_reprints": sql.TRACE_REPRINTS,
    "import_pages": sql.IMPORT_PAGES,
    "story_digest": STORY_DIGEST,
    "trending_tags": sql.TRENDING_TAGS,
    "rank_sites": sql.RANK_SITES,
    "shortened_copies": SHORTENED_COPIES,
    "demotion_thresholds": DEMOTION_THRESHOLDS,
    "refresh_changes": REFRESH_CHANGES,
}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(getattr(jobs, name)(spark, data_dir), CASES[name], data_dir, digits=6) > 0
