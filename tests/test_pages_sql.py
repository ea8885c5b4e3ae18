"""Page-cleaning jobs against their SQL statements."""

from __future__ import annotations

import pytest

from newsloom import jobs
from newsloom.operators import pages_sql as sql
from tests.compare import assert_same

CASES = {
    "flag_markup": sql.FLAG_MARKUP,
    "escape_markup": sql.ESCAPE_MARKUP,
    "strip_markup": sql.STRIP_MARKUP,
    "strip_tag": sql.STRIP_TAG,
    "rewrite_tag": sql.REWRITE_TAG,
    "blank_brackets": sql.BLANK_BRACKETS,
    "normalize_titles": sql.NORMALIZE_TITLES,
    "strip_parentheticals": sql.STRIP_PARENTHETICALS,
    "clean_page_text": sql.CLEAN_PAGE_TEXT,
    "image_sources": sql.IMAGE_SOURCES,
}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_page_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), CASES[name], data_dir)
