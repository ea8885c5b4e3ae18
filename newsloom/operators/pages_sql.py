"""DuckDB SQL stating what the page-cleaning jobs return, over ``web_pages``.

Used by the tests to check the Spark jobs of the same names. Java's ``\\s``
(space, tab, newline, vertical tab, form feed, carriage return) is spelled
out, since DuckDB's ``\\s`` omits the vertical tab.
"""

from __future__ import annotations

WS = r"[\t\n\x0B\f\r ]"
IMG_WITH_SRC = "<" + WS + "*img" + WS + r'+([^>]*?)src="([^"]+)"[^>]*>'
IMG_ANY = "<" + WS + "*img" + WS + "+[^>]*>"


def _rewrite(col: str) -> str:
    return (f"regexp_replace(regexp_replace({col}, '{IMG_WITH_SRC}', '\\1[img]\\2[/img]', 'g'), "
            f"'{IMG_ANY}', '', 'g')")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '<[^>]*>', '', 'g')"


def _parens(col: str) -> str:
    return (f"regexp_replace(regexp_replace({col}, '\\([^)]*\\)', '', 'g'), "
            "'（[^）]*）', '', 'g')")


FLAG_MARKUP = """
SELECT page_id, coalesce(regexp_matches(html, '[<>"&]'), false) AS has_markup FROM web_pages"""

ESCAPE_MARKUP = """
SELECT page_id,
       replace(replace(replace(replace(html, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
               '"', '&quot;') AS escaped
FROM web_pages"""

STRIP_MARKUP = f"SELECT page_id, {_strip('html')} AS text FROM web_pages"

STRIP_TAG = f"""
SELECT page_id, regexp_replace(html, '<{WS}*p[^>]*>', '', 'g') AS text FROM web_pages"""

REWRITE_TAG = f"SELECT page_id, {_rewrite('html')} AS text FROM web_pages"

BLANK_BRACKETS = r"""
SELECT page_id, regexp_replace(html, '[\[\]#【】]', ' ', 'g') AS text FROM web_pages"""

NORMALIZE_TITLES = r"""
SELECT page_id,
       regexp_replace(html, '[\[\]#【】:：，。　\t\n\x0B\f\r A-Za-z0-9_一二三四五六七八九十百千万]', ' ', 'g')
         AS text
FROM web_pages"""

STRIP_PARENTHETICALS = f"SELECT page_id, {_parens('html')} AS text FROM web_pages"

CLEAN_PAGE_TEXT = f"SELECT page_id, {_parens(_strip(_rewrite('html')))} AS text FROM web_pages"

IMAGE_SOURCES = f"""
WITH found AS (
  SELECT page_id, regexp_extract_all(html, '{IMG_WITH_SRC}', 2) AS srcs
  FROM web_pages WHERE html IS NOT NULL)
SELECT page_id, (generate_subscripts(srcs, 1) - 1)::INT AS pos, unnest(srcs) AS src FROM found"""
