"""DuckDB SQL stating what the tag, category, reprint and page import jobs return."""

from __future__ import annotations

from newsloom.operators.fingerprints_sql import _DOCS, _PAGES, _STOP_FILTERED, _TERMS, _near, _prints
from newsloom.operators.pages_sql import CLEAN_PAGE_TEXT, IMAGE_SOURCES
from newsloom.plans.recommend_sql import TAGS_EXPR, UTF16_LEN

_RANKED = """
weighed AS (
  SELECT id, token AS tag, tf * ln(((SELECT count(DISTINCT id) FROM {kept}) + 1)::DOUBLE / (df + 1)) AS weight
  FROM {kept} JOIN (SELECT token, count(*) AS df FROM {kept} GROUP BY token) USING (token)
  WHERE df < (SELECT count(DISTINCT id) FROM {kept})),
ranked AS (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(weight, 6) DESC, tag)::INT AS rank, tag, weight
  FROM weighed QUALIFY rank <= 10)"""

EXTRACT_TAGS = ("WITH " + _TERMS.format(docs=_DOCS) + ", " + _STOP_FILTERED + "," + _RANKED.format(kept="kept")
                + " SELECT id, rank, tag, weight FROM ranked")

_LEARNED = f"""
WITH tagged AS (
  SELECT _id, {TAGS_EXPR} AS tags,
         list_distinct(list_filter(coalesce(categoryIds, []), lambda c: c IS NOT NULL)) AS cats
  FROM (SELECT DISTINCT ON (_id) * FROM articles ORDER BY _id)),
learned AS (SELECT * FROM tagged WHERE len(tags) > 0 AND len(cats) > 0),
per_category AS (SELECT category, count(*) AS r FROM (SELECT unnest(cats) AS category FROM learned) GROUP BY 1),
per_tag AS (SELECT tag, count(*) AS k FROM (SELECT unnest(tags) AS tag FROM learned) GROUP BY 1),
together AS (
  SELECT category, tag, count(*) AS articles
  FROM (SELECT category, unnest(tags) AS tag FROM (SELECT unnest(cats) AS category, tags FROM learned))
  GROUP BY 1, 2)"""

CATEGORY_TAGS = _LEARNED + """, total AS (SELECT count(*)::DOUBLE AS n FROM learned)
SELECT category, tag, articles, r * k / n AS expected,
       CASE WHEN r < n AND k < n
            THEN n * (articles * n - r * k) * (articles * n - r * k) / (r * k * (n - r) * (n - k)) END AS chi2
FROM together JOIN per_category USING (category) JOIN per_tag USING (tag) CROSS JOIN total"""

FILL_CATEGORIES = _LEARNED + """,
seen AS (SELECT category, sum(articles) AS s FROM together GROUP BY 1),
wanted AS (SELECT _id, tags FROM tagged WHERE len(tags) > 0 AND len(cats) = 0),
known AS (
  SELECT _id, tag FROM (SELECT _id, unnest(tags) AS tag FROM wanted) WHERE tag IN (SELECT tag FROM per_tag)),
scores AS (
  SELECT w._id, c.category,
         ln(c.r) + coalesce(sum(ln((coalesce(b.articles, 0) + 1)::DOUBLE / (s.s + (SELECT count(*) FROM per_tag))))
                            FILTER (k.tag IS NOT NULL), 0) AS score
  FROM wanted w CROSS JOIN per_category c JOIN seen s USING (category) LEFT JOIN known k ON k._id = w._id
  LEFT JOIN together b ON b.category = c.category AND b.tag = k.tag
  GROUP BY w._id, c.category, c.r)
SELECT _id, min(category) AS category
FROM (SELECT * FROM scores QUALIFY score >= max(score) OVER (PARTITION BY _id) - 1e-9) GROUP BY _id"""

TRACE_REPRINTS = """
WITH found AS (
  SELECT sentence, newsId, min("timeStamp") AS t FROM sightings
  WHERE sentence IS NOT NULL AND newsId IS NOT NULL GROUP BY ALL),
source AS (
  SELECT sentence, newsId AS source_id FROM found WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sentence ORDER BY t, newsId) = 1)
SELECT newsId AS news_id, source_id, count(*) AS sentences,
       count(*)::DOUBLE / (SELECT count(*) FROM found a WHERE a.newsId = f.newsId) AS share
FROM found f JOIN source USING (sentence) WHERE newsId <> source_id GROUP BY newsId, source_id"""

IMPORT_PAGES = ("WITH RECURSIVE " + _TERMS.format(docs=_PAGES) + ", " + _prints()
                + ", edges AS (" + _near("prints") + """),
links AS (SELECT left_id AS src, right_id AS dst FROM edges UNION SELECT right_id, left_id FROM edges),
reach(id, other) AS (
  SELECT id, id FROM prints UNION SELECT r.id, l.dst FROM reach r JOIN links l ON l.src = r.other),
grouped AS (SELECT id, min(other) AS g FROM reach GROUP BY id),
clean AS (""" + CLEAN_PAGE_TEXT + """),
chosen AS (
  SELECT g.id, c.text AS content, count(*) OVER (PARTITION BY g) AS copies
  FROM grouped g JOIN clean c ON c.page_id = g.id
  QUALIFY row_number() OVER (PARTITION BY g ORDER BY """ + UTF16_LEN.format(c="c.text") + """ DESC, g.id) = 1),
kept AS (SELECT * FROM terms WHERE id IN (SELECT id FROM chosen) AND token NOT IN (SELECT word FROM stop_words)),
""" + _RANKED.format(kept="kept") + """,
images AS (SELECT page_id, list(src ORDER BY pos) AS images FROM (""" + IMAGE_SOURCES + """) GROUP BY page_id),
tags AS (SELECT id, list(tag ORDER BY rank) AS tags FROM ranked GROUP BY id)
SELECT p.page_id, p.url, c.content, coalesce(i.images, []) AS images, coalesce(t.tags, []) AS tags, c.copies
FROM chosen c JOIN web_pages p ON p.page_id = c.id
LEFT JOIN images i ON i.page_id = c.id LEFT JOIN tags t ON t.id = c.id""")

TRENDING_TAGS = """
WITH tagged AS (
  SELECT DISTINCT ON (_id) _id, make_date(1970, 1, 1) + floor(gmtCreated / 86400000)::INT AS day, """ + TAGS_EXPR + """ AS tags
  FROM articles WHERE newsType = 'NEWS' AND gmtCreated IS NOT NULL ORDER BY _id),
dated AS (SELECT _id, day::DATE AS day, tags FROM tagged WHERE len(tags) > 0),
days AS (SELECT day, count(*) AS n FROM dated GROUP BY day),
weeks AS (
  SELECT d.day, d.n, sum(w.n)::BIGINT AS m FROM days d JOIN days w ON w.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL),
used AS (SELECT day, tag, count(*) AS a FROM (SELECT day, unnest(tags) AS tag FROM dated) GROUP BY ALL),
counted AS (
  SELECT u.day, u.tag, u.a, n, m, coalesce((SELECT sum(w.a) FROM used w
         WHERE w.tag = u.tag AND w.day BETWEEN u.day - 7 AND u.day - 1), 0)::BIGINT AS b
  FROM used u JOIN weeks USING (day)),
rated AS (
  SELECT *, n * b / m AS expected,
         (n + m)::DOUBLE * (a * (m - b) - b * (n - a))::DOUBLE ** 2 / (n::DOUBLE * m * (a + b) * (n + m - a - b)) AS chi2
  FROM counted WHERE a * m > n * b)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY round(chi2, 6) DESC, tag)::INT AS rank, tag,
       a AS articles, expected, chi2
FROM rated QUALIFY rank <= 10"""

# 200 steps bring the scores within 1e-14 of their limit.
RANK_SITES = """
WITH RECURSIVE found AS (
  SELECT sentence, site, min("timeStamp") AS t
  FROM (SELECT *, lower(regexp_extract(srcLink, '^.*?://([^/?#:]*)', 1, 's')) AS site FROM sightings)
  WHERE sentence IS NOT NULL AND site <> '' GROUP BY sentence, site),
origins AS (
  SELECT sentence, site AS origin FROM found WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sentence ORDER BY t, site) = 1),
links AS (
  SELECT site, origin, count(*) AS sentences FROM found JOIN origins USING (sentence) WHERE site <> origin GROUP BY ALL),
sites AS (
  SELECT site, coalesce((SELECT sum(sentences) FROM links l WHERE l.origin = f.site), 0)::BIGINT AS originated,
         coalesce((SELECT sum(sentences) FROM links l WHERE l.site = f.site), 0)::BIGINT AS repeated
  FROM (SELECT DISTINCT site FROM found) f),
-- Every pair of sites with the part of its score that one passes to the other.
parts AS (
  SELECT a.site AS giver, b.site AS taker,
         CASE WHEN a.repeated = 0 THEN 1.0::DOUBLE / (SELECT count(*) FROM sites)
              ELSE coalesce(l.sentences, 0)::DOUBLE / a.repeated END AS part
  FROM sites a CROSS JOIN sites b LEFT JOIN links l ON l.site = a.site AND l.origin = b.site),
steps(k, site, score) AS (
  SELECT 0, site, 1.0::DOUBLE / (SELECT count(*) FROM sites) FROM sites
  UNION ALL
  SELECT s.k + 1, p.taker, 0.15::DOUBLE / (SELECT count(*) FROM sites) + 0.85::DOUBLE * sum(p.part * s.score)
  FROM steps s JOIN parts p ON p.giver = s.site WHERE s.k < 200 GROUP BY s.k, p.taker)
SELECT site, score, originated, repeated FROM steps JOIN sites USING (site) WHERE k = 200"""
