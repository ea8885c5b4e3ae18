"""DuckDB SQL stating what the store, feed, sentence-index and data-quality
jobs return, over the raw tables registered under their own names."""

from __future__ import annotations

from newsloom.plans.recommend_sql import AS_OF_MS, FRESH_MS, LOOKBACK_MS, TAGS_EXPR

_ARTICLE = "gmtCreated, newsType, debugInfo, categoryIds, content, pubtime, recList"

READ_ARTICLES = f"""
SELECT _id AS id, gmtCreated AS created_ms, newsType AS kind, debugInfo.tags AS tags_json,
       categoryIds AS category_ids, content, pubtime AS pubtime_ms,
       list_transform(recList, lambda r: {{'id': r.newsId, 'category_ids': r.categoryIds,
                                           'kind': r.newsType, 'score': r.score}}) AS recommendations
FROM (SELECT DISTINCT ON (_id) * FROM articles ORDER BY _id)
WHERE gmtCreated > {AS_OF_MS - LOOKBACK_MS}"""

WITHIN_LOOKBACK = f"""
SELECT DISTINCT _id, gmtCreated FROM articles WHERE gmtCreated > {AS_OF_MS - LOOKBACK_MS}"""

ELIGIBLE_ARTICLES = """
SELECT DISTINCT _id, newsType FROM articles
WHERE newsType = 'NEWS' AND debugInfo.tags IS NOT NULL"""

PARSE_TAGS = f"""
SELECT _id, {TAGS_EXPR} AS tags, categoryIds, newsType
FROM (SELECT DISTINCT ON (_id) * FROM articles ORDER BY _id)"""

MERGE_ARRIVALS = f"""
WITH latest AS (
  SELECT * FROM arrivals QUALIFY row_number() OVER (PARTITION BY _id ORDER BY "offset" DESC) = 1),
store AS (SELECT DISTINCT ON (_id) * FROM articles ORDER BY _id)
SELECT _id, l.gmtCreated, l.newsType, l.debugInfo, l.categoryIds, l.content, l.pubtime,
       coalesce(s.recList, l.recList) AS recList
FROM latest l LEFT JOIN store s USING (_id)
UNION ALL
SELECT _id, {_ARTICLE} FROM store WHERE _id NOT IN (SELECT _id FROM arrivals)"""

DEDUPLICATE_ARRIVALS = """
SELECT _id, "offset", arrived_at, gmtCreated FROM arrivals
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY "offset") = 1"""

LATE_ARRIVALS = f"""
WITH firsts AS (
  SELECT * FROM arrivals QUALIFY row_number() OVER (PARTITION BY _id ORDER BY "offset") = 1)
SELECT _id, gmtCreated, arrived_at, epoch_ms(arrived_at) - gmtCreated AS lateness_ms
FROM firsts
WHERE gmtCreated IS NOT NULL AND epoch_ms(arrived_at) - gmtCreated > {FRESH_MS}"""

_SENTENCES = """
WITH occ AS (
  SELECT index, e.sentence AS sentence, e.timeStamp AS timeStamp, e.newsId AS newsId,
         e.srcLink AS srcLink, 0 AS src
  FROM (SELECT index, unnest(sentences) AS e FROM sentence_index)
  UNION ALL
  SELECT index, sentence, timeStamp, newsId, srcLink, 1 FROM sightings WHERE sentence IS NOT NULL),
merged AS (
  SELECT index, sentence, timeStamp, newsId, srcLink FROM occ
  QUALIFY row_number() OVER (PARTITION BY index, sentence
                             ORDER BY timeStamp DESC NULLS LAST, src DESC,
                                      newsId DESC NULLS LAST, srcLink DESC NULLS LAST) = 1)"""

UPDATE_SENTENCE_INDEX = _SENTENCES + " SELECT * FROM merged"

SENTENCE_INDEX_STREAM = UPDATE_SENTENCE_INDEX

APPROX_DISTINCT_SENTENCES = _SENTENCES + """
SELECT index, count(*)::DOUBLE AS distinct_estimate FROM merged GROUP BY index"""

REPLAY_MESSAGES = """
WITH store AS (SELECT DISTINCT ON (_id) * FROM articles ORDER BY _id)
SELECT _id AS key, to_json({'newsId': _id, 'recList': recList})::VARCHAR AS value
FROM store WHERE _id IN (SELECT newsId FROM replay_ids) AND len(recList) > 0"""

DEDUPLICATED = "(SELECT DISTINCT ON (_id) * FROM articles ORDER BY _id)"

VALIDATE_ARTICLES = f"""
WITH bad AS (
  SELECT _id, 'no_time' AS reason FROM articles WHERE gmtCreated IS NULL
  UNION SELECT _id, 'no_type' FROM articles WHERE newsType IS NULL
  UNION SELECT _id, 'bad_tags' FROM articles
        WHERE debugInfo.tags IS NOT NULL AND ({TAGS_EXPR}) IS NULL
  UNION SELECT _id, 'no_content' FROM articles WHERE content IS NULL
  UNION SELECT _id, 'repeated' FROM articles GROUP BY _id HAVING count(*) > 1)
SELECT DISTINCT _id, reason FROM bad"""

AUDIT_STORED_LISTS = """
WITH lists AS (SELECT DISTINCT ON (_id) _id, recList FROM articles WHERE len(recList) > 0 ORDER BY _id),
items AS (SELECT _id, generate_subscripts(recList, 1) AS i, unnest(recList) AS it FROM lists),
flat AS (SELECT _id, i, it.newsId AS nid, it.score AS score FROM items),
problems AS (
  SELECT _id, 'too_long' AS problem FROM lists WHERE len(recList) > 10
  UNION SELECT _id, 'unknown_item' FROM flat
        WHERE nid IS NULL OR nid NOT IN (SELECT _id FROM articles)
  UNION SELECT _id, 'self_item' FROM flat WHERE nid = _id
  UNION SELECT _id, 'repeated_item' FROM flat GROUP BY _id, nid HAVING count(*) > 1
  UNION SELECT a._id, 'unordered' FROM flat a JOIN flat b ON a._id = b._id AND b.i = a.i + 1
        WHERE b.score > a.score
  UNION SELECT _id, 'out_of_band' FROM flat WHERE score IS NULL OR score < 2.9 OR score > 60.1)
SELECT DISTINCT _id, problem FROM problems"""
