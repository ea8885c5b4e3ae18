"""DuckDB SQL stating what the recommendation and demotion run returns.

Each constant is a complete query over the raw tables registered as views
under their own names (``articles`` here). The tests run it and compare the
result with the Spark job of the same name; the SQL is written for clarity,
not speed, and scores all pairs through a plain join on the shared tag.
"""

from __future__ import annotations

AS_OF_MS = 1706659200000
LOOKBACK_MS = 1555200000
SHORT_LOOKBACK_MS = 28800000
FRESH_MS = 2100000
BACKDATE_MS = 604800000

# Distinct tag keys of a JSON array of objects; null for anything else.
TAGS_EXPR = """
  CASE WHEN debugInfo.tags IS NOT NULL AND json_valid(debugInfo.tags)
        AND json_type(debugInfo.tags::JSON) = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(json_extract(debugInfo.tags::JSON, '$[*]'),
                                                  lambda e: json_type(e) = 'OBJECT')), true)
       THEN list_sort(list_distinct(flatten(list_transform(
                json_extract(debugInfo.tags::JSON, '$[*]'), lambda e: json_keys(e)))))
  END"""

# Content length in UTF-16 code units: code points plus one per astral character.
UTF16_LEN = ("coalesce(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')), 0)")

_RUN = """
WITH RECURSIVE {source_ctes}art AS (SELECT DISTINCT ON (_id) * FROM {source} ORDER BY _id),
corpus AS (
  SELECT _id AS id, gmtCreated AS created, newsType AS kind, categoryIds AS cats, recList,
         {tags} AS tags,
         coalesce(list_has_any(categoryIds, [38, 78]), false) AS blocked,
         {length} AS len
  FROM art
  WHERE newsType = 'NEWS' AND gmtCreated > {as_of} - {lookback} AND debugInfo.tags IS NOT NULL),
anchors AS (SELECT * FROM corpus WHERE recList IS NULL AND {as_of} - created <= {fresh}),
atag AS (SELECT id, len(tags) AS n, unnest(tags) AS tag FROM anchors),
ctag AS (SELECT id, len(tags) AS n, unnest(tags) AS tag FROM corpus),
pairs AS (
  SELECT a.id AS anchor_id, c.id AS candidate_id,
         100.0::DOUBLE * count(*) / (a.n + c.n - count(*)) AS score
  FROM atag a JOIN ctag c ON a.tag = c.tag
  GROUP BY a.id, c.id, a.n, c.n),
pruned AS (
  SELECT * FROM pairs
  WHERE anchor_id <> candidate_id AND NOT starts_with(anchor_id, 'SP-')
    AND NOT starts_with(candidate_id, 'SP-')),
band AS (
  SELECT p.*, a.blocked OR c.blocked AS blocked
  FROM pruned p JOIN corpus a ON a.id = p.anchor_id JOIN corpus c ON c.id = p.candidate_id
  WHERE p.score BETWEEN 2.9 AND 60.1),
kept_band AS (SELECT anchor_id, candidate_id, score FROM band WHERE NOT blocked),
top AS (
  SELECT anchor_id, candidate_id, score,
         row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, candidate_id) AS rnk
  FROM kept_band QUALIFY rnk <= 10),
walk(anchor_id, r, kept) AS (
  SELECT t.anchor_id, 1, [{{'rnk': t.rnk, 'cid': t.candidate_id, 'score': t.score, 'tags': c.tags}}]
  FROM top t JOIN corpus c ON c.id = t.candidate_id WHERE t.rnk = 1
  UNION ALL
  SELECT w.anchor_id, w.r + 1,
         CASE WHEN list_bool_or(list_transform(w.kept, lambda k:
                100.0::DOUBLE * len(list_intersect(k.tags, c.tags))
                / len(list_distinct(list_concat(k.tags, c.tags))) > 49))
              THEN w.kept
              ELSE list_append(w.kept, {{'rnk': t.rnk, 'cid': t.candidate_id, 'score': t.score,
                                         'tags': c.tags}}) END
  FROM walk w JOIN top t ON t.anchor_id = w.anchor_id AND t.rnk = w.r + 1
  JOIN corpus c ON c.id = t.candidate_id),
final_walk AS (SELECT anchor_id, kept FROM walk QUALIFY r = max(r) OVER (PARTITION BY anchor_id)),
diversified AS (
  SELECT anchor_id, generate_subscripts(kept, 1)::INT AS rank, unnest(kept) AS k FROM final_walk),
rec AS (
  SELECT anchor_id, rank, k.rnk::INT AS orig_rank, k.cid AS candidate_id, k.score AS score
  FROM diversified),
dup AS (
  SELECT p.anchor_id, p.candidate_id, p.score,
         coalesce(a.len, 0)::INT AS anchor_len, coalesce(c.len, 0)::INT AS candidate_len
  FROM pruned p LEFT JOIN corpus a ON a.id = p.anchor_id LEFT JOIN corpus c ON c.id = p.candidate_id
  WHERE p.score > 75),
losers AS (
  SELECT DISTINCT CASE WHEN anchor_len < candidate_len THEN anchor_id ELSE candidate_id END AS loser_id
  FROM dup),
lists AS (
  SELECT r.anchor_id,
         list({{'newsId': r.candidate_id, 'categoryIds': c.cats, 'newsType': c.kind,
                'score': r.score}} ORDER BY r.rank) AS items
  FROM rec r JOIN corpus c ON c.id = r.candidate_id GROUP BY r.anchor_id)
"""


def _run(lookback: int = LOOKBACK_MS, source: str = "articles", source_ctes: str = "") -> str:
    return _RUN.format(tags=TAGS_EXPR, length=UTF16_LEN.format(c="content"), as_of=AS_OF_MS,
                       lookback=lookback, fresh=FRESH_MS, source=source,
                       source_ctes=source_ctes)


RUN_CTES = _run()

SELECT_ANCHORS = RUN_CTES + "SELECT id AS anchor_id, created AS gmtCreated FROM anchors"

TAG_SIMILARITY_JOIN = RUN_CTES + "SELECT anchor_id, candidate_id, score FROM pairs"

DROP_SELF_PAIRS = RUN_CTES + (
    "SELECT anchor_id, candidate_id, score FROM pairs WHERE anchor_id <> candidate_id")

DROP_RESERVED_IDS = RUN_CTES + (
    "SELECT anchor_id, candidate_id, score FROM pairs "
    "WHERE NOT starts_with(anchor_id, 'SP-') AND NOT starts_with(candidate_id, 'SP-')")

PRUNE_PAIRS = RUN_CTES + "SELECT anchor_id, candidate_id, score FROM pruned WHERE score >= 2.9"

SCORE_BAND = RUN_CTES + "SELECT anchor_id, candidate_id, score FROM band"

DROP_BLOCKED_CATEGORIES = RUN_CTES + "SELECT anchor_id, candidate_id, score FROM kept_band"

TOP_CANDIDATES = RUN_CTES + (
    "SELECT anchor_id, rnk::INT AS rank, candidate_id, score FROM top")

DIVERSIFY = RUN_CTES + "SELECT anchor_id, rank, orig_rank, candidate_id, score FROM rec"

RECOMMEND = RUN_CTES + "SELECT anchor_id, rank, candidate_id, score FROM rec"

RECOMMEND_SHORT_WINDOW = _run(SHORT_LOOKBACK_MS) + (
    "SELECT anchor_id, rank, candidate_id, score FROM rec")

ATTACH_CONTENT_LENGTHS = RUN_CTES + """
SELECT p.anchor_id, p.candidate_id, p.score,
       coalesce(a.len, 0)::INT AS anchor_len, coalesce(c.len, 0)::INT AS candidate_len
FROM pruned p LEFT JOIN corpus a ON a.id = p.anchor_id LEFT JOIN corpus c ON c.id = p.candidate_id"""

DUPLICATE_PAIRS = RUN_CTES + """
SELECT *, CASE WHEN anchor_len < candidate_len THEN anchor_id ELSE candidate_id END AS loser_id
FROM dup"""

DUPLICATE_LOSERS = RUN_CTES + "SELECT loser_id FROM losers"

COLLECT_RECOMMENDATIONS = RUN_CTES + "SELECT anchor_id, items FROM lists"

RANKED_PAIRS = RUN_CTES + """
SELECT row_number() OVER (ORDER BY p.score DESC, p.anchor_id, p.candidate_id) AS position,
       p.anchor_id, p.candidate_id, p.score, c.cats AS candidate_categories
FROM pairs p LEFT JOIN corpus c ON c.id = p.candidate_id"""

PAIR_BRANCH_COUNTS = RUN_CTES + """
SELECT a.id AS anchor_id,
       count(p.score) FILTER (WHERE p.score < 2.9) AS n_low,
       count(p.score) FILTER (WHERE p.score BETWEEN 2.9 AND 60.1) AS n_band,
       count(p.score) FILTER (WHERE p.score > 60.1 AND p.score <= 75) AS n_mid,
       count(p.score) FILTER (WHERE p.score > 75) AS n_dup,
       count(p.score) FILTER (WHERE p.score BETWEEN 2.9 AND 60.1
                              AND (ca.blocked OR cc.blocked)) AS n_blocked
FROM anchors a LEFT JOIN pruned p ON p.anchor_id = a.id
LEFT JOIN corpus ca ON ca.id = p.anchor_id LEFT JOIN corpus cc ON cc.id = p.candidate_id
GROUP BY a.id"""

RUN_REPORT = RUN_CTES + """
SELECT 'corpus' AS metric, count(*) AS value FROM corpus
UNION ALL SELECT 'anchors', count(*) FROM anchors
UNION ALL SELECT 'pairs', count(*) FROM pairs
UNION ALL SELECT 'pruned', count(*) FROM pruned
UNION ALL SELECT 'band', count(*) FROM band
UNION ALL SELECT 'blocked', count(*) FROM band WHERE blocked
UNION ALL SELECT 'items', count(*) FROM rec
UNION ALL SELECT 'lists', count(DISTINCT anchor_id) FROM rec
UNION ALL SELECT 'losers', count(*) FROM losers"""

PUBLISH_MESSAGES = RUN_CTES + """
SELECT anchor_id AS key, to_json({'newsId': anchor_id, 'recList': items})::VARCHAR AS value
FROM lists"""

APPEND_RECOMMENDATIONS = RUN_CTES + """
SELECT a._id, CASE WHEN a.recList IS NULL AND l.items IS NOT NULL THEN l.items
                   ELSE a.recList END AS recList
FROM art a LEFT JOIN lists l ON l.anchor_id = a._id"""

APPLY_DEMOTIONS = RUN_CTES + f"""
SELECT a._id, CASE WHEN l.loser_id IS NOT NULL THEN {AS_OF_MS - BACKDATE_MS}
                   ELSE a.pubtime END AS pubtime,
       l.loser_id IS NOT NULL AS demoted
FROM art a LEFT JOIN losers l ON l.loser_id = a._id"""

_REFRESHED = f"""
SELECT a._id, a.gmtCreated, a.newsType, a.debugInfo, a.categoryIds, a.content,
       CASE WHEN d.loser_id IS NOT NULL THEN {AS_OF_MS - BACKDATE_MS} ELSE a.pubtime END AS pubtime,
       CASE WHEN a.recList IS NULL AND l.items IS NOT NULL THEN l.items
            ELSE a.recList END AS recList
FROM art a LEFT JOIN lists l ON l.anchor_id = a._id LEFT JOIN losers d ON d.loser_id = a._id"""

REFRESH_ARTICLES = RUN_CTES + _REFRESHED

EXPORT_ARTICLES = REFRESH_ARTICLES

# The feed merged into the store first: newest delivery of an id wins, and a
# stored list is kept.
_MERGED = """latest AS (
  SELECT * FROM arrivals QUALIFY row_number() OVER (PARTITION BY _id ORDER BY "offset" DESC) = 1),
store AS (SELECT DISTINCT ON (_id) * FROM articles ORDER BY _id),
merged AS (
  SELECT _id, l.gmtCreated, l.newsType, l.debugInfo, l.categoryIds, l.content, l.pubtime,
         coalesce(s.recList, l.recList) AS recList
  FROM latest l LEFT JOIN store s USING (_id)
  UNION ALL
  SELECT _id, gmtCreated, newsType, debugInfo, categoryIds, content, pubtime, recList
  FROM store WHERE _id NOT IN (SELECT _id FROM arrivals)),
"""

REFRESH_AFTER_MERGE = _run(source="merged", source_ctes=_MERGED) + _REFRESHED

TAG_POPULARITY = RUN_CTES + """
SELECT c.tag, c.articles, coalesce(a.anchors, 0) AS anchors
FROM (SELECT tag, count(*) AS articles FROM ctag GROUP BY tag) c
LEFT JOIN (SELECT tag, count(*) AS anchors FROM atag GROUP BY tag) a USING (tag)"""

STORY_DIGEST = RUN_CTES + """,
told AS (SELECT * FROM corpus WHERE NOT starts_with(id, 'SP-')),
told_tags AS (SELECT id, len(tags) AS n, unnest(tags) AS tag FROM told),
links AS (
  SELECT a.id AS src, c.id AS dst FROM told_tags a JOIN told_tags c ON a.tag = c.tag AND a.id <> c.id
  GROUP BY a.id, c.id, a.n, c.n HAVING 100.0::DOUBLE * count(*) / (a.n + c.n - count(*)) > 60.1),
chain(id, other) AS (
  SELECT id, id FROM told UNION SELECT r.id, l.dst FROM chain r JOIN links l ON l.src = r.other),
stories AS (SELECT id, min(other) AS story_id FROM chain GROUP BY id)
SELECT story_id, count(*) AS size, min(created) AS first_ms, max(created) AS last_ms,
       first(id ORDER BY coalesce(len, 0) DESC, id) AS lead_id
FROM stories JOIN told USING (id) GROUP BY story_id"""

_FIELDS = ("gmtCreated", "newsType", "debugInfo", "categoryIds", "content", "pubtime", "recList")

# What the merged and refreshed store has that the stored one hasn't.
REFRESH_CHANGES = f"""
SELECT * FROM (
  SELECT a.*, s._id IS NULL AS is_new,
         list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _FIELDS)}],
                     lambda c: c IS NOT NULL) AS changed
  FROM ({REFRESH_AFTER_MERGE}) a LEFT JOIN (SELECT DISTINCT ON (_id) * FROM articles ORDER BY _id) s ON s._id = a._id)
WHERE is_new OR len(changed) > 0"""
