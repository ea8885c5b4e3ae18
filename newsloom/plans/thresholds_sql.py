"""DuckDB SQL stating how many pairs and copies each tag-score threshold finds; every pair is listed."""

from __future__ import annotations

from newsloom.operators.fingerprints_sql import ARTICLE_NEAR_DUPLICATES
from newsloom.plans.recommend_sql import RUN_CTES

DEMOTION_THRESHOLDS = RUN_CTES + """,
told AS (SELECT id, tags FROM corpus WHERE NOT starts_with(id, 'SP-')),
told_tags AS (SELECT id, len(tags) AS n, unnest(tags) AS tag FROM told),
scored AS (
  SELECT a.id AS left_id, c.id AS right_id, 100.0::DOUBLE * count(*) / (a.n + c.n - count(*)) AS score
  FROM told_tags a JOIN told_tags c ON a.tag = c.tag AND a.id < c.id GROUP BY a.id, c.id, a.n, c.n),
copied AS (
  SELECT left_id, right_id FROM (""" + ARTICLE_NEAR_DUPLICATES + """)
  WHERE left_id IN (SELECT id FROM told) AND right_id IN (SELECT id FROM told)),
counted AS (
  SELECT t.threshold::INT AS threshold, count(s.score) AS pairs, count(c.left_id) AS copies
  FROM (SELECT unnest(range(61, 100)) AS threshold) t LEFT JOIN scored s ON s.score > t.threshold
  LEFT JOIN copied c ON c.left_id = s.left_id AND c.right_id = s.right_id GROUP BY t.threshold)
SELECT threshold, pairs, copies, copies::DOUBLE / nullif(pairs, 0) AS precision,
       copies::DOUBLE / nullif((SELECT count(*) FROM copied), 0) AS recall
FROM counted"""
