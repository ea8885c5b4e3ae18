"""DuckDB SQL stating what the token, SimHash and bit-distance jobs return.

The token hash is folded over 128-bit integers, so no step can overflow;
near-duplicate pairs are found by comparing every pair, which is what the
banded Spark join must reproduce.
"""

from __future__ import annotations

from newsloom.plans.recommend_sql import UTF16_LEN

TWO_64 = 18446744073709551616
TWO_63 = 9223372036854775808

# UTF-16 code units of a token: astral characters become surrogate pairs.
_UNITS = """flatten(list_transform(string_split({t}, ''), lambda ch:
    CASE WHEN unicode(ch) > 65535
         THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
         ELSE [unicode(ch)] END))"""

_HASH = f"""CASE WHEN coalesce(length({{t}}), 0) = 0 THEN 0::BIGINT ELSE (
  WITH h AS (SELECT xor(list_reduce(u, lambda x, c: xor((x * 1000003) % {TWO_64}, c::HUGEINT),
                                    u[1]::HUGEINT * 128),
                        len(u)::HUGEINT) AS v
             FROM (SELECT {_UNITS.format(t="{t}")} AS u))
  SELECT CASE WHEN v >= {TWO_63} THEN v - {TWO_64} ELSE v END::BIGINT FROM h) END"""


def token_hash_sql(token: str) -> str:
    return _HASH.format(t=token)


_DOCS = "(SELECT DISTINCT ON (_id) _id AS id, content AS text FROM articles ORDER BY _id)"

_TERMS = """terms AS (
  SELECT id, token, count(*)::BIGINT AS tf
  FROM (SELECT id, unnest(regexp_extract_all(lower(text), '\\p{{L}}+', 0)) AS token FROM {docs})
  GROUP BY id, token)"""

_PRINTS = """hashed AS (SELECT token, {hash} AS h FROM (SELECT DISTINCT token FROM {terms})),
votes AS (
  SELECT t.id, b.i,
         sum(CASE WHEN ((x.h::HUGEINT + {two64}) % {two64} >> b.i) & 1 = 1 THEN t.tf ELSE -t.tf END)
           AS vote
  FROM {terms} t JOIN hashed x ON x.token = t.token CROSS JOIN (SELECT unnest(range(64)) AS i) b
  GROUP BY t.id, b.i),
prints AS (
  SELECT id, CASE WHEN f >= {two63} THEN f - {two64} ELSE f END::BIGINT AS fingerprint
  FROM (SELECT id, sum(CASE WHEN vote > 0 THEN (1::HUGEINT << i) ELSE 0::HUGEINT END) AS f
        FROM votes GROUP BY id))"""


def _prints(terms: str = "terms") -> str:
    return _PRINTS.format(hash=token_hash_sql("token"), terms=terms, two64=TWO_64, two63=TWO_63)


def _near(prints: str, left: str = "left_id", right: str = "right_id") -> str:
    return f"""SELECT a.id AS {left}, b.id AS {right},
       bit_count(xor(a.fingerprint, b.fingerprint))::INT AS distance
FROM {prints} a JOIN {prints} b ON a.id < b.id
WHERE bit_count(xor(a.fingerprint, b.fingerprint)) <= 3"""


TERM_COUNTS = "WITH " + _TERMS.format(docs=_DOCS) + " SELECT id, token, tf FROM terms"

HASH_TOKENS = ("WITH " + _TERMS.format(docs=_DOCS)
               + f" SELECT token, {token_hash_sql('token')} AS hash FROM (SELECT DISTINCT token FROM terms)")

SIMHASH_FINGERPRINTS = ("WITH " + _TERMS.format(docs=_DOCS) + ", " + _prints()
                        + " SELECT id, fingerprint FROM prints")

_STOP_FILTERED = ("kept AS (SELECT * FROM terms "
                  "WHERE token NOT IN (SELECT word FROM stop_words))")

REMOVE_STOP_WORDS = ("WITH " + _TERMS.format(docs=_DOCS) + ", " + _STOP_FILTERED
                     + " SELECT id, token, tf FROM kept")

FILTERED_FINGERPRINTS = ("WITH " + _TERMS.format(docs=_DOCS) + ", " + _STOP_FILTERED + ", "
                         + _prints("kept") + " SELECT id, fingerprint FROM prints")

LOAD_STOP_WORDS = "SELECT DISTINCT word FROM stop_words"

ARTICLE_NEAR_DUPLICATES = ("WITH " + _TERMS.format(docs=_DOCS) + ", " + _prints() + " "
                           + _near("prints"))

_PAGES = "(SELECT page_id AS id, regexp_replace(html, '<[^>]*>', '', 'g') AS text FROM web_pages)"

PAGE_NEAR_DUPLICATES = ("WITH " + _TERMS.format(docs=_PAGES) + ", " + _prints() + " "
                        + _near("prints", "left_page", "right_page"))

VERIFY_SUPPLIED_PRINTS = ("WITH " + _TERMS.format(docs=_DOCS) + ", " + _prints() + """
SELECT d.newsId, d.fingerprint AS supplied, p.fingerprint AS computed,
       bit_count(xor(d.fingerprint, p.fingerprint))::INT AS distance
FROM doc_prints d JOIN prints p ON p.id = d.newsId WHERE d.fingerprint IS NOT NULL""")

_UNSIGNED = f"(CASE WHEN {{c}} < 0 THEN {{c}}::HUGEINT + {TWO_64} ELSE {{c}}::HUGEINT END)"

FINGERPRINT_DISTANCES = f"""
SELECT newsId, bit_count(fingerprint)::INT AS distance,
       bit_count(xor({_UNSIGNED.format(c="fingerprint")},
                     TRY_CAST('0x' || fingerprint_hex AS UBIGINT)::HUGEINT))::INT AS hex_distance
FROM doc_prints"""

FINGERPRINT_BANDS = f"""
SELECT newsId, b::INT AS band, (({_UNSIGNED.format(c="fingerprint")} >> (16 * b)) & 65535)::INT AS value
FROM doc_prints CROSS JOIN (SELECT unnest(range(4)) AS b) WHERE fingerprint IS NOT NULL"""

HAMMING_JOIN = _near("(SELECT newsId AS id, fingerprint FROM doc_prints "
                     "WHERE fingerprint IS NOT NULL)")

_CLUSTER_CTES = ("WITH RECURSIVE " + _TERMS.format(docs=_DOCS) + ", " + _prints() + """,
edges AS (""" + _near("prints") + """),
links AS (SELECT left_id AS src, right_id AS dst FROM edges
          UNION SELECT right_id, left_id FROM edges),
reach(id, other) AS (
  SELECT DISTINCT src, src FROM links
  UNION
  SELECT r.id, l.dst FROM reach r JOIN links l ON l.src = r.other),
labels AS (SELECT id, min(other) AS cluster_id FROM reach GROUP BY id),
clusters AS (
  SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM labels)""")

DUPLICATE_CLUSTERS = _CLUSTER_CTES + " SELECT id, cluster_id, size FROM clusters"

CLUSTER_DEMOTIONS = _CLUSTER_CTES + """,
lengths AS (
  SELECT DISTINCT ON (_id) _id AS id, """ + UTF16_LEN.format(c="content") + """::INT AS length
  FROM articles ORDER BY _id),
ranked AS (
  SELECT c.id, c.cluster_id, c.size, l.length,
         row_number() OVER (PARTITION BY c.cluster_id ORDER BY l.length DESC, c.id) AS pos
  FROM clusters c JOIN lengths l USING (id))
SELECT id, cluster_id, size, length, pos = 1 AS kept FROM ranked"""

SHORTENED_COPIES = """
WITH docs AS (
  SELECT DISTINCT ON (_id) _id AS id, """ + UTF16_LEN.format(c="content") + """ AS len,
         regexp_extract_all(lower(content), '\\p{L}+', 0) AS w
  FROM articles ORDER BY _id),
held AS (
  SELECT DISTINCT id, len, array_to_string(w[i:i + 7], ' ') AS passage
  FROM (SELECT id, len, w, unnest(range(1, len(w) - 6)) AS i FROM docs WHERE len(w) >= 8)),
sizes AS (SELECT id, count(*) AS n FROM held GROUP BY id),
met AS (
  SELECT a.id AS copy_id, b.id AS original_id, b.len, count(*) AS shared
  FROM held a JOIN held b ON a.passage = b.passage AND (b.len > a.len OR b.len = a.len AND b.id < a.id) GROUP BY ALL)
SELECT copy_id, original_id, shared::DOUBLE / n AS share
FROM met JOIN sizes ON sizes.id = copy_id WHERE 10 * shared >= 8 * n
QUALIFY row_number() OVER (PARTITION BY copy_id ORDER BY len DESC, original_id) = 1"""
