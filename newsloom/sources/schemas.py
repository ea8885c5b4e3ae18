"""Explicit schemas of every table the jobs read or write.

Sources are always read with these schemas, never inferred, so a column that
is missing from a file reads as null instead of changing the plan.
"""

from __future__ import annotations

# One stored recommendation, in the store's field names.
STORED_ITEM = "struct<newsId:string,categoryIds:array<int>,newsType:string,score:double>"

# The article store as written by the upstream service.
RAW_ARTICLE = (
    "_id string, gmtCreated bigint, newsType string, debugInfo struct<tags:string>, "
    "categoryIds array<int>, content string, pubtime bigint, "
    f"recList array<{STORED_ITEM}>"
)
RAW_ARTICLE_COLUMNS = ["_id", "gmtCreated", "newsType", "debugInfo", "categoryIds",
                       "content", "pubtime", "recList"]

# The incoming feed: a position, an arrival time, then an article row.
ARRIVAL = "offset bigint, arrived_at timestamp, " + RAW_ARTICLE

# One recommendation in the working (renamed) article view.
ITEM = "struct<id:string,category_ids:array<int>,kind:string,score:double>"

# The working article view produced by ``read_articles``.
ARTICLE = (
    "id string, created_ms bigint, kind string, tags_json string, "
    "category_ids array<int>, content string, pubtime_ms bigint, "
    f"recommendations array<{ITEM}>"
)

SIGHTING = "index string, sentence string, timeStamp bigint, newsId string, srcLink string"
SENTENCE_ENTRY = "struct<sentence:string,timeStamp:bigint,newsId:string,srcLink:string>"
SENTENCE_INDEX = f"index string, sentences array<{SENTENCE_ENTRY}>"
WEB_PAGE = "page_id bigint, url string, html string"
DOC_PRINT = "newsId string, fingerprint bigint, fingerprint_hex string"
REPLAY_ID = "newsId string, requested_at timestamp"
STOP_WORD = "word string"

TABLE_SCHEMAS = {
    "articles": RAW_ARTICLE,
    "arrivals": ARRIVAL,
    "sightings": SIGHTING,
    "sentence_index": SENTENCE_INDEX,
    "web_pages": WEB_PAGE,
    "doc_prints": DOC_PRINT,
    "replay_ids": REPLAY_ID,
    "stop_words": STOP_WORD,
}
