"""Small hand-built tables for rule tests, written as Parquet folders."""

from __future__ import annotations

import json
import os

from newsloom.sources import schemas

AS_OF = 1706659200000
MIN = 60_000


def tags_json(tags) -> str:
    return json.dumps([{t: 1} for t in tags])


def article(id_, age_min=60, kind="NEWS", tags=("a",), cats=(1,), length=100, rec_list=None,
            pubtime=None, raw_tags=None, content=None):
    """A raw store row; ``age_min`` minutes old at ``AS_OF``."""
    created = None if age_min is None else int(AS_OF - age_min * MIN)
    tj = raw_tags if raw_tags is not None else tags_json(tags)
    body = content if content is not None else "x" * length
    return (id_, created, kind, None if tj is None else (tj,),
            None if cats is None else list(cats), body, pubtime if pubtime is not None else created,
            rec_list)


def write_articles(spark, folder: str, rows) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, schemas.RAW_ARTICLE).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, "articles.parquet"))
    return folder


def write_table(spark, folder: str, name: str, rows, schema: str) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
