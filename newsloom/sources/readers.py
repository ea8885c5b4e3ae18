"""Readers of the article store and side tables.

Every reader applies an explicit schema. Filters passed here are written as
plain column predicates so Catalyst pushes them into the scan (row-group
skipping on Parquet, a query filter on document stores).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.sources import schemas


def read_table(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read one table with a fixed schema from any Spark data source."""
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of Parquet tables."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def read_raw_articles(spark: SparkSession, path: str, fmt: str = "parquet",
                      options: dict | None = None,
                      created_after_ms: int | None = None) -> DataFrame:
    """The article store in its own layout, optionally bounded by creation time.

    The bound is strict (``gmtCreated > created_after_ms``) and drops rows with
    no creation time; it is pushed into the scan.
    """
    raw = read_table(spark, path, schemas.RAW_ARTICLE, fmt, options)
    if created_after_ms is not None:
        raw = raw.where(F.col("gmtCreated") > F.lit(created_after_ms))
    return raw


def _items_to_view(col: Column) -> Column:
    # Positional struct cast renames the item fields without a per-row lambda.
    return col.cast(f"array<{schemas.ITEM}>")


def _items_to_raw(col: Column) -> Column:
    return col.cast(f"array<{schemas.STORED_ITEM}>")


def to_article_view(raw: DataFrame) -> DataFrame:
    """Rename the store's fields to the working article view.

    Columns other than the store's own are passed through unchanged.
    """
    extra = [c for c in raw.columns if c not in schemas.RAW_ARTICLE_COLUMNS]
    return raw.select(
        F.col("_id").alias("id"),
        F.col("gmtCreated").alias("created_ms"),
        F.col("newsType").alias("kind"),
        F.col("debugInfo.tags").alias("tags_json"),
        F.col("categoryIds").alias("category_ids"),
        F.col("content"),
        F.col("pubtime").alias("pubtime_ms"),
        _items_to_view(F.col("recList")).alias("recommendations"),
        *extra,
    )


def read_articles(spark: SparkSession, path: str, as_of_ms: int, lookback_ms: int,
                  fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Scan the store into one working row per id, created within the lookback.

    Copies of an id are identical, so any one of them is kept.
    """
    raw = read_raw_articles(spark, path, fmt, options, created_after_ms=as_of_ms - lookback_ms)
    return to_article_view(raw).dropDuplicates(["id"])
