"""The article store kept by creation day, so that a run rewrites only the days it changes.

``rows`` has a folder for each day and version, and ``versions`` a short list
for each commit that says which version of each day is valid. A commit writes
new folders for the days that it changes and its list last. Readers go by the
newest list: until it is there they see the store as it was, also after a run
that failed halfway. One run writes at a time; any number may read.

Folders that no list names any more are left in place, so that readers who
began earlier can finish. They can be removed by hand at any quiet time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import DAY_MS
from newsloom.operators.sizes import broadcast_if_small
from newsloom.sources import schemas
from newsloom.sources.readers import to_article_view
from newsloom.sources.writers import write_run_partition, write_table

#: The day of articles without a creation time.
NO_DAY = "none"


def creation_day(created_ms: str = "gmtCreated") -> F.Column:
    """Days from 1970-01-01 to the creation time (UTC), as text."""
    return F.coalesce(F.floor(F.col(created_ms) / DAY_MS).cast("string"), F.lit(NO_DAY))


class DayStore:
    """Articles in the store's own layout, one row per ``_id``, under a folder of their own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _newest(self) -> tuple[int, dict[str, int]]:
        """The number of the last commit and the valid version of each day; -1 and none before the first."""
        try:
            lists = self.spark.read.schema("day string, version bigint, commit bigint").parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, {}
        last = lists.agg(F.max("commit")).first()[0]
        # One short row for each day of the store.
        return last, {r["day"]: r["version"] for r in lists.where(F.col("commit") == last).collect() if r["day"] is not None}

    def articles(self, created_after_ms: int | None = None, days: Iterable[str] | None = None) -> DataFrame:
        """The valid rows, of all days or some; only their folders are listed and read.

        ``created_after_ms`` is a strict bound, which also drops articles without a creation time.
        """
        valid = self._newest()[1]
        if days is not None:
            valid = {day: valid[day] for day in days if day in valid}
        if created_after_ms is not None:
            valid = {day: v for day, v in valid.items() if day != NO_DAY and int(day) >= created_after_ms // DAY_MS}
        folders = [f"{self.path}/rows/day={day}/version={version}" for day, version in sorted(valid.items())]
        rows = (self.spark.read.schema(schemas.RAW_ARTICLE).parquet(*folders) if folders
                else self.spark.createDataFrame([], schemas.RAW_ARTICLE))
        return rows if created_after_ms is None else rows.where(F.col("gmtCreated") > F.lit(created_after_ms))

    def read_articles(self, as_of_ms: int, lookback_ms: int) -> DataFrame:
        """Working rows created within the lookback, read from its days alone."""
        return to_article_view(self.articles(created_after_ms=as_of_ms - lookback_ms))

    def replace(self, rows: DataFrame, days: Iterable[str], keep_others: bool = True) -> None:
        """Make ``rows`` the contents of ``days``, each of which has some; other days stay as they are or go."""
        last, valid = self._newest()
        tagged = rows.select(*schemas.RAW_ARTICLE_COLUMNS, creation_day().alias("day"),
                             F.lit(last + 1).cast("bigint").alias("version"))
        write_table(tagged, f"{self.path}/rows", options={"partitionOverwriteMode": "dynamic"},
                    partition_by=["day", "version"])
        valid = (valid if keep_others else {}) | {day: last + 1 for day in days}
        # A list without days has one empty row, or its commit would not be seen.
        listed = self.spark.createDataFrame(list(valid.items()) or [(None, None)], "day string, version bigint").coalesce(1)
        write_run_partition(listed.withColumn("commit", F.lit(last + 1).cast("bigint")), f"{self.path}/versions", "commit")

    def fill(self, articles: DataFrame) -> None:
        """Put a whole table of articles, one row per ``_id``, in place of what is stored."""
        days = [r["day"] for r in articles.select(creation_day().alias("day")).distinct().collect()]
        self.replace(articles.repartitionByRange(creation_day(), F.col("_id")), days, keep_others=False)

    def update(self, ids: DataFrame, change: Callable[[DataFrame], DataFrame],
               created_after_ms: int | None = None) -> list[str]:
        """Apply ``change`` to the days that hold any of ``ids`` (column ``_id``); returns these days.

        ``created_after_ms`` says that the ids are no older, so older days need not be searched.
        """
        found = self.articles(created_after_ms).select("_id", "gmtCreated").join(broadcast_if_small(ids), "_id", "left_semi")
        days = sorted(r["day"] for r in found.select(creation_day().alias("day")).distinct().collect())
        if days:
            self.replace(change(self.articles(days=days)), days)
        return days
