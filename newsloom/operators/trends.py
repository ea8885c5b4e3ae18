"""Tags that rise: each day's use of a tag against the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.config import DAY_MS

WEEK = 7


def daily_tags(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(day, n)`` and ``(day, tag, a)``: articles of each day, and those that carry a tag.

    ``articles`` is ``(created_ms, tags)``, one row per article with at least one tag.
    """
    dated = articles.select(F.date_from_unix_date(F.floor(F.col("created_ms") / DAY_MS).cast("int")).alias("day"), "tags")
    days = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    tags = dated.select("day", F.explode("tags").alias("tag")).groupBy("day", "tag").agg(F.count(F.lit(1)).alias("a"))
    return days, tags


def trending_tags(articles: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, tag, articles, expected, chi2)``: the ``k`` tags of each day that rose most.

    A tag is expected on as large a part of a day's articles as in the seven
    calendar days before. Those found more often are ranked by the chi-square
    statistic of the two counts, equal ones (to six decimals) by tag. Days
    after a week without articles have nothing to compare with and give no
    rows. Articles are counted by day and tag before anything else, so neither
    a popular tag nor a busy day is ever gathered in one task.
    """
    days, tags = daily_tags(articles)
    # A day counts in the week of each of the seven days after it.
    after = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", WEEK))).alias("day")
    weeks = days.select(after, "n").groupBy("day").agg(F.sum("n").alias("m"))
    number = F.unix_date("day")
    week_before = Window.partitionBy("tag").orderBy(number).rangeBetween(-WEEK, -1)
    counted = (tags.withColumn("b", F.coalesce(F.sum("a").over(week_before), F.lit(0)))
               .join(days.join(weeks, "day"), "day"))
    a, b, n, m = (F.col(c).cast("double") for c in "abnm")
    total = n + m
    risen = counted.withColumn("expected", n * b / m).where(F.col("a") > F.col("expected")).withColumn(
        "chi2", total * F.pow(a * (m - b) - b * (n - a), F.lit(2.0)) / (n * m * (a + b) * (total - a - b)))
    best_first = Window.partitionBy("day").orderBy(F.round("chi2", 6).desc(), "tag")
    return (risen.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("day", "rank", "tag", F.col("a").alias("articles"), "expected", "chi2"))
