"""Near-duplicate handling: pair reports, losers and cluster keepers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_pairs(pairs_with_lengths: DataFrame, above: float = 75.0) -> DataFrame:
    """Pairs scoring strictly above ``above``, with the side that loses.

    The shorter article loses; on a tie the candidate loses. Categories play
    no part, and two anchors of equal length demote each other.
    """
    return pairs_with_lengths.where(F.col("score") > F.lit(above)).withColumn(
        "loser_id",
        F.when(F.col("anchor_len") < F.col("candidate_len"), F.col("anchor_id"))
        .otherwise(F.col("candidate_id")))


def duplicate_losers(dup_pairs: DataFrame) -> DataFrame:
    """One row per article to demote."""
    return dup_pairs.select("loser_id").distinct()


def cluster_demotions(clusters: DataFrame, lengths: DataFrame) -> DataFrame:
    """``(id, cluster_id, size, length, kept)``: one row per clustered article.

    Within each near-duplicate cluster the longest article (the smallest id
    on a tie) is kept and every other member is to be demoted, so a cluster
    of copies leaves exactly one visible article instead of demoting pairwise.
    The keeper is chosen by a map-side-combined ``min_by`` per cluster, so a
    huge cluster never lands whole in one task.
    """
    rows = clusters.join(lengths, "id")
    keepers = rows.groupBy("cluster_id").agg(
        F.min_by("id", F.struct(-F.col("length"), F.col("id"))).alias("keeper"))
    return rows.join(keepers, "cluster_id").select(
        "id", "cluster_id", "size", "length", (F.col("id") == F.col("keeper")).alias("kept"))
