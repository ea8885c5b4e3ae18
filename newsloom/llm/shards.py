"""A reproducible shuffle of rows into shards that can be worked out for any row.

Rows get global numbers 0 to N - 1 in a fixed order. A Feistel network over
a grid of a x b cells, just large enough for N, permutes the numbers: rounds
take turns adding a keyed hash of one coordinate to the other, which can be
undone. Numbers that leave the range are permuted again until they come back
(cycle walking), so the result is a permutation of exactly N numbers. Its
remainder by the number of shards is the shard, its quotient the slot.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.llm.tables import stored
from newsloom.llm.words import free_name

SHARDS = 16
ROUNDS = 6


def numbered_rows(rows: DataFrame, order: list[F.Column], number: str, name: str) -> DataFrame:
    """``rows`` with their position in ``order`` as column ``number``, from 0.

    Rows are dealt out by ranges of the order and numbered within each range;
    one count for each range shifts them to their global place. Equal rows can
    be spread over several ranges, so no key has to fit one task.
    """
    part, place, tie = f"{number}_part", f"{number}_place", f"{number}_tie"
    placed = (rows.withColumn(tie, F.monotonically_increasing_id())
              .repartitionByRange(*order, F.col(tie)).sortWithinPartitions(*order, F.col(tie)).drop(tie)
              .withColumn(part, F.spark_partition_id())
              .withColumn(place, F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    placed = stored(placed, name)
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shift = placed.groupBy(part).count().select(part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(number))
    # One row for each partition of the sort.
    return (placed.join(F.broadcast(shift), part)
            .withColumn(number, F.col(number) + F.col(place)).drop(part, place))


class Permutation:
    """A keyed permutation of 0 to ``size`` - 1 as column expressions, and its inverse."""

    def __init__(self, spark: SparkSession, size: int, seed: int = 0):
        self.size, self.seed = size, seed
        self.high = max(1, math.isqrt(max(size - 1, 0)) + 1)
        self.low = max(1, -(-size // self.high))
        self.walk = 1
        # Fewer than ``high`` cells lie outside the range. The longest path from
        # one that a number can enter says how often it may have to go on.
        outside = spark.range(size, self.high * self.low).where(self._once(F.col("id"), back=True) < size)
        while outside.where(self._repeat(F.col("id"), self._once) >= size).limit(1).count():
            self.walk += 1
        self.walk += 1

    def _once(self, x: F.Column, back: bool = False) -> F.Column:
        sign = -1 if back else 1
        cell = F.struct(F.floor(x / self.low).cast("long").alias("a"), (x % self.low).cast("long").alias("b"))

        def turn(c, k):
            by = lambda coordinate: F.xxhash64(coordinate, k, F.lit(self.seed))
            return F.when(k % 2 == 0, F.struct(
                F.pmod(c["a"] + sign * F.pmod(by(c["b"]), F.lit(self.high)), F.lit(self.high)).cast("long").alias("a"),
                c["b"].alias("b"))).otherwise(F.struct(
                    c["a"].alias("a"),
                    F.pmod(c["b"] + sign * F.pmod(by(c["a"]), F.lit(self.low)), F.lit(self.low)).cast("long").alias("b")))

        rounds = range(ROUNDS)[::-1] if back else range(ROUNDS)
        return F.aggregate(F.array(*map(F.lit, rounds)), cell, turn, lambda c: c["a"] * self.low + c["b"])

    def _repeat(self, x: F.Column, once) -> F.Column:
        steps = F.sequence(F.lit(2), F.lit(self.walk)) if self.walk > 1 else F.array().cast("array<int>")
        return F.aggregate(steps, once(x), lambda y, _: F.when(y < self.size, y).otherwise(once(y)))

    def place(self, row: F.Column) -> F.Column:
        """Where the row with this number goes."""
        return self._repeat(row.cast("long"), self._once)

    def row(self, place: F.Column) -> F.Column:
        """Which row number goes to this place."""
        return self._repeat(place.cast("long"), lambda x: self._once(x, back=True))


def shuffled(rows: DataFrame, order: list[F.Column], shards: int = SHARDS, seed: int = 0,
             shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, no gaps).

    ``order`` should tell all different rows apart; the outcome then depends
    only on the rows and the seed, however the input is stored. Shard sizes
    differ by one row at most. Rows may repeat and hold nulls; each gets its
    own slot. Columns named like the new ones are replaced.
    """
    rows = rows.drop(shard, slot)
    number = free_name("row_number", rows.columns)
    numbered = numbered_rows(rows, order, number, "numbered")
    permuted = Permutation(rows.sparkSession, numbered.count(), seed).place(F.col(number))
    return (numbered.withColumn(slot, permuted).drop(number)
            .withColumn(shard, (F.col(slot) % shards).cast("int"))
            .withColumn(slot, F.floor(F.col(slot) / shards).cast("long")))


def document_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for every document.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.
    ``law`` is ``rows``: shards have equal numbers of rows, give or take one.
    ``grown_shard`` is null, since one more shard would move rows everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shuffled(rows, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], shards, seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
