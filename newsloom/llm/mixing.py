"""Mixing sources to target weights by balanced (cube) sampling.

Every document of a source has the same chance of one more copy. The flight
phase moves three such chances at a time along the one direction that changes
neither the expected number of words nor that of documents, until one of them
becomes 0 or 1, and goes on with the next document. Two chances are left open
for each block of rows. Open ones from all blocks meet again in further
flights, until at most two are left for each source; these land on the choice
that misses the target least.

The flight hardly moves the chance of a document far longer than the others,
and nothing could make up for it at the end. Such documents are settled before,
and the others share what is left of the target.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.tables import broadcast_if_small, stored
from newsloom.llm.words import NOT_SPACE, free_name, map_slices, totals

WEIGHTS = (5, 2, 1)
#: Words in the mix for each word in the corpus, and the most copies of a document.
VOLUME, MOST_COPIES = 1.5, 2
BLOCK_ROWS = 50_000
#: A document is very long if this many times its squared size is more than the squares of all that aren't longer.
OUTWEIGHS = 64


def _count_words(offsets: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
    inside = NOT_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    begins[edges] = inside[edges]
    return [totals(begins, offsets)]


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(source, rows, source_size, target)``, one row for each source.

    Sources in order, null last, take the weights in turn and share the volume
    by them. None gets more than its size times the most copies; what is over
    goes to the others by weight. Sources fill up in the order of that limit
    over weight, so two running sums show which of them do.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sized.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (
                   (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
               .withColumn("most", MOST_COPIES * F.col("source_size").cast("double"))
               .withColumn("fills_at", F.col("most") / F.col("weight")))
    by_limit = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    every = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    volume = VOLUME * F.sum("source_size").over(every)
    left = volume - F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rivals = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    filled = sources.withColumn("volume", volume).withColumn("full", left / rivals >= F.col("fills_at"))
    taken = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(every)
    return filled.select("source", "rows", "source_size", F.when(F.col("full"), F.col("most")).otherwise(
        F.col("weight") * (F.col("volume") - taken) / F.greatest(open_weight, F.lit(1))).alias("target"))


def fly(sizes: list[float], chances: list[float], draw: np.random.Generator) -> list[int]:
    """Settle ``chances`` in place at 0 or 1, keeping their sum and their weighted
    sum; the up to two positions left open are returned."""
    active: list[int] = []
    coins = iter(draw.random(len(sizes) + 1).tolist())
    for new in range(len(sizes)):
        if 0 < chances[new] < 1:
            active.append(new)
        while len(active) == 3:
            x, y, z = (sizes[i] for i in active)
            way = (y - z, z - x, x - y) if not x == y == z else (1.0, -1.0, 0.0)
            ahead = behind = float("inf")
            for i, w in zip(active, way):
                if w:
                    up, down = (1 - chances[i]) / abs(w), chances[i] / abs(w)
                    ahead, behind = min(ahead, up if w > 0 else down), min(behind, down if w > 0 else up)
            step = ahead if next(coins) * (ahead + behind) < behind else -behind
            still = []
            for i, w in zip(active, way):
                value = chances[i] + step * w
                chances[i] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
                if 0 < chances[i] < 1:
                    still.append(i)
            active = still
    return active


def _very_long(sized: DataFrame) -> DataFrame:
    """``(name, longest)``: the size above which a source's documents are very long.

    They are few in any source, as each adds a part to the sum of squares.
    """
    square = F.col("size").cast("double") * F.col("size")
    smaller = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    counted = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("times")).withColumn(
        "others", F.coalesce(F.sum(F.col("times") * square).over(smaller), F.lit(0)) + (F.col("times") - 1) * square)
    return counted.groupBy(F.col("source").alias("name")).agg(
        F.coalesce(F.max(F.when(OUTWEIGHS * square <= F.col("others"), F.col("size"))), F.lit(0)).alias("longest"))


def settle(sizes: list[int], total: int, target: float, draw: np.random.Generator) -> list[int]:
    """Copies of a source's very long documents, longest first, such that its others can still meet the target.

    Where possible, they do so with the numbers of copies that all documents would have had.
    """
    least = min(int(target / total), MOST_COPIES - 1) if total else 0
    copies = []
    for size, coin in zip(sizes, draw.random(len(sizes)).tolist()):
        share, total = target / total, total - size
        drawn = int(share) + (coin < share - int(share))

        def cost(k):
            left = target - k * size
            beyond = lambda low, high: round(max(low * total - left, left - high * total, 0), 3)
            return beyond(0, MOST_COPIES), not least <= k <= least + 1, beyond(least, least + 1), abs(k - drawn)

        copies.append(min(range(MOST_COPIES + 1), key=cost))
        target -= copies[-1] * size
    return copies


def _settled(units: DataFrame) -> DataFrame:
    """The very long documents with their copies as ``sure``."""
    def run(source: pa.Table) -> pa.Table:
        source = source.sort_by([("size", "descending"), ("draw", "ascending"), ("key", "ascending")])
        first = source.slice(0, 1).to_pylist()[0]
        copies = settle(source.column("size").to_pylist(), first["source_size"], first["target"],
                        np.random.default_rng(first["draw"] & (1 << 63) - 1))
        return source.set_column(source.column_names.index("sure"), "sure", pa.array(copies, pa.int32()))

    return units.groupBy("source").applyInArrow(run, units.schema)


def _flight(units: DataFrame, last: bool) -> DataFrame:
    """One flight in each block of rows; the ``last`` one also lands."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("draw", "ascending"), ("key", "ascending"), ("size", "ascending")])
        sizes = block.column("size").to_numpy().astype(float).tolist()
        chances = block.column("chance").to_numpy().tolist()
        seed = int(block.column("draw")[0].as_py()) & (1 << 63) - 1
        left = fly(sizes, chances, np.random.default_rng(seed))
        if last and left:
            miss = lambda choice: abs(sum(sizes[i] * (c - chances[i]) for i, c in zip(left, choice)))
            for i, c in zip(left, min(product((0.0, 1.0), repeat=len(left)), key=miss)):
                chances[i] = c
        return block.set_column(block.column_names.index("chance"), "chance", pa.array(chances, pa.float64()))

    return units.groupBy("source", "block").applyInArrow(run, units.schema)


def mix(sized: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Copies of each row of ``(key, source, size)`` for the mix.

    Returns ``(key, size, source_size, target, copies)``. The choice depends
    only on the rows, not on how they are stored. A column ``draw`` may hold
    the hashes that decide instead of those of key and size.
    """
    targets = stored(source_targets(sized).join(_very_long(sized), F.col("source").eqNullSafe(F.col("name")))
                     .drop("source"), "targets")
    rows = sized.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("name")))
    if "draw" not in sized.columns:
        rows = rows.withColumn("draw", F.xxhash64("key", "size"))
    columns = ["key", "size", "source_size", "target"]
    long = stored(_settled(rows.where("size > longest").select("source", *columns, "draw", F.lit(0).alias("sure"))), "long")
    taken = long.groupBy(F.col("source").alias("long_source")).agg(
        F.sum("size").alias("long_size"), F.sum(F.col("size") * F.col("sure")).alias("long_taken"))
    shares = stored(targets.join(taken, F.col("name").eqNullSafe(F.col("long_source")), "left").select(
        F.col("name").alias("named"), (F.col("source_size") - F.coalesce("long_size", F.lit(0))).alias("left_size"),
        (F.col("target") - F.coalesce("long_taken", F.lit(0))).alias("left_target")), "shares")
    share = F.when(F.col("left_size") > 0, F.least(F.greatest(F.col("left_target") / F.col("left_size"), F.lit(0.0)),
                                                   F.lit(float(MOST_COPIES)))).otherwise(0.0)
    units = rows.where("size <= longest").join(broadcast_if_small(shares), F.col("source").eqNullSafe(F.col("named"))).select(
        "source", *columns, F.floor(share).cast("int").alias("sure"), (share - F.floor(share)).alias("chance"), "draw",
        F.ceil(F.col("rows") / block_rows).alias("blocks"))
    blocks = targets.agg(F.max(F.ceil(F.col("rows") / block_rows))).first()[0] or 1
    settled = []
    while True:
        dealt = units.withColumn("block", F.pmod(F.xxhash64("draw", F.lit(len(settled))), "blocks"))
        flown = _flight(dealt, last=blocks == 1)
        if blocks == 1:
            break
        flown = stored(flown.drop("block"), "flown")
        open_chance = F.expr("chance > 0 and chance < 1")
        settled.append(flown.where(~open_chance))
        # Each block leaves two rows at most, so the next round has fewer blocks.
        units = flown.where(open_chance).withColumn("blocks", F.ceil(2 * F.col("blocks") / block_rows))
        blocks = -(-2 * blocks // block_rows)
    copies = (F.col("sure") + F.col("chance").cast("int")).alias("copies")
    result = long.select(*columns, F.col("sure").alias("copies"))
    for part in [*settled, flown]:
        result = result.unionAll(part.select(*columns, copies))
    return result


def word_counts(docs: DataFrame, key: str, draw: F.Column | None = None) -> DataFrame:
    """``(key, source, size)``, and ``draw`` if given: the number of words of each document; null texts have none."""
    more = {} if draw is None else {"draw": draw}
    kept = docs.select(F.col(key).alias("key"), F.col("source").cast("string").alias("source"),
                       *(value.alias(name) for name, value in more.items()), "text")
    return map_slices(kept, ["key", "source", *more], "text", _count_words,
                      ", ".join(["key long", "source string", *(f"{name} long" for name in more), "size long"]))


def document_mix(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every document.

    ``taken`` counts the words that the mix takes from the document, repeats
    included: none, its size or twice its size. Rows may repeat, and ids and
    sources may be null; null is a source of its own. Empty texts give nothing.
    """
    sized = stored(word_counts(docs, "doc_id"), "sizes")
    return mix(sized).select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                             (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns.

    Ids, texts and sources decide, however the rows are stored.
    """
    row, copy = free_name("mix_row", docs.columns), free_name("mix_copy", docs.columns)
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "mixed")
    sized = stored(word_counts(numbered, row, F.xxhash64("doc_id", "text", "source")), "sizes")
    copies = mix(sized).where("copies > 0").select(F.col("key").alias(row), F.expr("sequence(1, copies)").alias(copy))
    return numbered.join(copies, row).withColumn(copy, F.explode(copy)).drop(row, copy)
