"""How far the word use of sources differs, counted exactly.

A first pass over the texts finds the terms that occur in enough documents of
their language. They are put into minimal perfect hashes, a shard of bounded
size for each task, and the shards are sent to every executor. A second pass
looks each term up in its shard and counts it in its source's row of slots.
From then on terms are numbers, and sources are compared slot by slot.

One broadcast holds a fixed number of terms. A larger vocabulary takes one
more reading of the texts for each further broadcast.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.perfect_hash import PerfectHash, WordList, spelled
from newsloom.llm.tables import broadcast_if_small, stored
from newsloom.llm.words import arrow_batch, find_words, mix, text_slices

#: Terms in a shard, and terms sent to every executor at a time (about 20 bytes each).
SHARD_TERMS, BROADCAST_TERMS = 250_000, 4_000_000
#: Slots that a task keeps counts for; those of further sources are passed on text by text.
DENSE_SLOTS = 4_000_000
#: Counts compared in one task: sources times terms.
BLOCK_CELLS = 400_000
LEAST_DOCUMENTS, TOP_TERMS = 3, 200

_BYTES = np.arange(256)
#: Terms are runs of ASCII letters and non-ASCII characters.
LETTERS = ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)


def _codes(*columns: pa.Array) -> tuple[list, np.ndarray]:
    """``(distinct rows, number of each row among them)``."""
    seen: dict = {}
    code = np.array([seen.setdefault(row, len(seen)) for row in zip(*(c.to_pylist() for c in columns))], np.int64)
    return list(seen), code


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, term, hash)`` of the terms in at least ``least`` documents of their language."""
    def run(batches):
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(1)):
                langs, code = _codes(batch.column(0).slice(first, len(offsets) - 1))
                words = find_words(offsets, data, LETTERS, lower=True)
                _, once = np.unique(words.hash ^ mix(words.row.astype(np.uint64) + np.uint64(1)), return_index=True)
                lang = code[words.row[once]]
                _, at, times = np.unique(words.hash[once] ^ mix(lang.astype(np.uint64) + np.uint64(1)),
                                         return_index=True, return_counts=True)
                found = once[at]
                yield arrow_batch([pa.array([x for x, in langs], pa.string()).take(pa.array(lang[at])),
                                   spelled(data, words.start[found], words.end[found]),
                                   words.hash[found].view(np.int64), times], ["lang", "term", "hash", "documents"])

    found = docs.select("lang", "text").mapInArrow(run, "lang string, term string, hash long, documents long")
    return found.groupBy("lang", "term", "hash").agg(F.sum("documents").alias("documents")).where(
        F.col("documents") >= least).drop("documents")


def hashed_shards(terms: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """``(lang, shards, shard, terms, size, first)``: the terms of each shard in the order of their slots.

    ``first`` is the number of terms in the shards before, so that each term
    has a number of its own and those of a language follow one another.
    """
    def run(shard: pa.Table) -> pa.Table:
        hashes = shard.column("hash").to_numpy().view(np.uint64)
        order = np.argsort(PerfectHash(hashes).slots(hashes))
        words = shard.column("term").take(pa.array(order)).combine_chunks()
        return pa.table({**{c: shard.column(c).slice(0, 1) for c in ("lang", "shards", "shard")},
                         "terms": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
                         "hashes": pa.array([hashes[order].tobytes()], pa.binary())})

    sizes = terms.groupBy("lang").count().select(
        F.col("lang").alias("of"), F.ceil(F.col("count") / shard_terms).cast("int").alias("shards"))
    dealt = terms.join(broadcast_if_small(sizes), F.col("lang") == F.col("of")).drop("of").withColumn(
        "shard", (F.shiftrightunsigned("hash", 40) % F.col("shards")).cast("int"))
    shards = stored(dealt.groupBy("lang", "shard").applyInArrow(
        run, "lang string, shards int, shard int, terms array<string>, hashes binary"), "shards")
    before = Window.orderBy("lang", "shard").rowsBetween(Window.unboundedPreceding, -1)
    # One narrow row for each shard.
    sizes = shards.select("lang", "shard", F.size("terms").alias("size")).withColumn(
        "first", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return shards.join(F.broadcast(sizes), ["lang", "shard"])


class Slots:
    """The shards of one broadcast, by language."""

    def __init__(self, shards: pa.Table):
        self.langs: dict[str, dict] = {}
        terms = shards.column("terms")
        for k, row in enumerate(shards.drop_columns(["terms"]).to_pylist()):
            lang = self.langs.setdefault(row["lang"], {"shards": row["shards"], "lists": {}, "first": row["first"], "size": 0})
            table = PerfectHash(np.frombuffer(row["hashes"], np.uint64))
            lang["lists"][row["shard"]] = lang["size"], WordList(table, terms[k].values)
            lang["size"] += row["size"]

    def find(self, lang: str, hashes, data, start, end) -> np.ndarray:
        """The slot of each term in this broadcast's part of the language, or -1."""
        known, found = self.langs[lang], np.full(len(hashes), -1)
        shard = (hashes >> np.uint64(40)) % np.uint64(known["shards"])
        for number, (first, words) in known["lists"].items():
            own = np.flatnonzero(shard == number)
            slots = words.find(hashes[own], data, start[own], end[own])
            found[own[slots >= 0]] = slots[slots >= 0] + first
        return found


def _count(docs: DataFrame, slots: Slots) -> DataFrame:
    """``(lang, source, number, count)`` of the broadcast's terms, in parts to be added up."""
    shared = docs.sparkSession.sparkContext.broadcast(slots)
    names = ["lang", "source", "number", "count"]

    def run(batches):
        slots, dense, room = shared.value, {}, DENSE_SLOTS

        def rows(group, at, counts):
            lang, source = group
            return arrow_batch([pa.repeat(lang, len(at)), pa.repeat(source, len(at)), at + slots.langs[lang]["first"],
                                counts], names)

        for batch in batches:
            for first, offsets, data in text_slices(batch.column(2)):
                groups, code = _codes(*(batch.column(k).slice(first, len(offsets) - 1) for k in (0, 1)))
                words = find_words(offsets, data, LETTERS, lower=True)
                group = code[words.row]
                _, at, times = np.unique(words.hash ^ mix(group.astype(np.uint64) + np.uint64(1)),
                                         return_index=True, return_counts=True)
                order = np.argsort(group[at], kind="stable")
                cuts = np.searchsorted(group[at[order]], np.arange(len(groups) + 1))
                for k, name in enumerate(groups):
                    if name[0] not in slots.langs:
                        continue
                    part = order[cuts[k]:cuts[k + 1]]
                    found = slots.find(name[0], words.hash[at[part]], data, words.start[at[part]], words.end[at[part]])
                    known = found >= 0
                    size = slots.langs[name[0]]["size"]
                    if name not in dense and size <= room:
                        dense[name], room = np.zeros(size, np.int64), room - size
                    if name in dense:
                        dense[name][found[known]] += times[part][known]
                    elif known.any():
                        yield rows(name, found[known], times[part][known])
        for name, counts in dense.items():
            at = np.flatnonzero(counts)
            yield rows(name, at, counts[at])

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, number long, count long")


def term_counts(docs: DataFrame, shards: DataFrame, broadcast_terms: int = BROADCAST_TERMS) -> DataFrame:
    """``(lang, source, number, count)``: how often a source uses each term that it has at all."""
    turn = F.expr(f"first div {broadcast_terms}")
    last = shards.agg(F.max(turn)).first()[0] or 0
    parts = [_count(docs, Slots(shards.where(turn == k).orderBy("first").toArrow())) for k in range(last + 1)]
    return reduce(DataFrame.unionAll, parts).groupBy("lang", "source", "number").agg(F.sum("count").alias("count"))


def per_billion(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + count * 10**9 // total, three digits at a time so that nothing overflows."""
    share, rest = count // total, count % total
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return share + 1


def _compare(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Differences within one block of a language's terms: of each two sources, and of
    each source's most telling terms from the whole language."""
    names = sources.column("source").combine_chunks()
    size, first, terms, top = (sources.column(c)[0].as_py() for c in ("width", "start", "terms", "top"))
    grid = np.zeros((len(names), size), np.int64)
    grid[pc.index_in(counts.column("source"), names).to_numpy(), counts.column("number").to_numpy() - first] = \
        counts.column("count").to_numpy()
    totals = sources.column("total").to_numpy()
    share = per_billion(grid + 1, np.maximum(totals + terms, 1)[:, None])
    whole = per_billion(grid.sum(0) + 1, np.maximum(np.full(size, totals.sum() + terms), 1))
    found = []
    for k in range(len(names)):
        apart = (share[k] - share) ** 2 // share
        others = np.delete(np.arange(len(names)), k)
        found.append((np.full(len(others), k), others, np.full(len(others), -1), apart.sum(1)[others]))
        more = np.flatnonzero((grid[k] > 0) & (share[k] > whole))
        value = (share[k] - whole)[more] ** 2 // whole[more]
        if len(more) > top:
            best = value >= np.partition(value, -top)[-top]
            more, value = more[best], value[best]
        found.append((np.full(len(more), k), np.full(len(more), -1), more + first, value))
    source, other, number, value = (np.concatenate(x) for x in zip(*found))
    return pa.table({
        "lang": pa.array([sources.column("lang")[0].as_py()] * len(source), pa.string()), "source": names.take(pa.array(source)),
        "other": names.take(pa.array(other, mask=other < 0)), "number": pa.array(number, mask=number < 0), "value": value})


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, shard_terms: int = SHARD_TERMS,
                      broadcast_terms: int = BROADCAST_TERMS, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from others of its language.

    Terms are runs of letters and non-ASCII characters, without regard to the
    case of A to Z; those in at least ``least`` documents of the language
    count. A term's share p in a source is its count plus one, a billionth of
    all counts plus the number of terms being the unit, and (p - q)² / q is how
    far it differs from the share q elsewhere. In part ``pair`` the item is
    another source, and the value the sum over all terms. In part ``term`` the
    items are the ``top`` terms that the source uses more than the language.
    Rank 1 is the greatest value; ties go by item.

    Null languages, sources and texts count as empty strings, and documents as
    often as they are repeated. Sources without a term are compared too.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    shards = hashed_shards(stored(frequent_terms(docs, least), "terms"), shard_terms)
    counts = stored(term_counts(docs, shards, broadcast_terms), "counts")

    used = counts.groupBy(F.col("lang").alias("l"), F.col("source").alias("s")).agg(F.sum("count").alias("used"))
    groups = stored(docs.groupBy("lang", "source").count().join(
        used, F.expr("lang = l and source = s"), "left").select("lang", "source", F.coalesce("used", F.lit(0)).alias("total")), "groups")
    langs = groups.groupBy("lang").count().join(
        shards.groupBy(F.col("lang").alias("l")).agg(F.sum("size").alias("terms"), F.min("first").alias("first")),
        F.expr("lang = l"), "left").select(
            F.col("lang").alias("of"), F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("first", F.lit(0)).alias("first"),
            F.greatest(F.lit(1), F.floor(block_cells / F.col("count"))).cast("long").alias("step"))
    langs = broadcast_if_small(stored(langs, "langs"))
    block = F.expr("(number - first) div step")
    cells = counts.join(langs, F.expr("lang = of")).select("lang", block.alias("block"), "source", "number", "count")
    sides = groups.join(langs, F.expr("lang = of")).withColumn(
        "block", F.explode(F.expr("sequence(0L, greatest(terms - 1, 0L) div step)"))).select(
            "lang", "block", "source", "total", "terms", F.expr("first + block * step").alias("start"),
            F.expr("least(step, terms - block * step)").alias("width"), F.lit(top).alias("top"))
    found = stored(cells.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block")).applyInArrow(
        _compare, "lang string, source string, other string, number long, value long"), "found")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = found.where("number is null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    telling = found.where("number is not null").select("lang", "source", "number", "value")
    names = shards.select("first", F.posexplode("terms").alias("slot", "item")).select(
        (F.col("first") + F.col("slot")).alias("number"), "item")
    terms = names.join(broadcast_if_small(telling), "number")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(ranked).alias("rank")]
    return pairs.select(*columns("pair")).unionAll(terms.select(*columns("term")).where(F.col("rank") <= top))
