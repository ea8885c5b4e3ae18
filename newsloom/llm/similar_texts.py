"""Exact Jaccard join on runs of words, by occurrence counting over inverted lists.

Two sets of n and m shingles with Jaccard similarity t or more share at least
T = t * max(n, m) shingles. As in DivideSkip, each set's shingles are divided
by the length of their inverted lists: the n - T + 2 shingles with the
shortest lists are merged, the others are only probed. Whoever shares T
shingles meets the other set in at least two of the merged short lists, and
chance repeats hardly ever do. For each pair that does, binary search in the
other set's sorted shingles gives the exact overlap.

Only meetings at places that leave room for T shared shingles count, with T
worked out from both sizes: x's shingle at place p (short lists first) is
followed by n - p - 1 others.

Any common order of the shingles gives right results, so list lengths need
not be exact: they come from repeats within stretches of the corpus, which
brings out the long lists that must not be merged.

Texts with equal sets are one class and are compared once. Within a list,
all classes are first paired with one member only, the one with the fewest
shingles that are rarer, so the most typical of a group of near copies. What
that links needs no further comparison among itself, and only classes that are still
apart are paired. Large groups of near copies thus cost a number of pairs in
proportion to their size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.tables import broadcast_if_small, stored
from newsloom.llm.words import NOT_SPACE, arrow_batch, find_words, free_name, gram_hashes, mix, runs_at, text_slices
from newsloom.operators.fingerprints import connected_components

#: Words in a shingle, and the least similarity in percent, unless others are asked for.
SHINGLE = 4
PERCENT = 85
#: Short lists in which a similar pair meets at least.
MEETINGS = 2
#: Shingles counted together when looking for long lists, and list lengths kept.
COUNTED = 4_000_000
LONG_LISTS = 1_000_000


def _smallest(percent: int) -> int:
    """Smaller sets can only be similar to equal ones: 5 of 6 shingles are under 85%."""
    return -(-percent // max(100 - percent, 1))


def _shingle_sets(column: pa.Array, shingle: int):
    """``(row, sorted distinct shingle hashes)`` of each text that has words."""
    for first, offsets, data in text_slices(column):
        words = find_words(offsets, data, NOT_SPACE, lower=True)
        hashes, at = gram_hashes(words, shingle)
        cuts = np.searchsorted(at, words.first)
        for row, count in enumerate(words.per_row.tolist()):
            if count >= shingle:
                found = np.sort(hashes[cuts[row]:cuts[row + 1]])
                fresh = np.empty(len(found), bool)
                fresh[0] = True
                np.not_equal(found[1:], found[:-1], out=fresh[1:])
                yield first + row, found[fresh]
            elif count:
                yield first + row, runs_at(words, words.first[row:row + 1], count)


def _set_id(shingles: np.ndarray) -> int:
    return int(np.add.reduce(mix(shingles), dtype=np.uint64).view(np.int64))


def _describe(docs: DataFrame, shingle: int) -> DataFrame:
    """Set size and id of every text, and shingles seen repeatedly with their counts."""
    names = ["doc_id", "text_key", "n_shingles", "set_id", "shingle", "times"]

    def repeats(parts):
        shingles, times = np.unique(np.concatenate(parts), return_counts=True)
        often = times > 1
        none = pa.nulls(int(often.sum()), pa.int64())
        return arrow_batch([none] * 4 + [shingles[often].view(np.int64), times[often]], names)

    def run(batches):
        seen, parts, held = set(), [], 0
        for batch in batches:
            sizes, ids = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for row, shingles in _shingle_sets(batch.column(2), shingle):
                sizes[row], ids[row] = len(shingles), _set_id(shingles)
                if ids[row] not in seen:
                    seen.add(ids[row])
                    parts.append(shingles)
                    held += len(shingles)
                if held >= COUNTED:
                    yield repeats(parts)
                    seen, parts, held = set(), [], 0
            none = pa.nulls(len(batch), pa.int64())
            yield arrow_batch([batch.column(0), batch.column(1), sizes, pa.array(ids, mask=sizes == 0), none, none], names)
        if parts:
            yield repeats(parts)

    return docs.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _long_lists(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The longest inverted lists: sorted shingles and their lengths, at most :data:`LONG_LISTS`."""
    counts = (described.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
              .orderBy(F.desc("times"), "shingle").limit(LONG_LISTS).toArrow())
    shingles = counts.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], counts.column("times").to_numpy()[order]


def _short_lists(docs: DataFrame, long_lists: tuple[np.ndarray, np.ndarray], shingle: int, percent: int) -> DataFrame:
    """``(shingle, set_id, size, place)`` for the shortest lists of each set."""
    shared = docs.sparkSession.sparkContext.broadcast(long_lists)
    smallest = _smallest(percent)

    def run(batches):
        known, length = shared.value
        maybe = np.zeros(1 << 22, bool)
        low = np.uint64(len(maybe) - 1)
        maybe[known & low] = True
        seen = set()
        for batch in batches:
            chosen, ids, sizes = [], [], []
            for _, shingles in _shingle_sets(batch.column(2), shingle):
                size, key = len(shingles), _set_id(shingles)
                if size < smallest or key in seen:
                    continue
                seen.add(key)
                wanted = min(size, size - (percent * size + 99) // 100 + MEETINGS)
                lengths = np.zeros(size, np.int64)
                asked = np.flatnonzero(maybe[shingles & low])
                if len(asked):
                    at = np.minimum(np.searchsorted(known, shingles[asked]), len(known) - 1)
                    lengths[asked] = np.where(known[at] == shingles[asked], length[at], 0)
                chosen.append(shingles[np.argsort(lengths, kind="stable")[:wanted]])
                ids.append(key)
                sizes.append(size)
            if ids:
                each = [len(c) for c in chosen]
                yield arrow_batch([np.concatenate(chosen).view(np.int64), np.repeat(np.array(ids, np.int64), each),
                                   np.repeat(np.array(sizes, np.int64), each),
                                   np.concatenate([np.arange(n) for n in each])],
                                  ["shingle", "set_id", "size", "place"])

    return docs.mapInArrow(run, "shingle long, set_id long, size long, place long")


def _sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """``(set_id, shingles)`` of the classes whose text keys are ``wanted``."""
    def run(batches):
        seen = set()
        for batch in batches:
            for _, shingles in _shingle_sets(batch.column(2), shingle):
                key = _set_id(shingles)
                if key not in seen:
                    seen.add(key)
                    yield arrow_batch([[key], pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))],
                                      ["set_id", "shingles"])

    found = docs.join(broadcast_if_small(wanted), "text_key", "left_semi").select("doc_id", "text_key", "text")
    return found.mapInArrow(run, "set_id long, shingles array<long>").groupBy("set_id").agg(
        F.first("shingles").alias("shingles"))


def _similar(pairs: DataFrame, docs: DataFrame, keys: DataFrame, name: str, shingle: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: set ids) whose exact similarity is high enough."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = stored(_sets(docs, stored(keys.join(members, "set_id").select("text_key"), f"{name}-wanted"), shingle), f"{name}-sets")

    def run(batches):
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            similar = np.zeros(len(batch), bool)
            for row in range(len(batch)):
                # Sorted as unsigned numbers, the order in which they were hashed.
                x = left[row].values.to_numpy().view(np.uint64)
                y = right[row].values.to_numpy().view(np.uint64)
                x, y = (x, y) if len(x) < len(y) else (y, x)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int(np.count_nonzero(y[at] == x))
                similar[row] = 100 * both >= percent * (len(x) + len(y) - both)
            yield arrow_batch([batch.column(0).filter(pa.array(similar)), batch.column(1).filter(pa.array(similar))],
                              ["a", "b"])

    joined = (pairs.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
              .join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a"))
    return stored(joined.select("a", "b", "left", "right").mapInArrow(run, "a long, b long"), name)


def _room(percent: int) -> str:
    """Whether a meeting leaves room for the least number of shingles that similar sets of these sizes share."""
    needed = f"ceil({percent} * (size_a + size_b) / {100 + percent})"
    return f"least(size_a - place_a, size_b - place_b) + {MEETINGS} > {needed}"


def _side(member: str, side: str) -> list[F.Column]:
    return [F.col(f"{member}set_id").alias(side)] + [
        F.col(f"{member}{name}").alias(f"{name}_{side}") for name in ("size", "place")]


def _met(pairs: DataFrame) -> DataFrame:
    """Pairs that meet often enough."""
    return (pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).count()
            .where(F.col("count") >= MEETINGS).select("a", "b"))


def _heads(links: DataFrame) -> DataFrame:
    """``(set_id, head)``: the most linked class among each class and its direct neighbours."""
    ends = links.toDF("set_id", "other").unionAll(links.select("b", "a"))
    counted = ends.groupBy("set_id").agg(F.count("other").alias("links"))
    near = ends.join(counted.withColumnRenamed("set_id", "other"), "other").select("set_id", "other", "links")
    own = counted.select("set_id", F.col("set_id").alias("other"), "links")
    return near.unionByName(own).groupBy("set_id").agg(F.max_by("other", F.struct("links", "other")).alias("head"))


def similar_sets(docs: DataFrame, described: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(set_id, group_id)`` of each class of equal sets that is similar to another."""
    keys = described.where("set_id is not null").groupBy("set_id").agg(F.min("text_key").alias("text_key"))
    short = stored(_short_lists(docs, _long_lists(described), shingle, percent), "short-lists")
    shared = (short.groupBy("shingle").agg(F.min("set_id").alias("least"), F.max("set_id").alias("greatest"))
              .where("least < greatest").select("shingle"))
    # The shared shingles grow with the corpus, so this is a shuffle join at any size.
    lists = stored(short.join(shared.hint("merge"), "shingle").distinct(), "lists")

    typical = lists.groupBy("shingle").agg(F.min(F.struct("place", "set_id", "size")).alias("head"))
    to_head = (lists.join(typical, "shingle").where("set_id != head.set_id")
               .select(*_side("head.", "a"), *_side("", "b")).where(_room(percent)))
    linked = _similar(stored(_met(to_head), "head-pairs"), docs, keys, "head-links", shingle, percent)

    # Classes linked to one head are known to be connected. In each list, those
    # that are not under its most frequent head are compared with the rest.
    headed = stored(lists.join(_heads(linked), "set_id", "left").withColumn("head", F.coalesce("head", "set_id")),
                    "headed-lists")
    main = (headed.groupBy("shingle", "head").count().groupBy("shingle")
            .agg(F.max_by("head", F.struct("count", "head")).alias("main"), F.count("head").alias("heads"))
            .where("heads > 1").select("shingle", "main"))
    open_lists = headed.join(main, "shingle")
    left = open_lists.where("head != main").select("shingle", *_side("", "a"), F.col("head").alias("head_a"))
    right = open_lists.select("shingle", *_side("", "b"), F.col("head").alias("head_b"), "main")
    apart = left.join(right, "shingle").where(f"head_a != head_b and (head_b = main or a < b) and {_room(percent)}")
    more = _similar(stored(_met(apart), "open-pairs"), docs, keys, "open-links", shingle, percent)

    links = linked.unionByName(more).select(F.col("a").alias("left_id"), F.col("b").alias("right_id"))
    return connected_components(links).select(F.col("id").alias("set_id"), F.col("cluster_id").alias("group_id"))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: one row for each document.

    Words are runs of anything but ASCII white space, without regard to the
    case of A to Z. A document's set holds its distinct runs of ``shingle``
    words; fewer words count as one run. Documents are linked when their sets
    have a Jaccard similarity of at least ``percent`` (over 50), and ``component_id`` is the smallest
    id that links lead to.

    Null and blank texts have no shingles and are linked with nothing. Rows
    may repeat; each is a document of its own. A null id never names a
    component unless all ids in it are null. Other columns are ignored.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).alias("text"))
    described = stored(_describe(plain, shingle), "described")
    texts = described.where("n_shingles is not null").select("doc_id", "n_shingles", "set_id")
    groups = similar_sets(plain, described, shingle, percent)
    classes = texts.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("texts"))
    grouped = stored(classes.join(groups, "set_id", "left").where("texts > 1 or group_id is not null")
                     .withColumn("group_id", F.coalesce("group_id", "set_id")), "classes")
    least = grouped.groupBy("group_id").agg(F.min("least_id").alias("component_id"))
    named = stored(grouped.join(least, "group_id").select("set_id", "component_id"), "components")
    return texts.join(broadcast_if_small(named), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document left of each group of similar texts.

    The one with the smallest id stays. Documents without words all stay.
    """
    row = free_name("similar_row", docs.columns)
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = similar_texts(numbered, id_col=row, shingle=shingle, percent=percent)
    # Row numbers follow the input; the id decides, then the number.
    order = numbered.select(F.col(row).alias("row"), "doc_id").join(
        groups.withColumnRenamed("doc_id", "row").where("n_shingles > 0"), "row")
    extra = order.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("kept"),
        F.count(F.lit(1)).alias("members")).where("members > 1").select("component_id", "kept.row")
    dropped = stored(groups.join(broadcast_if_small(stored(extra, "kept")), "component_id")
                     .where("doc_id != row").select(F.col("doc_id").alias(row)), "dropped")
    return numbered.join(broadcast_if_small(dropped), row, "left_anti").drop(row)
