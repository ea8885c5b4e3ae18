"""Term counts, SimHash fingerprints and near-duplicate search by bit distance.

The pipeline is term_counts -> (remove_stop_words) -> token hashes ->
simhash_fingerprints -> hamming_join. Near-duplicate search brings equal masked
fingerprints together (pigeonhole: values within d bits agree on all blocks of
at least one mask), and an exact distance test in numpy follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.hashing import band_layout, band_values, token_hash
from newsloom.functions.neighbours import joined, near_rows
from newsloom.functions.simhash import fingerprint_batches
from newsloom.session import shared_dir

#: Rows that meet in one group of the near-duplicate search, and the fewest worth a group.
GROUP_ROWS, LEAST_ROWS = 100_000, 5_000
#: Slots of a group by which rows are counted, and the most rows of a slot that are compared in one task.
SLOTS, PART_ROWS = 64, 4_000

# Word tokens are the maximal runs of Unicode letters, so the text is split on
# maximal runs of anything else (digits, punctuation, emoji, spaces).
TOKEN_SEPARATOR = "[^\\p{L}]+"


def term_counts(docs: DataFrame, id_col: str = "id", text_col: str = "content",
                min_length: int = 1, separator: str = TOKEN_SEPARATOR) -> DataFrame:
    """``(id, token, tf)``: occurrences of each token in each document.

    The lower-cased text is split on ``separator`` and the empty pieces at
    its ends are dropped; tokens shorter than ``min_length`` characters are
    skipped. Splitting is several times cheaper than extracting every match.
    ``docs`` must hold one row per id; null or empty text gives no rows. The
    per-(id, token) count is combined on the map side, so a frequent token
    costs one row per document and task, not one per occurrence.
    """
    tokens = docs.select(
        F.col(id_col).alias("id"),
        F.explode(F.split(F.lower(F.col(text_col)), separator)).alias("token"))
    tokens = tokens.where(F.length("token") >= max(min_length, 1))
    return tokens.groupBy("id", "token").agg(F.count(F.lit(1)).alias("tf"))


def hash_tokens(terms: DataFrame) -> DataFrame:
    """``(token, hash)`` for each distinct token."""
    return terms.select("token").distinct().select("token", token_hash(F.col("token")).alias("hash"))


def with_token_hashes(terms: DataFrame) -> DataFrame:
    """Adds ``hash`` to every term row.

    Each distinct token is hashed once (the hash is an interpreted fold over
    its code units, far costlier than a join lookup) and the hashes are
    joined back on the token. The join carries no broadcast hint: adaptive
    execution measures the vocabulary at run time and broadcasts it when it
    is small; otherwise it stays a shuffle join whose hot-token partitions
    (a word found in every document) are split by skew-join handling.
    """
    vocabulary = terms.select("token").distinct()
    hashes = vocabulary.select("token", token_hash(F.col("token")).alias("hash"))
    return terms.join(hashes, "token").select(*terms.columns, "hash")


def simhash_fingerprints(hashed_terms: DataFrame, bits: int = 64) -> DataFrame:
    """``(id, fingerprint)``: bit i is set when the tf-weighted vote of the
    token hashes for bit i is above zero."""
    h, tf = F.col("hash"), F.col("tf")
    votes = [F.sum(F.when(F.shiftright(h, i).bitwiseAND(1) == 1, tf).otherwise(-tf)).alias(f"v{i}")
             for i in range(bits)]
    summed = hashed_terms.groupBy("id").agg(*votes)
    bit_cols = [F.when(F.col(f"v{i}") > 0, F.shiftleft(F.lit(1).cast("bigint"), i))
                .otherwise(F.lit(0).cast("bigint")) for i in range(bits)]
    fingerprint = reduce(lambda a, b: a.bitwiseOR(b), bit_cols)
    return summed.select("id", fingerprint.alias("fingerprint"))


def text_fingerprints(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """``(id, fingerprint)`` of every id whose text has a token, the same as from its term counts.

    Texts are read once, and each is fingerprinted where it is read. Copies of
    an id are identical, so only the short results are shuffled to drop them.
    """
    tokens = docs.select("id", F.split(F.lower(F.col(text_col)), TOKEN_SEPARATOR).alias("tokens"))
    return tokens.mapInArrow(fingerprint_batches, f"id {dict(docs.dtypes)['id']}, fingerprint long").dropDuplicates(["id"])


def fingerprint_bands(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(id, band, value)`` for every band of every non-null fingerprint."""
    return prints.where(F.col("fingerprint").isNotNull()).select(
        "id", F.posexplode(band_values(F.col("fingerprint"), max_distance)).alias("band", "value"))


def block_masks(max_distance: int) -> list[int]:
    """64-bit masks (as signed longs) of the lookup keys of the Hamming join.

    The 64 bits are cut into ``n = 2 * max_distance`` blocks (one block when
    the distance is 0), and each key keeps ``n - max_distance`` of them. Two
    values at most ``max_distance`` bits apart differ in at most that many
    blocks, so they agree on every block of at least one key (pigeonhole),
    while each key spans about half the bits: buckets stay small even for
    billions of fingerprints, unlike keys of a single 16-bit band.
    """
    n = 2 * max_distance if max_distance > 0 else 1
    blocks = band_layout(n - 1)
    masks = []
    for chosen in combinations(range(n), n - max_distance):
        m = 0
        for b in chosen:
            offset, bits = blocks[b]
            m |= ((1 << bits) - 1) << offset
        masks.append(m - (1 << 64) if m >= 1 << 63 else m)
    return masks


def _checkpointed(prints: DataFrame) -> DataFrame:
    """``(id, fp)`` of the non-null fingerprints, checkpointed.

    They are read several times, so the (usually expensive) plan that produced
    them runs once, and a lost executor re-reads files instead of recomputing it.
    """
    shared_dir(prints.sparkSession)
    return (prints.where(F.col("fingerprint").isNotNull())
            .select("id", F.col("fingerprint").alias("fp")).checkpoint(eager=True))


def on_keys(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each row of ``prints`` once for every lookup key, with ``key`` and ``value``, its ``fp`` under the key's mask."""
    return prints.select("*", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(mask).cast("bigint")) for mask in block_masks(max_distance)])).alias("key", "value"))


def meet_on_keys(keyed: DataFrame, compare: Callable[[pa.Table, bool], Iterator[pa.Table]],
                 schema: str, part_rows: int = PART_ROWS) -> DataFrame:
    """What ``compare`` makes of groups in which all rows with the same ``key`` and ``value`` meet.

    ``keyed`` comes from :func:`on_keys` and is read three times. Where more than
    ``part_rows`` rows may agree, they are cut into parts, and each two parts meet
    in a group of their own, so no task grows with a frequent value. Rows get
    their ``part``, and ``compare`` is told whether only pairs from different
    parts count.
    """
    spark, count = keyed.sparkSession, keyed.count()
    # A small table is still cut into enough groups to use every core.
    groups = max(-(-count // GROUP_ROWS), min(spark.sparkContext.defaultParallelism, count // LEAST_ROWS), 1)
    kept = [name for name in keyed.columns if name != "value"]
    slotted = keyed.withColumn("slot", F.pmod(F.xxhash64("key", "value"), F.lit(groups * SLOTS)).cast("int"))
    large = [(row["slot"], -(-row["count"] // part_rows)) for row in
             slotted.groupBy("slot").count().where(F.col("count") > part_rows).collect()]
    if large:
        slotted = slotted.join(F.broadcast(spark.createDataFrame(large, "slot int, parts int")), "slot", "left")
    else:
        slotted = slotted.withColumn("parts", F.lit(None).cast("int"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (slotted.withColumn("part", F.pmod(F.xxhash64("id", "fp"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select(*kept, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     F.when(F.col("parts").isNull(), F.col("slot") % groups).otherwise(F.col("slot") + groups).alias("group")))

    def met(group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in compare(pa.Table.from_batches(batches).combine_chunks(), group[1] != group[2]):
            yield from found.combine_chunks().to_batches()

    keys = ["group", "low", "high"]
    groups += sum(n * (n + 1) // 2 for _, n in large)
    return dealt.repartition(groups, *keys).groupBy(*keys).applyInArrow(met, schema)


def _near_pairs(prints: DataFrame, max_distance: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``(id_l, id_r, distance)``: every two rows of ``(id, fp)`` at most ``max_distance`` bits apart, once."""
    masks = block_masks(max_distance)

    def compare(rows: pa.Table, across: bool) -> Iterator[pa.Table]:
        part, ids = rows["part"].to_numpy(), rows["id"].combine_chunks()
        for left, right, distance in near_rows(rows["fp"].to_numpy(), rows["key"].to_numpy(), masks, max_distance):
            if across:
                kept = part[left] != part[right]
                left, right, distance = left[kept], right[kept], distance[kept]
            yield pa.table([ids.take(pa.array(left)), ids.take(pa.array(right)), distance], ["id_l", "id_r", "distance"])

    kind = dict(prints.dtypes)["id"]
    return meet_on_keys(on_keys(prints, max_distance), compare, f"id_l {kind}, id_r {kind}, distance int", part_rows)


def near_values(values: DataFrame, max_distance: int) -> DataFrame:
    """``(fp_l, fp_r, distance)``: distinct values of ``fp`` at most ``max_distance`` bits apart, the smaller first."""
    pairs = _near_pairs(values.select(F.col("fp").alias("id"), "fp"), max_distance)
    return pairs.select(F.least("id_l", "id_r").alias("fp_l"), F.greatest("id_l", "id_r").alias("fp_r"), "distance")


def near_links(values: DataFrame, max_distance: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``(left_id, right_id)``: links that join the same values of ``fp`` as all pairs of :func:`near_values`.

    The pairs grow with the square of the values, these links don't: each
    group links a value only with the smallest that it reaches there.
    """
    masks = block_masks(max_distance)

    def compare(rows: pa.Table, across: bool) -> Iterator[pa.Table]:
        prints = rows["fp"].to_numpy()
        distinct, node = np.unique(prints, return_inverse=True)
        near = near_rows(prints, rows["key"].to_numpy(), masks, max_distance, once=False)
        root = joined(((node[left], node[right]) for left, right, _ in near), len(distinct))
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.table([distinct[root[linked]], distinct[linked]], ["left_id", "right_id"])

    keyed = on_keys(values.select(F.col("fp").alias("id"), "fp"), max_distance)
    return meet_on_keys(keyed, compare, "left_id long, right_id long", part_rows).distinct()


def hamming_join(prints: DataFrame, max_distance: int = 3, part_rows: int = PART_ROWS) -> DataFrame:
    """Every unordered pair of ids whose fingerprints differ in at most
    ``max_distance`` bits, as ``(left_id, right_id, distance)``, left < right.

    The ids travel to the groups in which fingerprints meet, so a pair is
    complete where it is found and is never shuffled. It is kept only from the
    first key on which it agrees.
    """
    pairs = _near_pairs(_checkpointed(prints), max_distance, part_rows).select(
        F.least("id_l", "id_r").alias("left_id"), F.greatest("id_l", "id_r").alias("right_id"), "distance")
    return pairs.where((F.col("distance") > 0) | (F.col("left_id") < F.col("right_id")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, cluster_id, size)`` for every id on an edge ``(left_id, right_id)``.

    ``cluster_id`` is the smallest id of the component. Min-label propagation
    with pointer jumping; each round's labels are checkpointed to the
    session's checkpoint folder, which cuts the lineage and lets a lost
    executor recompute only the current round. Labels only decrease, so the
    loop ends; it runs until no label changes, never returning a partial
    result.
    """
    shared_dir(edges.sparkSession)
    both = (edges.select(F.col("left_id").alias("src"), F.col("right_id").alias("dst"))
            .unionByName(edges.select(F.col("right_id").alias("src"), F.col("left_id").alias("dst"))))
    both = both.checkpoint(eager=True)
    labels = (both.select(F.col("src").alias("id"))
              .distinct().withColumn("label", F.col("id"))).checkpoint(eager=True)
    while True:
        sent = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label")
        stepped = labels.unionByName(sent).groupBy("id").agg(F.min("label").alias("label"))
        hop = stepped.select(F.col("id").alias("label"), F.col("label").alias("label2"))
        jumped = (stepped.join(hop, "label", "left")
                  .select("id", F.least("label", F.coalesce("label2", "label")).alias("label")))
        jumped = jumped.checkpoint(eager=True)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "size")


def duplicate_clusters(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(id, cluster_id, size)`` for every id with a near-duplicate, directly or through others.

    ``prints`` holds one row per id. Distinct fingerprint values are clustered
    and the ids joined back, so copies make no pairs. ``cluster_id`` is the
    smallest id of the cluster.
    """
    p = _checkpointed(prints)
    groups = connected_components(near_links(p.select("fp").distinct(), max_distance)).select(F.col("id").alias("fp"), F.col("cluster_id").alias("group"))
    members = p.join(groups, "fp", "left").select("id", F.coalesce("group", "fp").alias("group"))
    clusters = members.groupBy("group").agg(
        F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    return members.join(clusters, "group").select("id", "cluster_id", "size")


def load_stop_words(words: DataFrame) -> DataFrame:
    """The distinct stop words exactly as stored (untrimmed, case-sensitive)."""
    return words.select("word").distinct()


def remove_stop_words(terms: DataFrame, stop_words: DataFrame, broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Term rows whose token is not a stop word (exact match).

    The list is broadcast after a count shows it is small, else joined by a
    shuffle.
    """
    words = load_stop_words(stop_words).select(F.col("word").alias("token"))
    if words.count() <= broadcast_max_rows:
        words = F.broadcast(words)
    return terms.join(words, "token", "left_anti").select("id", "token", "tf")
