"""Tag-overlap scoring of anchors against the corpus.

A positive score needs a shared tag, so only articles that share one are
compared. Blocks of anchors and articles meet in groups that count shared tags;
joins with further conditions are equi-joins on the exploded tag. Both are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.config import DEFAULTS, RecommendParams
from newsloom.functions.articles import tag_score
from newsloom.functions.overlaps import Wanted, in_batches, shared_tags, wanted_pairs

#: The most anchors and corpus articles that meet in one group, and the fewest articles worth a group.
ANCHOR_BLOCK, CORPUS_BLOCK, LEAST_BLOCK = 25_000, 50_000, 2_000
#: Pairs that leave a group at a time.
BATCH_PAIRS = 100_000
#: Before and after all times, for pairs that may always meet.
ALWAYS, NEVER = -(1 << 62), 1 << 62


def _explode_side(df: DataFrame, id_name: str, tags_name: str, carry: Sequence[tuple[str, str]],
                  keys: Sequence[str], meet_on: str = "tags") -> DataFrame:
    return df.where(F.size("tags") > 0).select(
        F.col("id").alias(id_name),
        F.col("tags").alias(tags_name),
        *[F.col(src).alias(dst) for src, dst in carry],
        *keys,
        F.explode(meet_on).alias("tag"),
    )


def _bucket_counts(rows: DataFrame, name: str, per_bucket: int) -> DataFrame:
    """``(tag, name)``: how many buckets the rows of each tag need, if more than one."""
    return (rows.groupBy("tag").count().where(F.col("count") > per_bucket)
            .select("tag", F.ceil(F.col("count") / F.lit(per_bucket)).cast("int").alias(name)))


def _salted_join(candidates: DataFrame, anchors: DataFrame,
                 params: RecommendParams, keys: Sequence[str]) -> DataFrame:
    """Shuffle join on the tag, with the rows of hot tags dealt over a grid of buckets.

    A tag is hot when either side holds more than ``rows_per_salt_bucket``
    rows of it. Each side is cut into buckets of about that many rows, and
    every bucket of one side meets every bucket of the other in a key of its
    own, so no key grows with the tag. Rows of other tags are neither copied
    nor split.
    """
    per_bucket = max(1, params.rows_per_salt_bucket)
    hot = _bucket_counts(candidates, "candidate_buckets", per_bucket).join(
        _bucket_counts(anchors, "anchor_buckets", per_bucket), "tag", "full")
    if hot.count() <= params.hot_tags_broadcast:
        hot = F.broadcast(hot)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        own_buckets, other_buckets = (F.coalesce(f"{side}_buckets", F.lit(1)) for side in (own, other))
        return (rows.join(hot, "tag", "left")
                .withColumn(f"{own}_bucket", F.pmod(F.xxhash64(f"{own}_id"), own_buckets).cast("int"))
                .withColumn(f"{other}_bucket", F.explode(F.sequence(F.lit(0), other_buckets - 1)))
                .drop("candidate_buckets", "anchor_buckets"))

    grid = ["candidate_bucket", "anchor_bucket"]
    return dealt(candidates, "candidate", "anchor").join(
        dealt(anchors, "anchor", "candidate"), ["tag", *keys, *grid]).drop(*grid)


def tag_similarity_join(anchors: DataFrame, corpus: DataFrame,
                        params: RecommendParams = DEFAULTS,
                        carry_anchor: Sequence[tuple[str, str]] = (),
                        carry_candidate: Sequence[tuple[str, str]] = (),
                        extra_keys: Sequence[str] = (),
                        allowed: Column | None = None, meet_on: str = "tags",
                        wanted: Wanted | None = None) -> DataFrame:
    """Every (anchor, corpus article) pair sharing at least one tag, with its score.

    Both inputs have ``id`` and a distinct ``tags`` array, one row per id.
    Self pairs and two anchors in both directions are included. Both tag lists
    travel through the join, so a pair is scored on the spot, at the first tag
    that it shares, and no pair is shuffled or counted again. The result is
    ``(anchor_id, candidate_id, score, <carried>)``. ``extra_keys`` are
    columns of both inputs that must also be equal (a time bucket, say); an
    anchor may then appear once per key value, as long as each candidate
    matches it under one value only. ``allowed`` is a condition on the ids and
    carried columns; it is checked before any tags are compared. ``meet_on``
    names an array of the anchors with some of their tags: only pairs whose
    first shared tag, in the anchor's order, is among them are returned.
    With ``wanted`` only those pairs are made.

    Pairs are made block by block, see :func:`block_tag_pairs`, unless
    ``extra_keys``, ``allowed`` or ``meet_on`` choose among them. Those need a
    join on the tag, whose anchor side is broadcast when a count proves it holds at most
    ``broadcast_max_rows`` exploded rows (the usual case: anchors are the
    last minutes of arrivals). Otherwise both sides are shuffled on the tag,
    with hot tags salted so no single task gets a popular tag's whole product.
    """
    if wanted is not None or (not extra_keys and allowed is None and meet_on == "tags"):
        return block_tag_pairs(anchors, corpus, wanted, carry_anchor, carry_candidate)
    a = _explode_side(anchors, "anchor_id", "anchor_tags", carry_anchor, extra_keys, meet_on)
    c = _explode_side(corpus, "candidate_id", "candidate_tags", carry_candidate, extra_keys)
    if a.count() <= params.broadcast_max_rows:
        joined = c.join(F.broadcast(a), ["tag", *extra_keys])
    else:
        joined = _salted_join(c, a, params, extra_keys)
    if allowed is not None:
        joined = joined.where(allowed)
    shared = F.array_intersect("anchor_tags", "candidate_tags")
    return joined.where(F.element_at(shared, 1) == F.col("tag")).select(
        "anchor_id", "candidate_id",
        tag_score(F.size(shared), F.size("anchor_tags"), F.size("candidate_tags")).alias("score"),
        *[dst for _, dst in carry_anchor], *[dst for _, dst in carry_candidate],
    )


def block_tag_pairs(anchors: DataFrame, corpus: DataFrame, wanted: Wanted | None = None,
                    carry_anchor: Sequence[tuple[str, str]] = (), carry_candidate: Sequence[tuple[str, str]] = (),
                    anchor_block: int = ANCHOR_BLOCK, corpus_block: int = CORPUS_BLOCK) -> DataFrame:
    """The pairs of :func:`tag_similarity_join`: all of them, or only those that are ``wanted``.

    The number of all pairs grows with the square of the articles, that of the
    wanted ones with the anchors. For these both inputs also have ``blocked``
    and may have ``since`` and ``until``: a pair meets when the later of the
    two has come, if neither has expired by then, and an anchor's best pairs
    are taken from those that meet first. Self pairs are then left out.

    Anchors and corpus are cut into blocks, and each block of one meets each
    block of the other in a group of its own, so no task grows with the input or
    with a tag. Pairs leave it in batches. Each group returns its own best
    pairs; the caller ranks them, which leaves the best of all.
    """
    defaults = {} if wanted is None else {"blocked": F.lit(False), "since": F.lit(ALWAYS), "until": F.lit(NEVER)}

    def side(rows: DataFrame, carry: Sequence[tuple[str, str]]) -> DataFrame:
        # Both sides may come from one table; new aliases keep their columns apart.
        return rows.where(F.size("tags") > 0).select(
            F.col("id").alias("id"), F.col("tags").alias("tags"),
            *[(F.col(name) if name in rows.columns else default).alias(name) for name, default in defaults.items()],
            *[F.col(src).alias(f"_{dst}") for src, dst in carry])

    a, c = side(anchors, carry_anchor), side(corpus, carry_candidate)
    a_count, c_count = a.count(), c.count()
    a_blocks = -(-a_count // anchor_block) or 1
    # A small corpus is still cut into enough blocks to use every core.
    cores = 3 * anchors.sparkSession.sparkContext.defaultParallelism
    c_blocks = max(-(-c_count // corpus_block), min(cores, c_count // LEAST_BLOCK), 1)

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))))

    left, right = [dst for _, dst in carry_anchor], [dst for _, dst in carry_candidate]
    kinds = dict(a.dtypes) | dict(c.dtypes)
    schema = ", ".join(["anchor_id string, candidate_id string, score double",
                        *[f"{name} {kinds[f'_{name}']}" for name in (*left, *right)]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        ours, theirs = (rows.filter(mask).combine_chunks() for mask in (rows["is_anchor"], pc.invert(rows["is_anchor"])))
        theirs = theirs.sort_by("id")
        found = shared_tags(ours, theirs) if wanted is None else wanted_pairs(ours, theirs, wanted)
        ours, theirs = (t.select(["id", *[f"_{n}" for n in names]]).combine_chunks() for t, names in ((ours, left), (theirs, right)))
        for pairs in in_batches(found, BATCH_PAIRS):
            i, j = ours.take(pairs[0]), theirs.take(pairs[1])
            yield from pa.table([i["id"], j["id"], pa.array(pairs[2]), *i.columns[1:], *j.columns[1:]],
                                ["anchor_id", "candidate_id", "score", *left, *right]).combine_chunks().to_batches()

    sides = dealt(a, "anchor_block", a_blocks, "corpus_block", c_blocks).withColumn("is_anchor", F.lit(True)).unionByName(
        dealt(c, "corpus_block", c_blocks, "anchor_block", a_blocks).withColumn("is_anchor", F.lit(False)),
        allowMissingColumns=True)
    keys = ["anchor_block", "corpus_block"]
    return sides.repartition(a_blocks * c_blocks, *keys).groupBy(*keys).applyInArrow(compare, schema)
