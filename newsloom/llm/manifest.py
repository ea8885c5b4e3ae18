"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. Eight consecutive nodes make a parent, group by group, up
to the group's root; the groups' roots make the root of the dataset alike.

Leaves are dealt to aligned blocks of 512, and a block keeps each of its levels
as one string of hex digests. Substrings of fixed width are then all it takes:
eight digests side by side are hashed to a parent, and what flanks a node in
its run are its siblings. The roots of blocks are the nodes of the next blocks,
so a billion rows take four rounds, and no row of the work holds more than one
block.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.shards import numbered_rows
from newsloom.llm.tables import broadcast_if_small, stored

#: Children of a node, and levels kept in one block.
ARITY, LEVELS = 8, 3
BLOCK = ARITY ** LEVELS
#: Hex digits of a digest, and of a full run of siblings.
DIGEST = 64
RUN = ARITY * DIGEST
#: Block roots with their siblings (about three kilobytes each) sent to every executor.
BROADCAST_BLOCKS = 20_000

_SIBLINGS = "array<struct<before: binary, after: binary>>"


def digest(*inputs: F.Column) -> F.Column:
    """Hex SHA-256 of the inputs, one after the other."""
    return F.sha2(F.concat(*inputs), 256)


def field(value: F.Column) -> F.Column:
    """A value such that no two lists of fields read alike: its length before it, null as a dash."""
    text = value.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def _height(nodes: F.Column) -> F.Column:
    """Levels above this many nodes: the digits of the last one's number to the base of eight."""
    return F.when(nodes > 1, F.length(F.conv((nodes - 1).cast("string"), 10, ARITY))).otherwise(0)


def _parents(level: F.Column) -> F.Column:
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / RUN).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda run: F.sha2(F.substring(level, run * RUN + 1, F.lit(RUN)), 256)),
                        "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``(tree, height, place, node, row)`` with their levels and their ``top``."""
    blocks = nodes.groupBy("tree", "height", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "node", "row"))).alias("members"))
    blocks = blocks.withColumn("level0", F.array_join(F.transform("members", lambda m: m["node"]), "").cast("binary"))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("height") > k, _parents(F.col(f"level{k}")))
                                   .otherwise(F.col(f"level{k}")))
    return blocks.withColumnRenamed(f"level{LEVELS}", "top").withColumn("whole", F.col("height") <= LEVELS)


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All blocks, tier by tier, and ``(tree, top)`` of every tree."""
    tiers = []
    while True:
        tiers.append(stored(_blocks(nodes), "blocks"))
        nodes = tiers[-1].where("not whole").select(
            "tree", (F.col("height") - LEVELS).alias("height"), F.col("block").alias("place"),
            F.col("top").cast("string").alias("node"), F.lit(None).cast("int").alias("row"))
        if nodes.isEmpty():
            return tiers, reduce(DataFrame.unionAll, [
                tier.where("whole").select("tree", F.col("top").cast("string").alias("top")) for tier in tiers])


def _flanks(level: F.Column, at: F.Column) -> F.Column:
    """The digests before and after the node ``at`` in its run."""
    place = F.pmod(at, F.lit(ARITY)) * DIGEST
    start = at * DIGEST - place + 1
    return F.struct(F.substring(level, start, place).alias("before"),
                    F.substring(level, start + place + DIGEST, RUN - DIGEST - place).alias("after"))


def _descend(tiers: list[DataFrame], ends: DataFrame) -> DataFrame:
    """``(tree, place, node, row, end, siblings)``: the siblings of every node up to the root.

    ``ends`` holds ``(tree, end, siblings)``, where the siblings are those above the tree's top.
    """
    below = None
    for blocks in reversed(tiers):
        above = ends.select("tree", F.lit(True).alias("whole"), F.lit(0).cast("long").alias("block"), "end", "siblings")
        if below is not None:
            known = below.select("tree", F.lit(False).alias("whole"), "place", "end", "siblings")
            above = above.unionAll(stored(known, "siblings"))
        at = F.pmod(F.col("m.place"), F.lit(BLOCK)).cast("int")
        own = F.slice(F.array(*[_flanks(F.col(f"level{k}"), F.floor(at / ARITY ** k).cast("int"))
                                for k in range(LEVELS)]), F.lit(1), F.least("height", F.lit(LEVELS)))
        below = (blocks.join(broadcast_if_small(above, BROADCAST_BLOCKS), ["tree", "whole", "block"])
                 .withColumn("m", F.explode("members"))
                 .select("tree", "m.place", "m.node", "m.row", "end", F.concat(own, "siblings").alias("siblings")))
    return below


def merkle_proofs(leaves: DataFrame, name: str = "leaves") -> DataFrame:
    """``(node, row, subroot, root, siblings)`` for every leaf of ``(part, key, node, row)``.

    Leaves of a ``part`` are in the order of ``key``, then ``node``; parts are
    in their own order; nulls come first. ``node`` is the leaf's digest, and
    ``row`` a struct that is passed on. ``siblings`` lists, from the leaf up,
    the digests before and after its branch.
    """
    order = [F.col(c).asc_nulls_first() for c in ("part", "key", "node")]
    leaves = numbered_rows(stored(leaves, name), order, "number", f"{name}-numbered")
    # A tree is named by the number of its first leaf, so names keep the parts' order.
    parts = stored(leaves.groupBy("part").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("leaves")), "parts")
    trees = parts.select(F.col("part").alias("named"), "tree", _height(F.col("leaves")).alias("height"))
    tiers, tops = _climb(
        leaves.join(broadcast_if_small(trees), F.col("part").eqNullSafe(F.col("named")))
        .select("tree", "height", (F.col("number") - F.col("tree")).alias("place"), "node", "row"))

    none = F.array().cast(_SIBLINGS)
    roots = numbered_rows(tops, [F.col("tree")], "place", "roots").select(
        F.lit(0).cast("long").alias("tree"), _height(F.lit(parts.count())).alias("height"), "place",
        F.col("top").alias("node"), F.col("tree").alias("row"))
    upper, root = _climb(roots)
    ends = _descend(upper, root.select("tree", F.col("top").alias("end"), none.alias("siblings")))
    ends = stored(ends.select(F.col("row").alias("tree"), F.struct(F.col("node").alias("subroot"), F.col("end").alias("root"))
                              .alias("end"), "siblings"), "ends")
    return _descend(tiers, ends).select("node", "row", "end.subroot", "end.root", "siblings")


def proof_digest(siblings: F.Column) -> F.Column:
    """Digest of all siblings, from the leaf up and from left to right."""
    return F.sha2(F.aggregate(siblings, F.lit("").cast("binary"), lambda all_, s: F.concat(all_, s["before"], s["after"])), 256)


def folded(node: F.Column, siblings: F.Column) -> F.Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(siblings, node, lambda below, s: digest(s["before"], below.cast("binary"), s["after"]))


def document_manifest(docs: DataFrame) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` for every document.

    A leaf is the digest of a document's id, source, language, length and text;
    each language has a tree of its own. To show that the manifest notices a
    change, the texts of a third of the documents (by a checksum of the id) are
    lower-cased before ``folded_root`` is worked out from them; ``verified``
    says whether the root still comes out.

    Nulls differ from empty values. Rows may repeat; each is a leaf. Documents
    without an id come first and are never changed. Other columns don't count.
    """
    text = F.col("text")
    others = [field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                     digest(*others, field(F.translate(text, ascii_uppercase, ascii_lowercase))))
    leaves = docs.select(F.col("lang").cast("string").alias("part"), F.col("doc_id").alias("key"),
                         digest(*others, field(text)).alias("node"),
                         F.struct("doc_id", changed.alias("changed")).alias("row"))
    proofs = merkle_proofs(leaves)
    return proofs.select(
        "row.doc_id", F.col("node").alias("leaf"), "subroot", "root", proof_digest(F.col("siblings")).alias("proof_sha256"),
        folded(F.coalesce("row.changed", "node"), F.col("siblings")).alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))
