"""Benchmark decontamination: which words of a document stand in a benchmark passage.

Winnowing: over every window of 13 words the smallest hash of its 8-word runs
is the window's fingerprint, so two texts that share a window share a
fingerprint. Fingerprints found in the benchmark are only hints; each is
extended to its whole window, whose hash must match too. Neighbouring windows
mostly keep the same fingerprint, so few of them need a lookup.

The benchmark goes to the tasks in blocks of a fixed size. It nearly always
fits one block, and the documents are then read once, without a shuffle. A
larger one costs one pass over the documents for each block, and the hits of
a document are put together afterwards.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.words import (ALPHANUMERIC, Words, arrow_batch, find_words, gram_hashes, runs_at,
                                text_slices)
from newsloom.session import run_dir

WINDOW = 13
RUN = 8
#: Characters of benchmark text indexed at a time.
BLOCK_CHARS = 8_000_000


def fingerprints(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """``(fingerprint, position)`` of each window: the least hash of its runs."""
    run = min(RUN, window)
    starts = max(len(words.hash) - window + 1, 0)
    hashes = runs_at(words, slice(0, starts + window - run if starts else 0), run)
    least = hashes[:starts].copy()
    for k in range(1, window - run + 1):
        np.minimum(least, hashes[k:k + starts], out=least)
    at = np.flatnonzero(words.row[:starts] == words.row[window - 1:window - 1 + starts])
    return least[at], at


class BenchmarkIndex:
    """Fingerprints, window hashes and item ids of one block of items.

    Items shorter than a window are windows of their own length.
    """

    def __init__(self, ids: list[str | None], texts: list[str | None]):
        found: dict[int, list] = {}
        self.ids = ids
        for first, offsets, data in text_slices(pa.array(texts, pa.large_string())):
            words = find_words(offsets, data, ALPHANUMERIC, lower=True)
            sizes = np.minimum(words.per_row, WINDOW)
            for size in np.unique(sizes[sizes > 0]).tolist():
                marks, at = fingerprints(words, size)
                own = sizes[words.row[at]] == size
                found.setdefault(size, []).append(
                    (marks[own], runs_at(words, at[own], size), words.row[at[own]] + first))
        self.by_size = {}
        for size, parts in found.items():
            marks, windows, items = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(windows, kind="stable")
            self.by_size[size] = np.unique(marks), windows[order], items[order]

    def hits(self, words: Words) -> tuple[np.ndarray, list[set]]:
        """``(is each word hit, items found in each row)``."""
        steps = np.zeros(len(words.hash) + 1, np.int32)
        items = [set() for _ in range(len(words.first) - 1)]
        for size, (marks, windows, owners) in self.by_size.items():
            seen, at = fingerprints(words, size)
            if not len(at):
                continue
            fresh = np.concatenate(([True], seen[1:] != seen[:-1]))
            known = np.isin(seen[fresh], marks)[np.cumsum(fresh) - 1]
            at = at[known]
            whole = runs_at(words, at, size)
            low, high = np.searchsorted(windows, whole), np.searchsorted(windows, whole, "right")
            for place, a, z in zip(at[high > low], low[high > low], high[high > low]):
                steps[place] += 1
                steps[place + size] -= 1
                items[words.row[place]].update(owners[a:z].tolist())
        return np.cumsum(steps[:-1]) > 0, items


def _find(docs: DataFrame, carry: list[str], text_col: str, index: BenchmarkIndex) -> DataFrame:
    """``carry``, word count, ranges of hit words and ids of found items per row."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names = [*carry, "_n_words", "_ranges", "_items"]

    def run(batches):
        index = shared.value
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(len(carry))):
                words = find_words(offsets, data, ALPHANUMERIC, lower=True)
                hit, items = index.hits(words)
                edge = np.diff(np.concatenate(([0], hit.view(np.int8), [0])))
                begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
                ranges = [[] for _ in items]
                for a, z in zip(begin.tolist(), end.tolist()):
                    while a < z:  # a run of hit words may go on into the next row
                        row = int(words.row[a])
                        cut = min(z, int(words.first[row + 1]))
                        base = int(words.first[row])
                        ranges[row].append({"start": a - base, "end": cut - base})
                        a = cut
                ids = [[index.ids[i] for i in found if index.ids[i] is not None] for found in items]
                yield arrow_batch([batch.column(k).slice(first, len(items)) for k in range(len(carry))] + [
                    words.per_row, pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(ids, pa.list_(pa.string()))], names)

    kinds = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in carry]
                       + ["_n_words long", "_ranges array<struct<start: long, end: long>>", "_items array<string>"])
    return docs.select(*carry, F.col(text_col).alias("_whole_text")).mapInArrow(run, schema)


def _covered(ranges: F.Column) -> F.Column:
    """Number of words in the union of the ranges."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        F.array_sort(ranges), state,
        lambda s, r: F.struct(
            (s["n"] + F.greatest(F.lit(0).cast("long"), r["end"] - F.greatest(r["start"], s["upto"]))).alias("n"),
            F.greatest(s["upto"], r["end"]).alias("upto")),
        lambda s: s["n"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, carry: list[str] | None = None,
                   text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document with its words that stand in a benchmark passage.

    Words are runs of ASCII letters, digits and non-ASCII characters, without
    regard to the case of A to Z. A word is hit if it lies in 13 consecutive
    words that some item of ``benchmark`` (``item_id``, ``text``) also has; an
    item of fewer words counts as one passage. A document is ``contaminated``
    when at least a twentieth of its words are hit. ``items_sha256`` digests
    the sorted ids of the items found.

    ``carry`` (default ``doc_id``) names the columns returned unchanged before
    the results. Null and empty texts have no words and no hits. Repeated
    documents each get their row; an item without an id is looked for but not
    listed; repeated item ids count once.
    """
    carry = ["doc_id"] if carry is None else carry
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))

    def block(k: int) -> BenchmarkIndex:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        return BenchmarkIndex([r["id"] for r in rows], [r["text"] for r in rows])

    if blocks == 1:
        found = _find(docs, carry, text_col, block(0))
    else:
        # Rows need a lasting number, so that the blocks' hits meet again.
        path = run_dir(docs.sparkSession, "decontaminate")
        docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
        numbered = docs.sparkSession.read.parquet(path)
        parts = [_find(numbered, ["_row"], text_col, block(k)) for k in range(blocks)]
        hits = reduce(DataFrame.unionAll, parts).groupBy("_row").agg(
            F.first("_n_words").alias("_n_words"), F.flatten(F.collect_list("_ranges")).alias("_ranges"),
            F.flatten(F.collect_list("_items")).alias("_items"))
        found = numbered.select("_row", *carry).join(hits, "_row")
    listed = F.array_sort(F.array_distinct("_items"))
    counted = found.select(*carry, F.col("_n_words").alias("n_words"), _covered(F.col("_ranges")).alias("n_hit"),
                           F.size(listed).cast("long").alias("n_items"),
                           F.sha2(F.concat_ws(",", listed), 256).alias("items_sha256"))
    return counted.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
