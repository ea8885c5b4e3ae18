"""Tag overlaps between many anchors and a block of articles, counted in numpy on Arrow tables.

For each anchor the articles of its tags are counted. All pairs that share a
tag can be given back, or only those that somebody needs: the best of a score
band and all near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A tag carried by more than one in so many articles of a block is kept as a flag for each article.
FREQUENT = 32


@dataclass(frozen=True)
class Wanted:
    """Which pairs of an anchor are needed.

    These are the ``best`` pairs with scores from ``lo`` to ``hi`` (inclusive)
    whose articles are both unblocked, and all pairs above ``above``. By
    default neither kind is.
    """

    best: int = 0
    lo: float = float("inf")
    hi: float = float("-inf")
    above: float | None = None


def _lists(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """``(all tags, tags of each row)`` of a column of tag lists."""
    # The offsets of an empty list array from Spark may be missing, so it can't be flattened.
    return (pa.concat_arrays([pa.array([], pa.string()), *(chunk.flatten() for chunk in column.chunks if len(chunk))]),
            pc.list_value_length(column).to_numpy().astype(np.int64))


def _best(rows: np.ndarray, scores: np.ndarray, met: np.ndarray, most: int) -> np.ndarray:
    """Those of the ascending ``rows`` that meet first, and of them the ``most`` best by score, then by row."""
    first = met == met.min()
    rows, scores = rows[first], scores[first]
    if len(rows) <= most:
        return rows
    least = np.partition(scores, len(scores) - most)[len(scores) - most]
    better = rows[scores > least]
    # Very many may have the least score; their rows are in order already.
    return np.concatenate((better, rows[scores == least][:most - len(better)]))


def shared_tags(anchors: pa.Table, articles: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(anchor row, article rows, scores)`` of the articles that share a tag with each anchor."""
    (a_tags, a_size), (c_tags, c_size) = _lists(anchors["tags"]), _lists(articles["tags"])
    codes = pa.concat_arrays([a_tags, c_tags]).dictionary_encode()
    code, n = codes.indices.to_numpy(), len(articles)
    a_code, c_code = code[:len(a_tags)], code[len(a_tags):]
    holders = np.repeat(np.arange(n), c_size)[np.argsort(c_code, kind="stable")]
    carried = np.bincount(c_code, minlength=len(codes.dictionary))
    start = np.concatenate(([0], np.cumsum(carried)))
    a_start = np.concatenate(([0], np.cumsum(a_size)))
    kind = np.uint8 if a_size.max(initial=0) < 256 else np.int64
    flags = {}
    for tag in np.flatnonzero(carried * FREQUENT > n):
        flags[tag] = np.zeros(n, kind)
        flags[tag][holders[start[tag]:start[tag + 1]]] = 1
    for i in range(len(anchors)):
        shared = np.zeros(n, kind)
        for tag in a_code[a_start[i]:a_start[i + 1]]:
            if tag in flags:
                shared += flags[tag]
            else:
                shared[holders[start[tag]:start[tag + 1]]] += 1
        rows = np.flatnonzero(shared != 0)
        both = shared[rows].astype(np.int64)
        yield i, rows, 100.0 * both / (a_size[i] + c_size[rows] - both)


def wanted_pairs(anchors: pa.Table, articles: pa.Table, wanted: Wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The wanted ones of :func:`shared_tags`; no article meets itself.

    Both tables have ``id``, ``tags`` (distinct), ``blocked``, ``since`` and
    ``until``; ``articles`` is sorted by id. A pair meets once both have come
    (``since``) if neither has expired (``until``, inclusive) by then.
    """
    own = pc.fill_null(pc.index_in(anchors["id"], articles["id"].combine_chunks()), -1).to_numpy()
    a_since, a_until, c_since, c_until = (t[c].to_numpy() for t in (anchors, articles) for c in ("since", "until"))
    a_blocked, c_blocked = (t["blocked"].to_numpy() for t in (anchors, articles))
    above = np.inf if wanted.above is None else wanted.above
    for i, rows, scores in shared_tags(anchors, articles):
        use = (scores > above) | ((scores >= wanted.lo) & (scores <= wanted.hi))
        use &= rows != own[i]
        rows, scores = rows[use], scores[use]
        met = np.maximum(c_since[rows], a_since[i])
        use = (met <= a_until[i]) & (met <= c_until[rows])
        rows, scores, met = rows[use], scores[use], met[use]
        taken = scores > above
        band = (scores >= wanted.lo) & (scores <= wanted.hi) & ~c_blocked[rows]
        if not a_blocked[i] and band.any():
            taken[np.searchsorted(rows, _best(rows[band], scores[band], met[band], wanted.best))] = True
        if taken.any():
            yield i, rows[taken], scores[taken]


def in_batches(found: Iterator[tuple[int, np.ndarray, np.ndarray]],
               size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``found`` as long columns of anchor rows, article rows and scores, each of ``size`` pairs or a little more."""
    held, count = [], 0
    for i, rows, scores in found:
        held.append((np.full(len(rows), i), rows, scores))
        count += len(rows)
        if count >= size:
            yield tuple(np.concatenate(column) for column in zip(*held))
            held, count = [], 0
    if count:
        yield tuple(np.concatenate(column) for column in zip(*held))
