"""Fingerprints a few bits apart, found in numpy among rows that agree on a lookup key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from newsloom.functions.hashing import band_layout

#: Pairs given back at a time.
BATCH_PAIRS = 100_000


def _first_keys(masks: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The first key without a differing bit, for each set of ``blocks`` (as a bit set) in which two values differ."""
    first = np.full(1 << len(blocks), len(masks))
    for differing in range(len(first)):
        bits = np.bitwise_or.reduce(blocks[[differing >> n & 1 == 1 for n in range(len(blocks))]], initial=np.uint64(0))
        first[differing] = np.flatnonzero(np.append((masks & bits) == 0, True))[0]
    return first


def near_rows(prints: np.ndarray, keys: np.ndarray, masks: list[int], max_distance: int,
              seeking: np.ndarray | None = None, once: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(rows, rows, distances)`` of the pairs at most ``max_distance`` bits apart.

    Row ``r`` holds a fingerprint under the lookup key ``masks[keys[r]]``, and
    only rows with the same key and the same bits under it are compared. One
    row of a pair at least is ``seeking`` (by default all are). With ``once`` a
    pair is given from the first key on which it agrees, else from each.
    """
    masks = np.array(masks, np.int64).view(np.uint64)
    blocks = np.array([((1 << bits) - 1) << at for at, bits in band_layout(max(2 * max_distance, 1) - 1)], np.uint64)
    first = _first_keys(masks, blocks)
    prints = prints.view(np.uint64)
    seeking = np.ones(len(prints), bool) if seeking is None else seeking
    value = prints & masks[keys]
    # Seeking rows come first in their run, so each is compared with the rows after it.
    order = np.lexsort((~seeking, value, keys))
    prints, keys, value = prints[order], keys[order], value[order]
    ends = np.append(np.flatnonzero((keys[1:] != keys[:-1]) | (value[1:] != value[:-1])), len(order) - 1)
    after = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(order))
    rows = np.flatnonzero(seeking[order] & (after > 0))
    rows = rows[np.argsort(-after[rows], kind="stable")]
    own, after = prints[rows], after[rows]
    held, count = [], 0
    for step in range(1, after.max(initial=0) + 1):
        n = np.searchsorted(-after, -step, "right")
        xor = own[:n] ^ prints[rows[:n] + step]
        bits = np.bitwise_count(xor)
        near = np.flatnonzero(bits <= max_distance)
        if once and len(near):
            differing = np.zeros(len(near), np.int64)
            for place, block in enumerate(blocks):
                differing |= ((xor[near] & block) != 0).astype(np.int64) << place
            near = near[first[differing] == keys[rows[near]]]
        if len(near):
            held.append((order[rows[near]], order[rows[near] + step], bits[near].astype(np.int32)))
            count += len(near)
        if count >= BATCH_PAIRS:
            yield tuple(np.concatenate(column) for column in zip(*held))
            held, count = [], 0
    if count:
        yield tuple(np.concatenate(column) for column in zip(*held))


def joined(pairs: Iterator[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches through ``pairs``."""
    root = np.arange(size)
    for left, right in pairs:
        left, right = root[left], root[right]
        while (apart := left != right).any():
            left, right = left[apart], right[apart]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while ((higher := root[root]) != root).any():
                root = higher
            left, right = root[left], root[right]
    return root
