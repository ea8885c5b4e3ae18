"""Minimal perfect hashes of word lists: every word of a list gets its own slot.

Words are thrown into a table of bits half as large again as their number.
Those that land alone keep their place; the others go on to the next, smaller
table. A word's slot is the number of taken places before its own, so n words
fill the slots 0 to n - 1 and need about four bits each. The words themselves
are stored in slot order: a lookup ends by comparing the bytes, so a word that
isn't in the list is never taken for one that is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from newsloom.llm.words import mix, totals

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_ONE = np.uint64(1)


def _gather(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(positions of all bytes of the spans, where each span begins among them)``."""
    cuts = np.concatenate(([0], np.cumsum(size)))
    return np.arange(cuts[-1]) + np.repeat(start - cuts[:-1], size), cuts


def spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words at these spans of UTF-8 text, A to Z in lower case."""
    at, cuts = _gather(start, end - start)
    return pa.Array.from_buffers(pa.large_string(), len(start), [
        None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(_LOWER[data[at]])]).cast(pa.string())


class PerfectHash:
    """Slots of distinct 64-bit hashes."""

    def __init__(self, hashes: np.ndarray):
        self.sizes, bits = [], []
        while len(hashes):
            if len(self.sizes) == 100:
                raise ValueError("two words have the same hash")
            size = -(-len(hashes) * 3 // 128) * 64
            at = self._place(hashes, len(self.sizes), size)
            times = np.bincount(at, minlength=size)
            bits.append(np.packbits(times == 1, bitorder="little").view(np.uint64))
            self.sizes.append(size)
            hashes = hashes[times[at] > 1]
        self.bits = np.concatenate([*bits, np.zeros(1, np.uint64)])
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int32)))[:-1]

    @staticmethod
    def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; one that isn't in the list gets -1 or any slot."""
        slots, left, first = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            at = first + self._place(hashes[left], level, size)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            taken = (word >> bit & _ONE).astype(bool)
            rank = self.before[at >> 6] + np.bitwise_count(word & ((_ONE << bit) - _ONE))
            slots[left[taken]] = rank[taken]
            left, first = left[~taken], first + size
        return slots


class WordList:
    """A perfect hash with the words in slot order."""

    def __init__(self, table: PerfectHash, words: pa.Array):
        self.table = table
        words = words.cast(pa.large_string())
        _, offsets, data = words.buffers()
        at = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
        self.data = np.frombuffer(data, np.uint8)[at[0]:at[-1]]
        self.at = at - at[0]

    def find(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The slot of each word, given by its hash and its span of ``data``; -1 if it isn't listed."""
        slots = self.table.slots(hashes)
        listed = np.flatnonzero(slots >= 0)
        first, size = self.at[slots[listed]], self.at[slots[listed] + 1] - self.at[slots[listed]]
        fits = size == (end - start)[listed]
        listed, first, size = listed[fits], first[fits], size[fits]
        here, cuts = _gather(start[listed], size)
        stored, _ = _gather(first, size)
        right = listed[totals(_LOWER[data[here]] != self.data[stored], cuts) == 0]
        found = np.full(len(hashes), -1)
        found[right] = slots[right]
        return found
