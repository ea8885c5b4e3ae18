"""Words and n-grams of whole Arrow text columns, found and hashed with numpy.

Texts stay in their UTF-8 buffers. One byte-class table says which bytes are
part of a word; every non-ASCII byte can belong to words, so the classes used
here work on bytes exactly as on characters. A word's 64-bit hash is a
polynomial over its bytes, read off a running sum, so no word ever becomes a
Python object. Work goes in slices of about a megabyte, so memory follows the
longest single document, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM = np.uint64(0xD6E8FEB86659FD93)
_VALUES = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64)

_BYTES = np.arange(256)
#: Words are runs of anything but ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
                | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80))

_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[0x41:0x5B] = _VALUES[0x61:0x7B]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(which: str, base: int, size: int) -> np.ndarray:
    if len(_powers[which]) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES,
                slice_rows: int = 1 << 31) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, row offsets, bytes)`` for runs of rows of a string column.

    Null texts count as empty. A slice holds about ``slice_bytes`` and at most
    ``slice_rows`` rows; a longer text gets a slice of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(at, at[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), first + slice_rows, len(column))
        yield first, at[first:last + 1] - at[first], raw[at[first]:at[last]]
        first = last


@dataclass
class Words:
    """The words of one slice: byte ranges, rows and hashes, in text order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each row's first word, and the total at the end
    sums: np.ndarray   # running sums for hashing other spans of the slice

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.first)


def running_sum(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial sums from which :func:`span_hash` reads any span's hash."""
    terms = (_LOWER_VALUES if lower else _VALUES)[data] * _power_table("up", _BASE, len(data))
    return np.concatenate(([np.uint64(0)], np.cumsum(terms, dtype=np.uint64)))


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    down = _power_table("down", _BASE_INVERSE, len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def find_words(offsets: np.ndarray, data: np.ndarray, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """All words of a slice; ``lower`` ignores the case of A to Z."""
    inside = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    sums = running_sum(data, lower)
    return Words(start, end, row, span_hash(sums, start, end), first, sums)


def runs_at(words: Words, at: np.ndarray | slice, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words that begin at the words ``at``."""
    shift = (lambda k: slice(at.start + k, at.stop + k)) if isinstance(at, slice) else (lambda k: at + k)
    total = words.hash[at].copy()
    for k in range(1, n):
        total *= _GRAM
        total += words.hash[shift(k)]
    return mix(total + np.uint64(n))


def gram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, positions)`` of every run of ``n`` words that stays in one row."""
    count = max(len(words.hash) - n + 1, 0)
    at = np.flatnonzero(words.row[:count] == words.row[n - 1:n - 1 + count])
    return runs_at(words, slice(0, count), n)[at], at


def repeated(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(found more than once in its row, not the first there)`` for each hash."""
    key = hashes ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    again, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def totals(per_item: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of ``per_item`` between consecutive ``cuts``."""
    return np.diff(np.concatenate(([0], np.cumsum(per_item, dtype=np.int64)))[cuts])


def map_slices(docs: DataFrame, keep: list[str], text: str, make: Callable, schema: str,
               slice_rows: int = 1 << 31) -> DataFrame:
    """Run ``make(offsets, bytes) -> columns`` over every text, without a shuffle.

    The columns ``keep`` come first in the result, unchanged, and those that
    ``make`` returns (one value for each row) follow. ``schema`` declares all.
    """
    def run(batches):
        for batch in batches:
            for first, offsets, data in text_slices(batch.column(len(keep)), slice_rows=slice_rows):
                rows = len(offsets) - 1
                kept = [batch.column(k).slice(first, rows) for k in range(len(keep))]
                yield arrow_batch(kept + list(make(offsets, data)), names)
        pa.default_memory_pool().release_unused()

    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select(*keep, F.col(text).alias("_whole_text")).mapInArrow(run, schema)


def arrow_batch(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def with_plain_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named ``c0``, ``c1``, ... and the new name of each old one."""
    names = {name: f"c{k}" for k, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def free_name(name: str, columns: list[str]) -> str:
    """``name``, made longer until none of ``columns`` begins with it."""
    while any(column.lower().startswith(name.lower()) for column in columns):
        name += "_"
    return name
