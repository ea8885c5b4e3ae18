"""SimHash fingerprints of whole token lists, worked out in numpy on Arrow batches.

Each distinct token of a batch is hashed once, and the votes of a document's
tokens are added up in its own row, so no token ever leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from newsloom.functions.hashing import HASH_MULTIPLIER

#: Tokens whose votes (64 bytes each) are held at a time; a longer document gets a turn of its own.
VOTING_TOKENS = 200_000


def hash_tokens(tokens: pa.Array) -> np.ndarray:
    """The 64-bit hash of each token, as ``hashing.token_hash`` has it, modulo 2**64."""
    tokens = tokens.cast(pa.large_string())
    _, offsets, data = tokens.buffers()
    at = np.frombuffer(offsets, np.int64)[tokens.offset:tokens.offset + len(tokens) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if len(tokens) else np.empty(0, np.uint8)
    units = np.frombuffer(raw.tobytes().decode().encode("utf-16-le"), np.uint16).astype(np.uint64)
    # A character starts at each byte that continues none; four-byte ones take two units.
    taken = np.concatenate(([0], np.cumsum(((raw & 0xC0) != 0x80).astype(np.int64) + (raw >= 0xF0))))
    first = taken[at - at[0]] if len(tokens) else np.zeros(1, np.int64)
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, length = first[:-1][order], size[order]
    state = np.zeros(len(tokens), np.uint64)
    some = np.searchsorted(-length, 0)
    state[:some] = units[start[:some]] << np.uint64(7)
    for k in range(length[0] if len(length) else 0):
        n = np.searchsorted(-length, -k)
        state[:n] = state[:n] * np.uint64(HASH_MULTIPLIER) ^ units[start[:n] + k]
    hashes = np.empty_like(state)
    hashes[order] = state ^ length.astype(np.uint64)
    return hashes


def fingerprints(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(rows that have a token, their fingerprints)`` for a column of token lists; empty tokens don't count."""
    flat = tokens.flatten().dictionary_encode()
    words, code = flat.dictionary, flat.indices.to_numpy()
    votes = np.unpackbits(hash_tokens(words).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int8) * 2 - 1
    sizes = np.nan_to_num(tokens.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    row = np.repeat(np.arange(len(tokens)), sizes)
    real = np.array([word != "" for word in words.to_pylist()], bool)[code]
    row, code = row[real], code[real]
    first = np.flatnonzero(np.concatenate((row[:1] >= 0, row[1:] != row[:-1])))
    found, edges, k = [np.empty(0, np.int64)], np.append(first, len(row)), 0
    while k < len(first):
        end = max(int(np.searchsorted(edges, edges[k] + VOTING_TOKENS, "right")) - 1, k + 1)
        summed = np.add.reduceat(votes[code[edges[k]:edges[end]]], first[k:end] - edges[k], axis=0, dtype=np.int64)
        found.append(np.packbits(summed > 0, axis=1, bitorder="little").view(np.int64).ravel())
        k = end
    return row[first], np.concatenate(found)


def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, fingerprint)`` from batches of ``(id, tokens)``."""
    for batch in batches:
        rows, prints = fingerprints(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(prints)], ["id", "fingerprint"])
