"""Quality scores by nearest neighbours among labelled documents.

A document is described by the forms of its words (letter case, digits, signs
around and between them, repeats of the word before) and by its words, counted
in hashed terms. Latent-semantic analysis of the labelled sample turns the
counts into short vectors. The labelled vectors go to every task, each
document is compared with all of them in blocks of exact cosine products, and
its closest neighbours vote with weights that grow with similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsloom.llm.labelled import held_out, training_sample
from newsloom.llm.words import NOT_SPACE, arrow_batch, find_words, map_slices, running_sum, span_hash, text_slices

#: Labelled documents kept as neighbours: 4,000 vectors of 48 numbers, under a megabyte.
NEIGHBOURS = 4_000
FORMS, TERMS = 512, 1024
DIMENSIONS = 48
#: Documents compared with all neighbours at a time, however short they are.
BLOCK_DOCUMENTS = 500
VOTERS = 15
SHARPNESS = 12
THRESHOLD = 0.7

# Letters of either case, digits, and each sign for itself.
_FORM = np.arange(256, dtype=np.uint8)
_FORM[0x61:0x7B] = _FORM[0x80:] = ord("a")
_FORM[0x41:0x5B] = ord("A")
_FORM[0x30:0x3A] = ord("0")


def term_counts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Damped term counts of each text, one row for each."""
    words = find_words(offsets, data, NOT_SPACE, lower=True)
    rows = len(offsets) - 1
    form = _FORM[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = form[1:] != form[:-1]
    fresh[words.start] = True
    before = np.concatenate(([0], np.cumsum(fresh)))
    forms = span_hash(running_sum(form[fresh]), before[words.start], before[words.end])
    repeats = np.zeros(len(forms), bool)
    repeats[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    term = (forms % np.uint64(FORMS - 1)).astype(np.int64) + 1
    term[repeats] = 0
    other = (words.hash % np.uint64(TERMS - FORMS)).astype(np.int64) + FORMS
    counts = np.bincount(words.row * TERMS + term, minlength=rows * TERMS)
    counts += np.bincount(words.row * TERMS + other, minlength=rows * TERMS)
    share = counts.reshape(rows, TERMS) / np.maximum(words.per_row, 1)[:, None]
    return np.sqrt(share).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame, labels: DataFrame, rows: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(projection, neighbour vectors, their labels)``."""
    def run(batches):
        counts, known = [np.zeros((0, TERMS), np.float32)], []
        for batch in batches:
            known += batch.column(0).to_pylist()
            counts += [term_counts(offsets, data)
                       for _, offsets, data in text_slices(batch.column(1), slice_rows=BLOCK_DOCUMENTS)]
        counts = np.concatenate(counts)
        seen = (counts > 0).sum(0)
        rarity = np.log((1 + len(counts)) / (1 + seen)) + 0.3
        weighted = counts * rarity
        _, axes = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
        projection = (rarity[:, None] * axes[:, :-DIMENSIONS - 1:-1]).astype(np.float32)
        near = _unit(counts @ projection).astype(np.float32)
        yield arrow_batch([pa.array([projection.tobytes()]), pa.array([near.tobytes()]),
                           pa.array([np.array(known, np.float32).tobytes()])], ["projection", "near", "known"])

    model = training_sample(docs, labels, "quality", rows).mapInArrow(
        run, "projection binary, near binary, known binary").first()
    if model is None:
        return np.zeros((TERMS, DIMENSIONS), np.float32), np.zeros((0, DIMENSIONS), np.float32), np.zeros(0, np.float32)
    read = lambda name: np.frombuffer(model[name], np.float32)
    return read("projection").reshape(TERMS, DIMENSIONS), read("near").reshape(-1, DIMENSIONS), read("known")


def quality(docs: DataFrame, labels: DataFrame, rows: int = NEIGHBOURS, scored: DataFrame | None = None,
            carry: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """The columns ``carry`` (default: all) with ``score`` and ``predicted``, one row per document.

    ``score`` estimates how likely ``labels.quality`` is 1 from the closest of
    at most ``rows`` labelled documents, none of them held out; ``predicted``
    is 1 from 0.7 on. Only texts enter a score. Null and blank texts score 0:
    there is nothing in them to keep. Without labelled documents all score 0.
    Rows may repeat, and ids may be null. ``scored`` names other rows to score
    than ``docs``, whose columns must not be called like the two new ones.
    """
    scored = docs if scored is None else scored
    carry = scored.columns if carry is None else carry
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, rows))

    def score(offsets, data):
        projection, near, known = shared.value
        counts = term_counts(offsets, data)
        votes = np.zeros(len(counts))
        if len(near):
            likeness = _unit(counts @ projection) @ near.T
            closest = np.argpartition(likeness, -min(VOTERS, len(near)), axis=1)[:, -VOTERS:]
            weight = np.maximum(np.take_along_axis(likeness, closest, 1), 1e-3) ** SHARPNESS
            votes = (weight * known[closest]).sum(1) / weight.sum(1)
        votes = np.where(counts.any(1), np.clip(votes, 0, 1), 0).astype(np.float64)
        return [votes, (votes >= THRESHOLD).astype(np.int32)]

    kinds = dict(scored.dtypes)
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in carry), "score double", "predicted int"])
    return map_slices(scored, carry, text_col, score, schema, BLOCK_DOCUMENTS)


def quality_of_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document."""
    return quality(docs, labels, carry=["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", "predicted")
