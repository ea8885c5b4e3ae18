"""Toxicity scores by logistic regression, trained with FTRL-proximal.

Features are hashed words and their first letters (which inflected forms
share), pairs of neighbours and pairs with one word between them, each counted
once a document. Every feature has its own learning rate,
and the L1 term keeps all but some hundred weights at zero, so the model is
a short list that goes to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from newsloom.llm.labelled import held_out, training_sample
from newsloom.llm.words import ALPHANUMERIC, Words, arrow_batch, find_words, map_slices, mix, span_hash, text_slices

BITS = 20
#: Labelled documents used for training, in one task, and passes over them.
TRAINING_ROWS, PASSES = 8_000, 4
THRESHOLD = 0.3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 5.0, 0.1
#: Bytes at the start of a word that stand for its inflected forms.
STEMS = (4, 5, 6)
#: Documents start out as not toxic; the intercept isn't penalised.
INTERCEPT = -3.0


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` of all words, neighbours and skipping pairs."""
    rows, found = [words.row], [mix(words.hash)]
    for size in STEMS:
        longer = words.end - words.start > size
        start = words.start[longer]
        rows.append(words.row[longer])
        found.append(mix(span_hash(words.sums, start, start + size) + np.uint64(size)))
    for gap in (1, 2):
        same = words.row[gap:] == words.row[:-gap] if len(words.row) > gap else np.empty(0, bool)
        first, second = words.hash[:len(same)][same], words.hash[gap:][:len(same)][same]
        rows.append(words.row[:len(same)][same])
        found.append(mix(first * np.uint64(2 * gap + 1) + second))
    return np.concatenate(rows), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def train(examples) -> tuple[np.ndarray, float]:
    """Weights and intercept after going through all ``(features, label)``."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    intercept, seen = INTERCEPT, 1.0
    for at, label in examples:
        push, spread = z[at], np.sqrt(n[at])
        weight = np.where(np.abs(push) > L1, (np.sign(push) * L1 - push) / ((SMOOTHING + spread) / RATE + L2), 0.0)
        error = 1 / (1 + np.exp(-np.clip(weight.sum() + intercept, -35, 35))) - label
        wider = np.sqrt(n[at] + error * error)
        z[at] += error - (wider - spread) / RATE * weight
        n[at] += error * error
        seen += error * error
        intercept -= 0.1 * error / np.sqrt(seen)
    spread = np.sqrt(n)
    return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTHING + spread) / RATE + L2), 0.0), intercept


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """``(features, weights, intercept)``, zero weights left out."""
    def run(batches):
        def examples():
            for batch in batches:
                known = batch.column(0).to_numpy()
                for first, offsets, data in text_slices(batch.column(1)):
                    row, found = features(find_words(offsets, data, ALPHANUMERIC, lower=True))
                    order = np.argsort(row, kind="stable")
                    cuts = np.searchsorted(row[order], np.arange(len(offsets)))
                    for k in range(len(offsets) - 1):
                        yield np.unique(found[order[cuts[k]:cuts[k + 1]]]).astype(np.int32), known[first + k]

        kept = list(examples())
        weights, intercept = train(example for _ in range(PASSES) for example in kept)
        used = np.flatnonzero(weights)
        yield arrow_batch([np.append(used, -1), np.append(weights[used], intercept)], ["feature", "weight"])

    model = training_sample(docs, labels, "toxic", rows).mapInArrow(run, "feature long, weight double").toArrow()
    feature, weight = model.column("feature").to_numpy(), model.column("weight").to_numpy()
    intercept = float(weight[feature < 0][0]) if len(feature) else INTERCEPT
    return feature[feature >= 0], weight[feature >= 0], intercept


def toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: one row for each document.

    ``score`` is the modelled probability that ``labels.toxic`` is 1, and
    ``predicted`` is 1 from 0.3 on. Training uses at most ``rows`` labelled
    documents, none of them held out; only texts enter a score. Null and empty
    texts get the intercept's low score. Rows may repeat, and ids may be null.
    Without any labelled document every score is that of an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, rows))
    weights = np.zeros(0)

    def score(offsets, data):
        nonlocal weights
        used, values, intercept = shared.value
        if not len(weights):
            weights = np.zeros(1 << BITS)
            weights[used] = values
        row, found = features(find_words(offsets, data, ALPHANUMERIC, lower=True))
        heavy = weights[found] != 0
        once = np.unique(row[heavy] << BITS | found[heavy])
        total = np.bincount(once >> BITS, weights[once & (1 << BITS) - 1], len(offsets) - 1) + intercept
        chance = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
        return [chance, (chance >= THRESHOLD).astype(np.int32)]

    scored = map_slices(docs, ["doc_id"], "text", score, "doc_id long, score double, predicted int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
