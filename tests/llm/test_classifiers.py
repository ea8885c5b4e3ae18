"""Held-out accuracy of the classifiers on texts made up for the tests, and odd rows."""

from __future__ import annotations

import random

from newsloom.llm.quality import quality_of_documents
from newsloom.llm.toxicity import toxicity


def corpus(spark, spoil, label):
    rng = random.Random(7)
    docs, labels = [], []
    for i in range(500):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}"
                 for _ in range(rng.randrange(15, 120))]
        bad = rng.random() < 0.3
        docs.append((i, " ".join(spoil(rng, words) if bad else words)))
        labels.append((i, int(bad) if label == "toxic" else int(not bad)))
    truth = dict(labels)
    odd = [(None, "no id at all"), (9001, None), (9002, ""), (9003, " \n "), docs[0], docs[0]]
    odd_labels = [(9001, 1), (None, 1), (1, 1 - truth[1]), (9004, None)]  # one id with both labels
    return (spark.createDataFrame([(*d, 0.5) for d in docs + odd], "doc_id long, text string, score double"),
            spark.createDataFrame(labels + odd_labels, f"doc_id long, {label} int"), truth)


def accuracy(rows, truth):
    tested = [r for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert len(tested) > 80
    return sum(r["predicted"] == truth[r["doc_id"]] for r in tested) / len(tested)


def test_toxicity(spark):
    def insult(rng, words):
        at = rng.randrange(len(words))
        return words[:at] + [rng.choice(["zworst", "zworstly", "kreep"])] * 2 + words[at:]

    docs, labels, truth = corpus(spark, insult, "toxic")
    rows = toxicity(docs, labels).collect()
    assert len(rows) == 506 and all(0 <= r["score"] <= 1 for r in rows)
    assert accuracy(rows, truth) > 0.95
    assert all(r["predicted"] == 0 for r in rows if r["doc_id"] in (9001, 9002, 9003))
    assert sorted(rows, key=str) == sorted(toxicity(docs.repartition(7), labels).collect(), key=str)


def test_quality(spark):
    docs, labels, truth = corpus(spark, lambda rng, words: [w + rng.choice(["%%", "$$"]) for w in words], "quality")
    rows = quality_of_documents(docs, labels).collect()
    assert len(rows) == 506 and all(0 <= r["score"] <= 1 for r in rows)
    assert accuracy(rows, truth) > 0.95
    assert all(r["score"] == 0 for r in rows if r["doc_id"] in (9001, 9002, 9003))


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert [r["predicted"] for r in toxicity(docs, labels).collect()] == [0]
    assert [r["score"] for r in quality_of_documents(docs, labels).collect()] == [0]
    assert toxicity(docs.limit(0), labels).count() == quality_of_documents(docs.limit(0), labels).count() == 0
