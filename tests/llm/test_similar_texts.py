"""The Jaccard join against comparing every pair of small texts."""

from __future__ import annotations

import random
import re

import pytest

from corpus_pipeline import drop_similar
from newsloom.llm.similar_texts import similar_texts


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def by_all_pairs(rows, n, percent):
    sets = [shingles(t, n) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        if d is not None:
            least[find(i)] = min(least.get(find(i), d), d)
    return [(d, len(x), least.get(find(i), d)) for i, ((d, _), x) in enumerate(zip(rows, sets))]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"]
    return " ".join(words)


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, n, percent):
    rng = random.Random(11)
    texts = [None, "", " \n ", "one", "ONE", "one two three", "one two three", "a b c d e", "k l m n o p q r", "k l m n o p q r s"]
    passage = [f"p{i}" for i in range(60)]
    for size in (9, 12, 16, 40, 120, 400):
        for _ in range(4):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            texts += [edited(rng, base, rng.randrange(2 + size // 25)) for _ in range(9)]
            texts.append(" ".join(base).upper())
    # One passage in many texts, and a chain in which each text drifts a little further.
    texts += [" ".join(passage + [f"o{rng.randrange(10**6)}" for _ in range(rng.randrange(8, 40))]) for _ in range(60)]
    chain = [f"c{i}" for i in range(100)]
    for k in range(40):
        texts.append(" ".join(chain))
        chain[k * 2] = f"d{k}"
    rng.shuffle(texts)
    rows = [(None if i == 17 else i % 380, t) for i, t in enumerate(texts)] + [(5, texts[5])] * 3
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, set_id int").repartition(5)
    got = sorted((tuple(r) for r in similar_texts(docs, shingle=n, percent=percent).collect()), key=str)
    assert got == sorted(by_all_pairs(rows, n, percent), key=str)


def test_corpus_keeps_one_of_two_texts_with_one_word_changed(spark):
    words = [f"w{i}" for i in range(50)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:25], "new", *words[26:]])), (3, "another text")]
    left = drop_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3]


def test_empty_table(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
