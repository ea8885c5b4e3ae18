"""Repetition figures against a plain count on small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from newsloom.llm.repetition import repetition_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside), failed


def test_equals_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "\n\na b\na b\n a b\r\n", "é ü x 漢字 #\n" * 30, "x" * 70_000]
    texts += [rng.choice([" ", "\n"]).join(rng.choice("ab#cd") for _ in range(rng.randrange(1, 90))) for _ in range(150)]
    rows = [(i % 120 or None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").coalesce(2)
    got = [tuple(r)[:7] for r in repetition_rules(docs).collect()]
    assert sorted(got, key=str) == sorted(((i, *plain(t)) for i, t, _ in rows), key=str)


def test_verdict(spark):
    varied = " ".join(f"word{i}" for i in range(200))
    # Made-up text whose second half repeats one line.
    padded = "\n".join([varied[:700], *["the same closing line again and again"] * 30])
    rows = repetition_rules(spark.createDataFrame([(1, varied), (2, padded)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept"] for r in rows} == {1: True, 2: False}
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
