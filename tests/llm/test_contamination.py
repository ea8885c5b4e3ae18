"""Benchmark hits against a plain word-by-word search."""

from __future__ import annotations

import hashlib
import random
import re

from newsloom.llm.contamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items):
    have = words(text)
    hit, found = set(), set()
    for item, passage in items:
        wanted = words(passage)
        size = min(13, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(have) - size + 1):
            if size and tuple(have[i:i + size]) in windows:
                hit.update(range(i, i + size))
                if item is not None:
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(have), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(have)


def cases():
    rng = random.Random(5)
    vocabulary = ["Ab", "ab", "ça", "x1", "é", "the", "of", "Zed", "q"] + [f"w{i}" for i in range(30)]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", "."]) for _ in range(n))
    items = [(1, text(40)), (2, text(13)), (3, text(12)), (10, text(3)), (4, ""), (5, None), (6, "..."),
             (7, text(25)), (7, text(20)), (None, text(30))]
    items.append((8, items[0][1]))
    docs = [(0, None), (1, ""), (2, " ,;"), (3, "ab"), (None, text(50)), (4, text(5000))]
    for k, (_, passage) in enumerate(items):
        part = (passage or "").split()
        docs.append((20 + k, " ".join([text(rng.randrange(300)), *part[rng.randrange(5):], text(rng.randrange(40))])))
        docs.append((40 + k, " ".join(part[-12:])))
        docs.append((60 + k, (passage or "").upper().replace(" ", "\n-- ")))
    return docs + docs[-3:], items


def test_equals_a_plain_search_in_one_block_and_in_many(spark):
    docs, items = cases()
    table = spark.createDataFrame([(*d, "kept out") for d in docs], "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(((d, *search(text, items)) for d, text in docs), key=str)
    for block in (8_000_000, 120):
        rows = benchmark_hits(table, benchmark, block_chars=block).collect()
        assert sorted((tuple(r) for r in rows), key=str) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in benchmark_hits(docs, none).collect()] == [0]
    assert benchmark_hits(docs.limit(0), none).count() == 0
