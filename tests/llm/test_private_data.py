"""Certain spans against a plain search; chosen ones by what they should carry over to.

All addresses, numbers and keys are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from newsloom.llm.private_data import matches, private_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "card":
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in twice) % 10 == 0
    return True


def plain(text):
    spans = [f"{kind}:{m.start()}:{m.end()}" for kind, p in PATTERNS.items()
             for m in re.finditer(p, text or "") if holds(kind, m[0])]
    counts = [sum(s.startswith(kind) for s in spans) for kind in PATTERNS]
    return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_certain_spans_equal_a_plain_search(spark):
    rng = random.Random(2)
    texts = [None, "", "a@b.c@d.e", "a@b.com_x@y.z 1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.0255", "\u0001+49 (30) 1234567\u0002 é漢😀 x@y.de",
             "4111 1111-1111 1111 4111111111111112 +1-2 +12345678901234567", "9" * 50_000, "a" * 50_000 + "@b", "1 " * 9000,
             "$1 \\1 x@y.z.", "10.0.0.1 0.0.0.0 127.0.0.1, 192.168.0.5", "00.000.0.256 000.10.0100.0", "0" * 4000 + ".0.0.0"]
    texts += ["".join(rng.choice("ab@.+ -()0123456789\n") for _ in range(rng.randrange(400))) for _ in range(150)]
    texts += ["".join(rng.choice("0123456789012345678 -") for _ in range(25)) for _ in range(150)]
    docs = spark.createDataFrame([(i % 290, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = sorted(tuple(r)[:6] for r in private_spans(docs).collect())
    assert got == sorted((i % 290, *plain(t)) for i, t in enumerate(texts))


def test_trees_carry_over_to_what_nothing_announces(spark):
    rng = random.Random(6)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, f'words token = "{key()}" and more words, mail a{i}@example.com') for i in range(300)]
    rows += [(1000 + i, f"an ordinary text with a {'very' * 7}longword and order 12-{i}") for i in range(300)]
    rows.append((5000, f'only "{key()}" here'))
    found = {r["doc_id"]: r["spans"] for r in private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[5000] == "secret:6:46"
    assert not any(found[1000 + i] for i in range(300))
    assert private_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_places_in_a_text_with_many_numbers(spark):
    """More matches than one run of pieces holds, with made-up numbers."""
    text = "start " + " and ".join(f"10.0.{i % 256}.1" if i % 3 else str(100_000 + i) for i in range(700))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = docs.select(F.explode(matches(F.col("text"), "ip")).alias("s")).select("s.start", "s.end", "s.hit").collect()
    assert [tuple(r) for r in found] == [(m.start(), m.end(), m.group()) for m in re.finditer(r"10\.0\.\d+\.1", text)]
