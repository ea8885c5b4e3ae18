"""Perfect hashes, and term shares of small sources against plain counting."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from newsloom.llm.divergence import per_billion, source_divergence
from newsloom.llm.perfect_hash import PerfectHash, WordList
from newsloom.llm.words import NOT_SPACE, find_words

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows, top):
    rows = [tuple(x or "" for x in r) for r in rows]
    out = []
    for lang in {r[1] for r in rows}:
        own = [(r[2], TERM.findall(lower(r[0]))) for r in rows if r[1] == lang]
        seen = Counter(t for _, terms in own for t in set(terms))
        kept = {t for t, n in seen.items() if n >= 3}
        groups = {s: Counter() for s, _ in own}
        for source, terms in own:
            groups[source].update(t for t in terms if t in kept)

        def shares(counts):
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // (sum(counts.values()) + len(kept)) for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        parts = {s: shares(c) for s, c in groups.items()}
        for source, p in parts.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in parts.items() if o != source]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, *x, k + 1) for k, x in enumerate(found[:most])]
    return sorted(out)


def test_perfect_hash_is_minimal_and_finds_only_its_words():
    text = " ".join(f"w{i}é" for i in range(5000)).encode()
    data = np.frombuffer(text, np.uint8)
    words = find_words(np.array([0, len(data)]), data, NOT_SPACE, lower=True)
    known = words.hash[:3000]
    table = PerfectHash(known)
    slots = table.slots(known)
    assert sorted(slots) == list(range(3000))
    spelled = np.array(text.decode().split(" "))[:3000][np.argsort(slots)]
    found = WordList(table, pa.array(spelled.tolist())).find(words.hash, data, words.start, words.end)
    assert (found[:3000] == slots).all() and (found[3000:] == -1).all()
    # A hash of a listed word never vouches for other letters.
    wrong = WordList(table, pa.array([x[::-1] for x in spelled])).find(known, data, words.start[:3000], words.end[:3000])
    assert (wrong == -1).all()
    assert (PerfectHash(known[:0]).slots(known) == -1).all()


def test_shares_are_exact():
    counts, total = np.array([0, 7, 10 ** 14 - 1, 10 ** 14]), 10 ** 14
    assert per_billion(counts, np.full(4, total)).tolist() == [1 + 10 ** 9 * int(c) // total for c in counts]


def test_divergence(spark):
    draw = np.random.default_rng(5)
    rows = [(" ".join(draw.choice(["Ab", "aB", "çé", "x1y", "tail", "z-z", "only" + str(i % 40), "Émile"], 30)),
             ["en", "de", "", None][i % 4], ["a", "b", None, "É"][i % 7 % 4]) for i in range(150)]
    rows += [(None, "en", "c"), ("", "fr", "a"), ("unique", "fr", "b"), ("one two", "es", "a"), ("Same same", "en", "a")]
    rows += [("Same same", "en", "a")] * 20 + [("long " * 20000, "en", "b")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, item string, number int")
    assert sorted(map(tuple, source_divergence(docs).collect())) == expected(rows, 200)
    # Several shards, broadcasts and blocks, and a short list of terms.
    small = source_divergence(docs.repartition(5), top=3, shard_terms=5, broadcast_terms=20, block_cells=12)
    assert sorted(map(tuple, small.collect())) == expected(rows, 3)
    assert source_divergence(docs.limit(0)).count() == 0
