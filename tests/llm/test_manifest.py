"""Merkle proofs of small tables against trees built node by node."""

from hashlib import sha256
from zlib import crc32

from newsloom.llm.manifest import document_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a.b` string, node string"


def h(*inputs):
    return sha256("".join(inputs).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """``(root, siblings of each leaf)``; siblings are (before, after) from the leaf up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf_no, i in enumerate(at):
            run = i // 8 * 8
            paths[leaf_no].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees, out = [], []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        trees.append((own, *tree([leaf(*r[:5]) for r in own])))
    root, above = tree([t[1] for t in trees])
    for (own, subroot, paths), upper in zip(trees, above):
        for r, path in zip(own, paths):
            first, text = leaf(*r[:5]), r[1]
            siblings = path + upper
            if r[0] is not None and crc32(str(r[0]).encode()) % 3 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf(r[0], text, *r[2:5])
            for before, after in siblings:
                node = h(before, node, after)
            out.append((r[0], first, subroot, root, h(*(b + a for b, a in siblings)), node, node == root))
    return sorted(out, key=str)


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    assert sorted(map(tuple, document_manifest(docs).collect()), key=str) == expected(rows)


def test_proofs_of_several_tiers_and_odd_rows(spark):
    rows = [(i, f"Text É {i}", "en", f"s{i % 3}", i) for i in range(1100)]
    rows += [(i, "Same", "de", None, None) for i in range(513)]
    rows += [(5, "Again", "fr", "s", 5)] * 9 + [(None, None, "fr", "s", 1), (None, "", "fr", "", None)]
    rows += [(7, "ONLY ONE", None, "s", 8), (8, "lower", "", "s", 5)]
    rows += [(i, "A", f"l{i}", "s", 1) for i in range(9)]
    check(spark, rows)


def test_single_and_no_documents(spark):
    check(spark, [(3, "Alone", "en", "s", 5)])
    assert document_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
