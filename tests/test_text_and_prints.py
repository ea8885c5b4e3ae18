"""Hand-derived text-cleaning and fingerprint cases, and brute-force checks of
the SimHash, banded Hamming join and clustering jobs on built inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from newsloom.functions import markup
from newsloom.functions.hashing import bit_distance, parse_hex64, token_hash
from newsloom.operators import fingerprints, pages


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "page_id bigint, html string")
    return [r.out for r in df.orderBy("page_id").select(fn(F.col("html")).alias("out")).collect()]


def test_markup_examples(spark):
    assert _apply(spark, markup.has_markup, ["a&b", "it's", None, ""]) == [True, False, False, False]
    assert _apply(spark, markup.escape_markup, ["<b>&amp;", None]) == ["&lt;b&gt;&amp;amp;", None]
    assert _apply(spark, markup.strip_markup,
                  ["<p>a</p><script>x=1</script>&amp; 1<2 and 3>2", "a < b", None]) == \
        ["ax=1&amp; 12", "a < b", None]
    assert _apply(spark, lambda c: markup.strip_tag(c, "p"), ["<p>a</p><pre>b</pre><P>"]) == \
        ["a</p>b</pre><P>"]
    assert _apply(spark, markup.rewrite_tag, [
        '<img src="u">', '<img alt="x" src="u" id="y">', '<img data-src="u">', '<img alt="x">',
        "<img src='u'>", "<img>", '<img src="a$1\\d">', '<IMG SRC="u">', None]) == [
        "[img]u[/img]", 'alt="x" [img]u[/img]', "data-[img]u[/img]", "", "", "<img>",
        "[img]a$1\\d[/img]", '<IMG SRC="u">', None]
    assert _apply(spark, markup.blank_brackets, ["【a】[b]#c"]) == [" a  b  c"]
    assert _apply(spark, markup.normalize_titles, ["【快讯】Top10：三只猫，好。"]) == \
        [" 快讯        只猫 好 "]
    assert _apply(spark, markup.strip_parentheticals, ["a(b(c)d)e（注）f", "(open"]) == \
        ["ad)ef", "(open"]
    assert _apply(spark, markup.clean_page_text, ['<p>x<img src="u(1)"> (aside)y</p>']) == \
        ["x[img]u[/img] y"]


def test_literal_tag_names(spark):
    # Regex and replacement syntax in names and markers is taken literally.
    df = spark.createDataFrame([(1, "<a.b x><axb y>")], "page_id bigint, html string")
    assert pages.strip_tag(df, "a.b").collect()[0].text == "<axb y>"
    df = spark.createDataFrame([(1, '<i$ s="v">')], "page_id bigint, html string")
    out = pages.rewrite_tag(df, "i$", "s", "$1[", "]\\").collect()[0].text
    assert out == "$1[v]\\"


def test_image_sources(spark):
    html = '<img src="a"><p><img alt="x" src="b" src="c"><img data-src="d"><img src=\'e\'>'
    df = spark.createDataFrame([(7, html), (8, None)], "page_id bigint, html string")
    rows = pages.image_sources(df).orderBy("pos").collect()
    assert [(r.page_id, r.pos, r.src) for r in rows] == [(7, 0, "a"), (7, 1, "b"), (7, 2, "d")]


def _hex(v: int) -> str:
    return format(v & (2**64 - 1), "016X")


def test_token_hash_values(spark):
    expected = {"a": "00000002E40DB1E0", "ab": "002C1C5AA3A08F83", "spark": "E8E0A02C2EE98CDA",
                "新闻": "2E3E0DDD594F00E9", "a\U0001F600": "142A604D4FA0E519", "": "0000000000000000"}
    df = spark.createDataFrame([(k,) for k in expected], "t string")
    got = {r.t: _hex(r.h) for r in df.select("t", token_hash(F.col("t")).alias("h")).collect()}
    assert got == expected


def test_distances_and_bands(spark):
    df = spark.createDataFrame([("x", -1, "ffffffffffffffff"), ("y", 1, "1"), ("z", None, None)],
                               "newsId string, fingerprint bigint, fingerprint_hex string")
    out = {r.newsId: (r.d, r.h) for r in df.select(
        "newsId", bit_distance(F.col("fingerprint"), F.lit(0).cast("bigint")).alias("d"),
        bit_distance(F.col("fingerprint"), parse_hex64(F.col("fingerprint_hex"))).alias("h")).collect()}
    assert out == {"x": (64, 0), "y": (1, 0), "z": (None, None)}
    prints = spark.createDataFrame([("p", int.from_bytes(bytes.fromhex("8000000000000001"), "big",
                                                         signed=True)), ("q", 1)],
                                   "id string, fingerprint bigint")
    bands = {(r.id, r.band): r.value for r in fingerprints.fingerprint_bands(prints).collect()}
    assert [bands[("p", b)] for b in range(4)] == [1, 0, 0, 32768]
    assert [bands[("q", b)] for b in range(4)] == [1, 0, 0, 0]


def _python_hash(token: str) -> int:
    units = list(token.encode("utf-16-be"))
    units = [units[i] << 8 | units[i + 1] for i in range(0, len(units), 2)]
    if not units:
        return 0
    x = units[0] * 128
    for u in units:
        x = ((x * 1000003) ^ u) % 2**64
    x ^= len(units)
    return x - 2**64 if x >= 2**63 else x


def test_simhash_equals_python(spark):
    rng = random.Random(7)
    words = ["alpha", "beta", "gamma", "delta", "新闻", "東京", "eps\U0001F600ilon", "z"]
    docs = [(f"d{i}", " ".join(rng.choice(words) for _ in range(rng.randint(0, 30))).upper())
            for i in range(40)] + [("dnull", None), ("dnum", "123 456")]
    df = spark.createDataFrame(docs, "id string, content string")
    got = {r.id: r.fingerprint for r in fingerprints.simhash_fingerprints(
        fingerprints.with_token_hashes(fingerprints.term_counts(df))).collect()}
    import re
    want = {}
    for id_, text in docs:
        if not text:
            continue
        tokens = re.findall(r"[^\W\d_]+", text.lower())
        if not tokens:
            continue
        votes = [0] * 64
        for tok in set(tokens):
            tf, h = tokens.count(tok), _python_hash(tok) & (2**64 - 1)
            for i in range(64):
                votes[i] += tf if (h >> i) & 1 else -tf
        fp = sum(1 << i for i in range(64) if votes[i] > 0)
        want[id_] = fp - 2**64 if fp >= 2**63 else fp
    assert got == want


def _random_prints(n: int, seed: int):
    rng = random.Random(seed)
    out, bases = [], [rng.getrandbits(64) for _ in range(n // 4)]
    bases += [rng.getrandbits(16) for _ in range(3)]   # many leading zero bits
    for i in range(n):
        v = rng.choice(bases)
        for _ in range(rng.randint(0, 5)):
            v ^= 1 << rng.randrange(64)
        out.append((f"id{i:04d}", v - 2**64 if v >= 2**63 else v))
    out.append(("nullprint", None))
    return out


def test_hamming_join_equals_brute_force(spark):
    rows = _random_prints(300, 11)
    df = spark.createDataFrame(rows, "id string, fingerprint bigint")
    got = {(r.left_id, r.right_id): r.distance for r in fingerprints.hamming_join(df, 3).collect()}
    valid = [(i, v & (2**64 - 1)) for i, v in rows if v is not None]
    want = {}
    for a in range(len(valid)):
        for b in range(a + 1, len(valid)):
            (ia, va), (ib, vb) = valid[a], valid[b]
            d = bin(va ^ vb).count("1")
            if d <= 3:
                want[(min(ia, ib), max(ia, ib))] = d
    assert got == want


def test_connected_components_equal_union_find(spark):
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(120):03d}", f"n{rng.randrange(120):03d}") for _ in range(110)]
    edges = [(min(a, b), max(a, b)) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "left_id string, right_id string")
    got = {r.id: (r.cluster_id, r.size) for r in fingerprints.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    roots = {n: find(n) for n in nodes}
    sizes = {}
    for n, r in roots.items():
        sizes[r] = sizes.get(r, 0) + 1
    want = {n: (min(m for m in nodes if roots[m] == r), sizes[r]) for n, r in roots.items()}
    assert got == want


def test_copies_make_one_cluster(spark):
    copies = spark.range(10_000).selectExpr("format_string('c%05d', id) as id", "5L as fingerprint")
    others = spark.createDataFrame([("a", 7), ("b", -1), ("n", None)], "id string, fingerprint long")
    out = fingerprints.duplicate_clusters(copies.unionByName(others))
    rows = out.groupBy("cluster_id", "size").count().collect()
    assert [tuple(r) for r in rows] == [("a", 10_001, 10_001)]
