"""A plain-Python statement of the recommendation rules, for brute-force
checks of the streams on the sample tables (small inputs only)."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

LOOKBACK = 18 * 24 * 3600 * 1000
FRESH = 35 * 60 * 1000


def parse_tags(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    if not isinstance(value, list) or not all(isinstance(e, dict) for e in value):
        return None
    return {k for e in value for k in e}


def score(a: set, b: set) -> float:
    shared = len(a & b)
    return 100.0 * shared / (len(a) + len(b) - shared)


def blocked(cats) -> bool:
    return cats is not None and any(c in (38, 78) for c in cats if c is not None)


def recommend_at(rows: dict, t: int, done: set) -> dict:
    """``{anchor: [(rank, candidate, score)]}`` at instant ``t``.

    ``rows`` maps id to a dict with created, kind, tags_json, cats, rec_list.
    Ids in ``done`` count as having a list.
    """
    corpus = {}
    for id_, r in rows.items():
        if r["kind"] == "NEWS" and r["created"] is not None and r["created"] > t - LOOKBACK \
                and r["tags_json"] is not None:
            corpus[id_] = (parse_tags(r["tags_json"]), r)
    out = {}
    for a, (tags_a, ra) in corpus.items():
        if ra["rec_list"] is not None or a in done or t - ra["created"] > FRESH or not tags_a:
            continue
        cands = []
        for c, (tags_c, rc) in corpus.items():
            if not tags_c or a == c or a.startswith("SP-") or c.startswith("SP-"):
                continue
            if not tags_a & tags_c:
                continue
            s = score(tags_a, tags_c)
            if 2.9 <= s <= 60.1 and not blocked(ra["cats"]) and not blocked(rc["cats"]):
                cands.append((-s, c))
        kept = []
        for neg, c in sorted(cands)[:10]:
            if all(score(corpus[k][0], corpus[c][0]) <= 49 for k, _ in kept):
                kept.append((c, -neg))
        if kept:
            out[a] = [(i + 1, c, s) for i, (c, s) in enumerate(kept)]
    return out


def _rows(table) -> dict:
    out = {}
    for r in table.to_pylist():
        out.setdefault(r["_id"], {
            "created": r["gmtCreated"], "kind": r["newsType"],
            "tags_json": (r["debugInfo"] or {}).get("tags"), "cats": r["categoryIds"],
            "rec_list": r["recList"]})
    return out


def stream_lists(data_dir: str) -> dict:
    """Lists stored by feeding the arrivals one instant at a time."""
    store = _rows(pq.read_table(f"{data_dir}/articles.parquet"))
    feed = pq.read_table(f"{data_dir}/arrivals.parquet").to_pylist()
    firsts = {}
    for r in sorted(feed, key=lambda r: r["offset"]):
        if r["_id"] not in firsts:
            ms = int(r["arrived_at"].timestamp() * 1000)
            row = _rows_one(r)
            firsts[r["_id"]] = (ms, row)
    stored = {}
    for t in sorted({ms for ms, _ in firsts.values()}):
        rows = dict(store)
        rows.update({i: row for i, (ms, row) in firsts.items() if ms <= t})
        for a, items in recommend_at(rows, t, set(stored)).items():
            stored.setdefault(a, items)
    return stored


def _rows_one(r) -> dict:
    return {"created": r["gmtCreated"], "kind": r["newsType"],
            "tags_json": (r["debugInfo"] or {}).get("tags"), "cats": r["categoryIds"],
            "rec_list": r["recList"]}
