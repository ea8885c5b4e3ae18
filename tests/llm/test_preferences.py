"""Preference pairs against a plain rendering. The chat turns are made up for the tests."""

from __future__ import annotations

import random

from newsloom.llm.preferences import preference_pairs


def render(turns):
    return "".join(f"<|{r or ''}|>\n{t or ''}<|end|>\n" for r, t in turns or [])


def test_round_trip(spark):
    rng = random.Random(1)
    turns = lambda n: [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "so?", "", None])) for _ in range(n)]
    rows = [(None, None, None), (1, [], None), (2, turns(3), []), (3, [("user", "x" * 100_000)], [("user", "x" * 100_000)])]
    for i in range(200):
        start = turns(rng.randrange(4))
        rows.append((i % 90, start + turns(rng.randrange(3)), start + turns(rng.randrange(3))))
    kind = "array<struct<role:string,text:string>>"
    table = spark.createDataFrame([(*r, "x") for r in rows], f"pair_id long, chosen {kind}, rejected {kind}, prompt string")
    got = preference_pairs(table).collect()
    assert len(got) == len(rows)
    for (pair, chosen, rejected), r in zip(rows, got):
        plain = [[(a or "", b or "") for a, b in side or []] for side in (chosen, rejected)]
        shared = next((i for i, (a, b) in enumerate(zip(*plain)) if a != b), min(map(len, plain)))
        assert (r["pair_id"], r["prompt_turns"], r["prompt"]) == (pair, shared, render(plain[0][:shared]))
        assert r["differs"] == (plain[0] != plain[1])
        for side, name in zip(plain, ("chosen", "rejected")):
            assert r["prompt"] + "".join(s["text"] for s in r[name]) == render(side)
            assert [s["text"] for s in r[name] if s["trained"]] == [
                f"{t}<|end|>\n" for role, t in side[shared:] if role == "assistant"]
    assert preference_pairs(table.limit(0)).count() == 0
