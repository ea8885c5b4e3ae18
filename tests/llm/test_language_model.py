"""Text likelihoods against plain counting and a plain forward recursion."""

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from newsloom.llm import language_model
from newsloom.llm.language_model import Model, text_likelihood

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, symbols int, lang string"


def tokens(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def draw_model(states, symbols, seed=1):
    draw = np.random.default_rng(seed)
    share = lambda *shape: (x := draw.random(shape) + 0.01) / x.sum(-1, keepdims=True)
    return Model(share(states), share(states, states), share(states, symbols).T.copy())


def plain_log10(model, symbols):
    total, chance = 0.0, model.start
    for x in symbols:
        chance = chance * model.emit[x]
        total += math.log10(chance.sum())
        chance = chance / chance.sum() @ model.move
    return total


def test_likelihood_is_exact_for_any_length():
    model, draw = draw_model(5, 30), np.random.default_rng(2)
    lengths = [1, 5000, 3, 1024, 1025, 2048, 2049, 1]
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    symbols = draw.integers(0, 30, offsets[-1]).astype(np.uint16)
    expected = [plain_log10(model, symbols[a:z]) for a, z in zip(offsets, offsets[1:])]
    assert np.allclose(model.likelihood(symbols, offsets), expected, rtol=1e-10)


def test_expected_uses_equal_all_paths():
    """Posterior counts of a short text, from every path through the states."""
    model, symbols = draw_model(3, 4), np.array([2, 0, 3, 3], np.uint16)
    uses = np.zeros(3 + 9 + 12)
    weight = 0.0
    for path in np.ndindex(3, 3, 3, 3):
        p = model.start[path[0]] * model.emit[symbols[0], path[0]]
        for t in range(1, 4):
            p *= model.move[path[t - 1], path[t]] * model.emit[symbols[t], path[t]]
        weight += p
        uses[path[0]] += p
        for t in range(4):
            uses[12 + symbols[t] * 3 + path[t]] += p
            if t:
                uses[3 + path[t - 1] * 3 + path[t]] += p
    assert np.allclose(model.expected(symbols, np.array([0, 4])), uses / weight)


def check_counts(rows, got):
    train = Counter(t for r in rows if r[0] is None or crc32(str(r[0]).encode()) % 10 for t in tokens(r[1]))
    total, bottom = sum(train.values()), math.log10(sum(train.values()) + 0.1 * (len(train) + 1))
    expected = sorted(((r[0], r[0] is not None and crc32(str(r[0]).encode()) % 10 == 0, len(tokens(r[1])),
                        sum(t in train for t in tokens(r[1])), total,
                        sum(math.log10(train[t] + 0.1) - bottom for t in tokens(r[1]))) for r in rows), key=str)
    found = sorted(map(tuple, got), key=str)
    assert len(found) == len(expected)
    for row, wanted in zip(sorted(found, key=lambda r: (str(r[0]), r[2], r[5])), sorted(expected, key=lambda r: (str(r[0]), r[2], r[5]))):
        assert row[:5] == wanted[:5]
        assert row[5] == pytest.approx(wanted[5], rel=1e-9, abs=1e-9)
        assert row[6] <= 1e-9 and math.isfinite(row[6])


def test_scores(spark):
    """Two made-up languages: the model tells them apart and so beats single frequencies."""
    draw = np.random.default_rng(3)
    rows = []
    for i in range(400):
        words = [f"{'ab'[i % 2]}{k}{'ab'[i % 2]}" for k in np.minimum(draw.geometric(0.05, 40), 60)]
        rows.append((i, " ".join(words).title() + f" rare{i % 150} once{i}"))
    rows += [(None, "A1a a1a"), (None, None), (1000, ""), (1001, " \n"), (7, rows[7][1]), (10 ** 12, "b1b " * 3000)]
    docs = spark.createDataFrame([(*r, "x", 1, "en") for r in rows], SCHEMA)
    got = text_likelihood(docs, words=60, sent=90).collect()
    check_counts(rows, got)
    tested = [r for r in got if r["held_out"] and r["n_tokens"] > 10]
    assert sum(r["score"] for r in tested) > sum(r["base_score"] for r in tested) + 5 * len(tested)
    check_counts(rows, text_likelihood(docs.repartition(3), rounds=1).collect())


def test_no_training_text(spark):
    held = next(i for i in range(100) if crc32(str(i).encode()) % 10 == 0)
    docs = spark.createDataFrame([(held, "some words", "x", 1, "en")], SCHEMA)
    got, = text_likelihood(docs, rounds=1).collect()
    assert (got["n_tokens"], got["n_known"], got["train_tokens"]) == (3, 0, 0)
    assert got["base_score"] == pytest.approx(0) and got["score"] < 0
    assert text_likelihood(docs.limit(0), rounds=1).count() == 0
