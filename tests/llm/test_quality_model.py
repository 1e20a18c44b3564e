"""The factorisation machine: scores against the sum over all pairs, and accuracy on rows it has not seen."""

from __future__ import annotations

import random

import numpy as np

from sourdough.llm.quality_model import WORD_WEIGHT, FactorisationMachine, accepted, features, score, train

TEXTS = [b"", b"one", b"A b b C\nA b b C\n", "É 12 #*$ é".encode() * 50]


def test_linear_time_score_equals_the_sum_over_pairs():
    model = FactorisationMachine(70_000, rank=3, seed=2)
    model.table[:, 0] = np.linspace(-1, 1, 70_000)
    found = features(TEXTS, [(None,), (0,), (7.5,), (1e9,)])
    start = 0
    for size, structure, got in zip(found.sizes, found.structure, model.score(found), strict=True):
        rows = [(model.table[f], 1.0) for f in structure]
        rows += [(model.table[f], WORD_WEIGHT / size) for f in found.words[start : start + size]]
        start += size
        value = sum(row[0] * x for row, x in rows)
        value += sum(rows[i][0][1:] @ rows[j][0][1:] * rows[i][1] * rows[j][1] for i in range(len(rows)) for j in range(i))
        assert abs(got - 1 / (1 + np.exp(-value))) < 1e-3


def documents(spark, seed, n):
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = rng.choices("bread flour water salt oven crust crumb yeast".split(), k=rng.randrange(20, 90))
        good = i % 3 > 0
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), int(good), len(words), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, label int, size int, score string")


def test_held_out_accuracy_and_filter(spark):
    seen, new = documents(spark, 1, 600), documents(spark, 2, 300)
    model = train(seen, seen.select("doc_id", "label"), ["size"])
    scores = score(new, model, ["size"]).join(new.select("doc_id", "label"), "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in scores) > 290
    kept = accepted(new, model, ["size"])
    assert kept.columns == new.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scores if r.score >= 0.7}


def test_odd_rows(spark):
    schema = "doc_id long, text string, label int"
    empty = spark.createDataFrame([], schema)
    model = train(empty, empty)
    rows = spark.createDataFrame([(None, None, None), (1, "", 1), (1, "", 1), (2, "x" * 100_000, 0)], schema)
    found = score(rows, model).collect()
    assert len(found) == 4 and all(0 < r.score < 1 for r in found)
    assert score(empty, model).collect() == []
