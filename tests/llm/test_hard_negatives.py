"""Hard negatives against a plain version that scores every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sourdough.llm.hard_negatives import bit_planes, components, exact_scores, mine, subset_sums

SCHEMA = "vec_id long, label int, embedding array<float>, score string, block int"


def plain(rows: list[tuple]) -> list[tuple]:
    usable = {}
    for vec_id, label, vector, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    found = []
    for anchor in (v for v in usable if v % 10 == 0):
        label, vector = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), v, own) for v, (own, other) in usable.items() if v != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            found += [(anchor, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(close[:10], 1)]
    return sorted(found)


def vectors(n: int, size: int = 13) -> list[tuple]:
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, rng.randrange(4), [c + rng.gauss(0, 0.7) for c in rng.choice(centres)], "x", 1) for i in range(n)]
    for i in range(0, n, 5):  # ties
        rows[i] = (i, rows[i][1], rows[0][2], "x", 1)
    return rows


def test_scores_are_exact_inner_products():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-3000, 3000, (9, 24)), rng.integers(-(1 << 12), 1 << 12, (50, 24))
    assert (components(bit_planes(b, 13)) == b).all()
    assert (exact_scores(subset_sums(a), bit_planes(b, 13)) == b @ a.T).all()


@pytest.mark.parametrize("cell_rows", [(65_536, 32_768), (70, 7)])
def test_negatives_match_all_pairs(spark, cell_rows):
    odd = [
        (1000, None, [1.0] * 13, "x", 1), (1001, 1, None, "x", 1), (1010, 1, [1.0, None] + [0.0] * 11, "x", 1),
        (1020, 2, [float("nan")] * 13, "x", 1), (1030, 2, [float("inf")] * 13, "x", 1), (1040, 3, [], "x", 1), (1050, 3, [2.0] * 5, "x", 1),
    ]
    rows = vectors(260) + odd
    frame = spark.createDataFrame(rows, SCHEMA)
    found = mine(frame.union(frame.limit(20)), F.col("vec_id") % 10 == 0, cell_rows=cell_rows).collect()
    assert sorted(map(tuple, found)) == plain(rows)
    assert len(found) > 500


def test_empty_table_and_lone_anchor(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
    assert mine(spark.createDataFrame([(0, 1, [1.0], "x", 1)], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
